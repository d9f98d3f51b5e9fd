"""Jobs: the nightly refresh, the audit run, the report, and one function per query."""
