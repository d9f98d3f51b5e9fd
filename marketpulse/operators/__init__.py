"""DataFrame -> DataFrame operators of the refresh, the audits and the report."""
