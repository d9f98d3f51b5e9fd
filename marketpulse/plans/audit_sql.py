"""Reference SQL (DuckDB dialect) of the audit results, used to test the Spark jobs."""

from marketpulse.plans.refresh_sql import REFRESHED_TABLES, price_chain

_AS_OF = "TIMESTAMP '2027-01-03 12:00:00'"

AUDIT_MISSING_DATES = REFRESHED_TABLES + """
SELECT 'Missing Dates' AS rule_name,
       coalesce(date_diff('day', min(date), max(date)) + 1, 0)::BIGINT AS record_count,
       (coalesce(date_diff('day', min(date), max(date)) + 1, 0) - count(DISTINCT date))::BIGINT AS issues_found
FROM combined_metrics
"""

MISSING_DATES = REFRESHED_TABLES + """
SELECT d::DATE AS missing_date
FROM (SELECT min(date) AS lo, max(date) AS hi FROM combined_metrics) s,
     generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
WHERE s.lo IS NOT NULL AND d::DATE NOT IN (SELECT date FROM combined_metrics)
"""

DUPLICATE_KEYS = REFRESHED_TABLES + """
SELECT symbol, date, count(*)::BIGINT AS rows FROM combined_metrics GROUP BY symbol, date HAVING count(*) > 1
"""

AUDIT_DUPLICATES = REFRESHED_TABLES + """
SELECT 'Duplicate Records' AS rule_name, count(*)::BIGINT AS record_count, count(*)::BIGINT AS issues_found
FROM (SELECT symbol, date FROM combined_metrics GROUP BY symbol, date HAVING count(*) > 1)
"""

AUDIT_NEGATIVE_VALUES = REFRESHED_TABLES + """
SELECT 'Negative Values' AS rule_name, count(*)::BIGINT AS record_count, count(*)::BIGINT AS issues_found
FROM price_data WHERE close < 0 OR volume < 0
"""

NEGATIVE_COUNTS = REFRESHED_TABLES + """
SELECT count(*) FILTER (WHERE close < 0)::BIGINT AS negative_closes,
       count(*) FILTER (WHERE volume < 0)::BIGINT AS negative_volumes
FROM price_data
"""

_THRESHOLD = "(SELECT avg(volatility) + 3 * var_pop(volatility) FROM combined_metrics)"

AUDIT_VOLATILITY_OUTLIERS = REFRESHED_TABLES + f"""
SELECT 'Volatility Outliers' AS rule_name, count(*)::BIGINT AS record_count, count(*)::BIGINT AS issues_found
FROM combined_metrics WHERE volatility > {_THRESHOLD}
"""

VOLATILITY_OUTLIER_ROWS = REFRESHED_TABLES + f"""
SELECT symbol, date, volatility, {_THRESHOLD} AS threshold
FROM combined_metrics WHERE volatility > {_THRESHOLD}
"""

AUDIT_CONSISTENCY = REFRESHED_TABLES + """
SELECT 'Data Consistency' AS rule_name, count(*)::BIGINT AS record_count,
       coalesce(max(n) - min(n), 0)::BIGINT AS issues_found
FROM (SELECT symbol, count(*) AS n FROM combined_metrics GROUP BY symbol)
"""

AUDIT_FRESHNESS = REFRESHED_TABLES + f"""
SELECT 'Data Freshness' AS rule_name,
       coalesce(date_diff('day', max(date), CAST({_AS_OF} AS DATE)), 0)::BIGINT AS record_count,
       (CASE WHEN max(date) IS NULL OR date_diff('day', max(date), CAST({_AS_OF} AS DATE)) > 2
             THEN 1 ELSE 0 END)::BIGINT AS issues_found
FROM combined_metrics
"""

AUDIT_VALUE_RANGES = REFRESHED_TABLES + """
SELECT 'Value Range Validation' AS rule_name, 2::BIGINT AS record_count,
       ((SELECT count(*) FROM sentiment_index WHERE fear_greed < 0 OR fear_greed > 100)
        + (SELECT count(*) FROM combined_metrics WHERE volatility < 0))::BIGINT AS issues_found
"""

RUN_AUDIT = REFRESHED_TABLES + f"""
, rules AS (
    SELECT 1 AS k, 'Missing Dates' AS rule_name,
           coalesce(date_diff('day', min(date), max(date)) + 1, 0) AS record_count,
           coalesce(date_diff('day', min(date), max(date)) + 1, 0) - count(DISTINCT date) AS issues_found
    FROM combined_metrics
    UNION ALL
    SELECT 2, 'Duplicate Records', count(*), count(*)
    FROM (SELECT symbol, date FROM combined_metrics GROUP BY symbol, date HAVING count(*) > 1)
    UNION ALL
    SELECT 3, 'Negative Values', count(*), count(*) FROM price_data WHERE close < 0 OR volume < 0
    UNION ALL
    SELECT 4, 'Volatility Outliers', count(*), count(*) FROM combined_metrics WHERE volatility > {_THRESHOLD}
    UNION ALL
    SELECT 5, 'Data Consistency', count(*), coalesce(max(n) - min(n), 0)
    FROM (SELECT symbol, count(*) AS n FROM combined_metrics GROUP BY symbol)
    UNION ALL
    SELECT 6, 'Data Freshness', coalesce(date_diff('day', max(date), CAST({_AS_OF} AS DATE)), 0),
           CASE WHEN max(date) IS NULL OR date_diff('day', max(date), CAST({_AS_OF} AS DATE)) > 2 THEN 1 ELSE 0 END
    FROM combined_metrics
    UNION ALL
    SELECT 7, 'Value Range Validation', 2,
           (SELECT count(*) FROM sentiment_index WHERE fear_greed < 0 OR fear_greed > 100)
           + (SELECT count(*) FROM combined_metrics WHERE volatility < 0)
)
SELECT rule_name, record_count::BIGINT AS record_count, issues_found::BIGINT AS issues_found,
       {_AS_OF} AS timestamp
FROM rules ORDER BY k
"""

_PROFILE_PRICE = ["date", "symbol", "open", "high", "low", "close", "volume", "returns", "volatility", "volume_change"]
_PROFILE = {
    "price_data": _PROFILE_PRICE,
    "sentiment_index": ["date", "fear_greed"],
    "combined_metrics": _PROFILE_PRICE + ["fear_greed", "market_health"],
}

NULL_PROFILE = REFRESHED_TABLES + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS nulls FROM {table}"
    for table, columns in _PROFILE.items()
    for column in columns
)

SYMBOL_GAPS = REFRESHED_TABLES + """
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::BIGINT AS days,
       (date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date))::BIGINT AS missing_days
FROM combined_metrics GROUP BY symbol
"""

SYMBOL_FRESHNESS = REFRESHED_TABLES + f"""
SELECT symbol, max(date) AS last_date,
       date_diff('day', max(date), CAST({_AS_OF} AS DATE))::INTEGER AS age_days,
       date_diff('day', max(date), CAST({_AS_OF} AS DATE)) > 2 AS stale
FROM combined_metrics GROUP BY symbol
"""

SENTIMENT_MISSING_DATES = REFRESHED_TABLES + """
SELECT d::DATE AS missing_date
FROM (SELECT min(date) AS lo, max(date) AS hi FROM sentiment_index) s,
     generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
WHERE s.lo IS NOT NULL AND d::DATE NOT IN (SELECT date FROM sentiment_index)
"""

SENTIMENT_REPEATED_DATES = REFRESHED_TABLES + """
SELECT date, count(*)::BIGINT AS rows, count(DISTINCT fear_greed)::BIGINT AS distinct_scores
FROM sentiment_index GROUP BY date HAVING count(*) > 1
"""

RECENT_AUDIT = """
SELECT rule_name, record_count, issues_found, timestamp FROM audit_trail
ORDER BY timestamp DESC, rule_name ASC, record_count ASC, issues_found ASC LIMIT 20
"""

OUTSTANDING_ISSUES = f"""
SELECT coalesce(sum(issues_found), 0)::BIGINT AS outstanding FROM ({RECENT_AUDIT})
"""

AUDIT_ALERTS = """
SELECT rule_name, record_count, issues_found, timestamp FROM audit_trail WHERE issues_found > 0
"""

AUDIT_RUN_TOTALS = """
SELECT timestamp, count(*)::BIGINT AS rules, coalesce(sum(issues_found), 0)::BIGINT AS total_issues,
       coalesce(sum(issues_found), 0) = 0 AS clean
FROM audit_trail GROUP BY timestamp
"""

SOURCE_DISAGREEMENT = REFRESHED_TABLES + """
SELECT symbol, date, count(DISTINCT source)::BIGINT AS sources, min(close) AS min_close, max(close) AS max_close,
       CASE WHEN min(close) > 0 THEN 100 * (max(close) / min(close) - 1) END AS spread_pct
FROM bars GROUP BY symbol, date HAVING count(DISTINCT source) > 1
"""

LATE_BARS = REFRESHED_TABLES + """
SELECT symbol, count(*)::BIGINT AS bars,
       count(*) FILTER (WHERE date_diff('day', date, CAST(timezone('UTC', landed_at) AS DATE)) > 2)::BIGINT AS late_bars,
       max(date_diff('day', date, CAST(timezone('UTC', landed_at) AS DATE)))::INTEGER AS max_delay_days
FROM dedup GROUP BY symbol
"""

# Rows that the bars landed in the last 24 hours before the newest landing add or change.
_IMPACT_COLUMNS = ["close", "volume", "returns", "volatility", "volume_change"]
LATE_BAR_IMPACT = (
    REFRESHED_TABLES
    + """
, cut AS (SELECT max(landed_at) - INTERVAL 1 DAY AS as_of FROM bars)
, late AS (SELECT symbol, min(date) AS from_date FROM bars WHERE landed_at > (SELECT as_of FROM cut) GROUP BY symbol)
, bars_before AS (SELECT * FROM bars WHERE landed_at <= (SELECT as_of FROM cut)),"""
    + price_chain("bars_before", "_before").rstrip().rstrip(",")
    + """
, a AS (SELECT p.* FROM price_data p JOIN late l ON p.symbol = l.symbol AND p.date >= l.from_date)
, b AS (SELECT p.* FROM price_data_before p JOIN late l ON p.symbol = l.symbol AND p.date >= l.from_date)
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.date, b.date) AS date,
       CASE WHEN b.symbol IS NULL THEN 'added' WHEN a.symbol IS NULL THEN 'removed' ELSE 'changed' END AS change, """
    + ", ".join(f"b.{c} AS {c}_before, a.{c} AS {c}_after" for c in _IMPACT_COLUMNS)
    + """
FROM a FULL JOIN b ON a.symbol = b.symbol AND a.date = b.date
WHERE b.symbol IS NULL OR a.symbol IS NULL OR """
    + " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _IMPACT_COLUMNS)
    + "\n"
)

RULE_HISTORY = """
WITH per_run AS (SELECT rule_name, timestamp, max(issues_found) AS issues FROM audit_trail GROUP BY rule_name, timestamp)
SELECT rule_name, count(*)::BIGINT AS runs, count(*) FILTER (WHERE issues > 0)::BIGINT AS runs_with_issues,
       sum(issues)::BIGINT AS total_issues, max(timestamp) AS latest_run,
       arg_max(issues, timestamp)::BIGINT AS latest_issues
FROM per_run GROUP BY rule_name
"""
