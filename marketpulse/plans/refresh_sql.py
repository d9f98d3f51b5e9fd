"""Reference SQL (DuckDB dialect) of the refresh results, used to test the Spark jobs.

Each constant is a standalone statement over the landed tables registered as
views under their names: price_bars, watchlist, sentiment_pages, audit_trail.
``REFRESHED_TABLES`` is the common WITH clause that derives price_data,
sentiment_index and combined_metrics from them.
"""

def price_chain(source: str, suffix: str = "") -> str:
    """The dedup, fill, change and volatility steps over a bar relation, as WITH entries.

    The entries are named dedup, filled, changes and price_data followed by ``suffix``.
    """
    return f"""
dedup{suffix} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) AS rn FROM {source}
    ) WHERE rn = 1
),
filled{suffix} AS (
    SELECT *,
           last_value(close IGNORE NULLS) OVER w AS c,
           last_value(volume IGNORE NULLS) OVER w AS v
    FROM dedup{suffix}
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changes{suffix} AS (
    SELECT *,
           CASE WHEN lag(c) OVER w <> 0 THEN c / lag(c) OVER w - 1 END AS returns,
           CASE WHEN lag(v) OVER w <> 0 THEN v::DOUBLE / lag(v) OVER w - 1 END AS volume_change
    FROM filled{suffix}
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
price_data{suffix} AS (
    SELECT date, symbol, open, high, low, close, volume, returns,
           CASE WHEN count(returns) OVER w = 7 THEN stddev_samp(returns) OVER w END AS volatility,
           volume_change
    FROM changes{suffix}
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
"""


REFRESHED_TABLES = """
WITH
bars AS (
    SELECT ingest_seq, symbol, source, date,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           volume, landed_at
    FROM price_bars
    WHERE date >= DATE '2020-01-01'
      AND symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
),""" + price_chain("bars") + """entries AS (
    SELECT unnest(json_extract(body::JSON, '$.data[*]')) AS e FROM sentiment_pages
),
sentiment_index AS (
    SELECT DATE '1970-01-01'
             + CAST(floor(CAST(trim(json_extract_string(e, '$.timestamp')) AS BIGINT) / 86400) AS INTEGER) AS date,
           CAST(trim(json_extract_string(e, '$.value')) AS INTEGER) AS fear_greed
    FROM entries
),
combined_metrics AS (
    SELECT p.date, p.symbol, p.open, p.high, p.low, p.close, p.volume, p.returns, p.volatility,
           p.volume_change, s.fear_greed,
           coalesce(p.volume, 0) * (1 - coalesce(p.volatility, 0)) * coalesce(s.fear_greed, 50) / 100
             AS market_health
    FROM price_data p LEFT JOIN sentiment_index s ON p.date = s.date
)
"""

# The landed bars after the symbol, date and number checks.
INGEST_PRICE_BARS = REFRESHED_TABLES + "SELECT * FROM bars"

# One entry per feed entry.
PARSE_SENTIMENT_FEED = REFRESHED_TABLES + "SELECT * FROM sentiment_index"

# First landed delivery per (symbol, date).
DEDUP_BARS = REFRESHED_TABLES + "SELECT * FROM dedup"

# The price_data table.
PRICE_FEATURES = REFRESHED_TABLES + "SELECT * FROM price_data"

# The combined_metrics table.
COMBINED_METRICS = REFRESHED_TABLES + "SELECT * FROM combined_metrics"

# Configured symbols without a bar from the start date.
MISSING_SYMBOLS = """
SELECT symbol FROM watchlist
WHERE symbol IS NOT NULL
  AND symbol NOT IN (SELECT symbol FROM price_bars WHERE date >= DATE '2020-01-01' AND symbol IS NOT NULL)
"""

# Latest loaded day.
LAST_UPDATE_DATE = REFRESHED_TABLES + "SELECT max(date) AS last_date FROM combined_metrics"
