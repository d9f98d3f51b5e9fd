"""Reference SQL (DuckDB dialect) of the risk results, used to test the Spark jobs."""

from marketpulse.plans.refresh_sql import REFRESHED_TABLES

# Runs of rows above the threshold, told apart by the difference of two row numbers.
VOLATILITY_ALERTS = REFRESHED_TABLES + """
, numbered AS (
    SELECT symbol, date, volatility, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
           max(date) OVER (PARTITION BY symbol) AS latest
    FROM price_data
)
, high AS (
    SELECT *, rn - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run FROM numbered WHERE volatility > 0.1
)
SELECT symbol, min(date) AS started, max(date) AS last_date, count(*)::BIGINT AS days, max(volatility) AS peak,
       max(date) = max(latest) AS open
FROM high GROUP BY symbol, run
"""

# Losses from the sorted list of each weighting's daily returns.
PORTFOLIO_WHAT_IF = REFRESHED_TABLES + """
, p AS (SELECT * FROM price_data WHERE date >= (SELECT max(date) FROM price_data) - 365)
, stats AS (
    SELECT symbol, avg(volume) AS traded, avg(volatility) AS swing, min(returns) AS lowest FROM p GROUP BY symbol
)
, weights AS (
    SELECT 'equal' AS weighting, symbol, 1::DOUBLE AS w, lowest FROM stats
    UNION ALL SELECT 'volume', symbol, traded, lowest FROM stats WHERE traded > 0
    UNION ALL SELECT 'calm', symbol, 1 / swing, lowest FROM stats WHERE swing > 0
)
, daily AS (
    SELECT weighting, date, sum(w * returns) / sum(w) AS r
    FROM p JOIN weights USING (symbol) WHERE returns IS NOT NULL GROUP BY weighting, date
)
, sorted AS (SELECT weighting, list(r ORDER BY r) AS l, count(*) AS n FROM daily GROUP BY weighting)
, stress AS (SELECT weighting, -sum(w * lowest) / sum(w) AS loss FROM weights WHERE lowest IS NOT NULL GROUP BY weighting)
SELECT weighting, n::BIGINT AS days, -l[n // 20 + 1] AS var_95, -l[n // 100 + 1] AS var_99,
       -list_avg(l[1:n // 20 + 1]) AS shortfall_95, loss AS stress_loss
FROM sorted JOIN stress USING (weighting)
"""
