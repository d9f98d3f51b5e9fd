"""Reference SQL (DuckDB dialect) of the report results, used to test the Spark jobs.

``x`` is the 90-day scope of combined_metrics and ``y`` the 90-day window of
sentiment_index, each anchored on its own latest date.
"""

from marketpulse.plans.refresh_sql import REFRESHED_TABLES

_METRICS = ["close", "volume", "volatility", "returns", "volume_change", "fear_greed", "market_health"]


def _pearson(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
        f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END"
    )


def _regime(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} < 25 THEN 'Extreme fear' WHEN {v} <= 45 THEN 'Risk-off' "
        f"WHEN {v} <= 54 THEN 'Neutral' WHEN {v} <= 75 THEN 'Risk-on' ELSE 'Extreme greed' END"
    )


def _compact(v: str, prefix: str) -> str:
    body = (
        f"CASE WHEN abs({v}) >= 1e12 THEN format('{{:.1f}}', {v} / 1e12) || 'T' "
        f"WHEN abs({v}) >= 1e9 THEN format('{{:.1f}}', {v} / 1e9) || 'B' "
        f"WHEN abs({v}) >= 1e6 THEN format('{{:.1f}}', {v} / 1e6) || 'M' "
        f"WHEN abs({v}) >= 1e3 THEN format('{{:.1f}}', {v} / 1e3) || 'K' "
        f"ELSE format('{{:.0f}}', {v}) END"
    )
    return f"CASE WHEN {v} IS NULL THEN '—' ELSE '{prefix}' || ({body}) END"


SCOPE = REFRESHED_TABLES + """
, x AS (SELECT * FROM combined_metrics WHERE date >= (SELECT max(date) FROM combined_metrics) - 90)
, y AS (SELECT * FROM sentiment_index WHERE date >= (SELECT max(date) FROM sentiment_index) - 90)
"""

SCOPED_METRICS = SCOPE + "SELECT * FROM x"

SCOPE_COUNTS = SCOPE + """
SELECT (SELECT count(DISTINCT symbol) FROM combined_metrics)::BIGINT AS symbols, count(*)::BIGINT AS rows FROM x
"""

_UNIVERSE = """
, syms AS (SELECT DISTINCT symbol FROM combined_metrics)
, ranked_symbols AS (
    SELECT s.symbol FROM syms s JOIN watchlist w ON s.symbol = w.symbol
    WHERE w.preferred_rank IS NOT NULL ORDER BY w.preferred_rank, s.symbol LIMIT 3
)
, fallback AS (SELECT symbol FROM syms ORDER BY symbol LIMIT 2)
, chosen AS (
    SELECT symbol FROM ranked_symbols
    UNION ALL SELECT symbol FROM fallback WHERE NOT EXISTS (SELECT 1 FROM ranked_symbols)
)
, universe AS (SELECT symbol, symbol IN (SELECT symbol FROM chosen) AS is_default FROM syms)
"""

SYMBOL_UNIVERSE = SCOPE + _UNIVERSE + "SELECT * FROM universe"

DAILY_HEALTH = SCOPE + """
SELECT date, avg(market_health) AS market_health FROM x GROUP BY date HAVING avg(market_health) IS NOT NULL
"""

DAILY_VOLUME = SCOPE + """
SELECT date, coalesce(sum(volume), 0)::BIGINT AS daily_volume FROM x GROUP BY date
"""

DAILY_VOLATILITY = SCOPE + """
SELECT date, avg(volatility) AS volatility FROM x GROUP BY date HAVING avg(volatility) IS NOT NULL
"""

COMPACT_NUMBERS = SCOPE + f"""
SELECT date, daily_volume, {_compact('daily_volume', '$')} AS label
FROM (SELECT date, coalesce(sum(volume), 0)::BIGINT AS daily_volume FROM x GROUP BY date)
"""

_LATEST = """
, latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC, fear_greed DESC NULLS LAST) AS rn FROM x
    ) WHERE rn = 1
)
"""

LATEST_SNAPSHOT = SCOPE + _LATEST + "SELECT * FROM latest"

SNAPSHOT_TABLE = SCOPE + _LATEST + """
SELECT symbol, date,
       '$' || format('{:,.2f}', close) AS close_text,
       format('{:+.2f}', returns * 100) || '%' AS returns_text,
       format('{:.2f}', volatility * 100) || '%' AS volatility_text,
       format('{:.0f}', fear_greed::DOUBLE) AS fear_greed_text,
       '$' || format('{:,.0f}', market_health) AS health_text
FROM latest
"""

_TRAILING = """
, trail AS (
    SELECT symbol, avg(volatility) AS avg_volatility FROM (
        SELECT symbol, volatility,
               row_number() OVER (PARTITION BY symbol ORDER BY date DESC, fear_greed DESC NULLS LAST) AS rn
        FROM x
    ) WHERE rn <= 7 GROUP BY symbol
)
"""

TRAILING_VOLATILITY = SCOPE + _TRAILING + "SELECT * FROM trail"

_RETURNS = """
, last_day AS (SELECT symbol, max(date) AS last_date FROM x GROUP BY symbol)
, end_close AS (
    SELECT DISTINCT x.symbol, x.close AS end_close FROM x JOIN last_day l ON x.symbol = l.symbol AND x.date = l.last_date
)
, first_day AS (
    SELECT x.symbol, d.days, min(x.date) AS first_date
    FROM x JOIN last_day l ON x.symbol = l.symbol, (VALUES (7), (30), (90)) d(days)
    WHERE x.date >= l.last_date - d.days GROUP BY x.symbol, d.days
)
, start_close AS (
    SELECT DISTINCT f.symbol, f.days, x.close AS start_close
    FROM first_day f JOIN x ON x.symbol = f.symbol AND x.date = f.first_date
)
, returns AS (
    SELECT s.symbol, s.days::INTEGER AS days,
           CASE WHEN s.start_close <> 0 THEN 100 * (e.end_close / s.start_close - 1) END AS window_return
    FROM start_close s JOIN end_close e ON s.symbol = e.symbol
)
"""

WINDOW_RETURNS = SCOPE + _RETURNS + "SELECT * FROM returns"

_SCORECARD = _RETURNS + _LATEST + _TRAILING + """
, scorecard AS (
    SELECT r.symbol, r.window_return, l.close AS latest_close, t.avg_volatility, l.market_health, l.volume
    FROM returns r JOIN latest l ON r.symbol = l.symbol LEFT JOIN trail t ON r.symbol = t.symbol
    WHERE r.days = 30 AND r.window_return IS NOT NULL
)
"""

ASSET_SCORECARD = SCOPE + _SCORECARD + "SELECT * FROM scorecard"

# The scorecard for each lookback preset and each momentum window, every scope cut from the whole table.
ASSET_SCORECARD_PRESETS = REFRESHED_TABLES + """
, presets(lookback, lookback_days) AS (
    VALUES (1, 90), (2, 180), (3, 365), (4, NULL)
)
, xp AS (
    SELECT p.lookback, p.lookback_days::INTEGER AS lookback_days, c.*
    FROM combined_metrics c, presets p
    WHERE p.lookback_days IS NULL OR c.date >= (SELECT max(date) FROM combined_metrics) - p.lookback_days
)
, p_last AS (SELECT lookback, symbol, max(date) AS last_date FROM xp GROUP BY lookback, symbol)
, p_end AS (
    SELECT DISTINCT x.lookback, x.symbol, x.close AS end_close
    FROM xp x JOIN p_last l ON x.lookback = l.lookback AND x.symbol = l.symbol AND x.date = l.last_date
)
, p_first AS (
    SELECT x.lookback, x.symbol, d.days, min(x.date) AS first_date
    FROM xp x JOIN p_last l ON x.lookback = l.lookback AND x.symbol = l.symbol, (VALUES (7), (30), (90)) d(days)
    WHERE x.date >= l.last_date - d.days GROUP BY x.lookback, x.symbol, d.days
)
, p_start AS (
    SELECT DISTINCT f.lookback, f.symbol, f.days, x.close AS start_close
    FROM p_first f JOIN xp x ON x.lookback = f.lookback AND x.symbol = f.symbol AND x.date = f.first_date
)
, p_returns AS (
    SELECT s.lookback, s.symbol, s.days::INTEGER AS days,
           CASE WHEN s.start_close <> 0 THEN 100 * (e.end_close / s.start_close - 1) END AS window_return
    FROM p_start s JOIN p_end e ON s.lookback = e.lookback AND s.symbol = e.symbol
)
, p_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY lookback, symbol ORDER BY date DESC, fear_greed DESC NULLS LAST) AS rn
        FROM xp
    ) WHERE rn = 1
)
, p_trail AS (
    SELECT lookback, symbol, avg(volatility) AS avg_volatility FROM (
        SELECT lookback, symbol, volatility,
               row_number() OVER (PARTITION BY lookback, symbol ORDER BY date DESC, fear_greed DESC NULLS LAST) AS rn
        FROM xp
    ) WHERE rn <= 7 GROUP BY lookback, symbol
)
SELECT l.lookback_days, r.days AS momentum_days, r.symbol, r.window_return,
       l.close AS latest_close, t.avg_volatility, l.market_health, l.volume
FROM p_returns r
JOIN p_latest l ON r.lookback = l.lookback AND r.symbol = l.symbol
LEFT JOIN p_trail t ON r.lookback = t.lookback AND r.symbol = t.symbol
WHERE r.window_return IS NOT NULL
"""

TOP_MOVERS = SCOPE + _SCORECARD + """
SELECT symbol, window_return, row_number() OVER (ORDER BY window_return DESC, symbol ASC)::INTEGER AS position
FROM scorecard
"""

DRIVER_SERIES = SCOPE + "\nUNION ALL\n".join(
    f"SELECT date, symbol, '{m}' AS metric, {m}::DOUBLE AS value FROM x"
    for m in ["close", "volume", "volatility", "market_health"]
)

CORRELATION_MATRIX = SCOPE + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS metric_x, '{b}' AS metric_y, {_pearson(f'{a}::DOUBLE', f'{b}::DOUBLE')} AS corr FROM x"
    for a in _METRICS
    for b in _METRICS
)

SYMBOL_SENTIMENT_CORR = REFRESHED_TABLES + f"""
SELECT symbol,
       {_pearson('returns', 'fear_greed::DOUBLE')} AS corr_returns,
       {_pearson('volatility', 'fear_greed::DOUBLE')} AS corr_volatility,
       {_pearson('volume_change', 'fear_greed::DOUBLE')} AS corr_volume_change,
       regr_count(returns, fear_greed)::BIGINT AS pairs
FROM combined_metrics GROUP BY symbol
"""

REGIME_STATS = REFRESHED_TABLES + f"""
SELECT {_regime('fear_greed')} AS regime, count(*)::BIGINT AS rows, count(DISTINCT symbol)::BIGINT AS symbols,
       avg(returns) AS mean_returns, avg(volatility) AS mean_volatility, avg(volume_change) AS mean_volume_change
FROM combined_metrics WHERE fear_greed IS NOT NULL GROUP BY 1
"""

_OVERLAY = """
, overlay AS (
    SELECT x.date, x.symbol, x.close, x.fear_greed, y.fear_greed AS fear_greed_sentiment
    FROM x LEFT JOIN y ON x.date = y.date
)
"""

SENTIMENT_OVERLAY = SCOPE + _OVERLAY + "SELECT * FROM overlay"

SENTIMENT_PRICE_CORR = SCOPE + _OVERLAY + f"""
SELECT {_pearson('close', 'fear_greed::DOUBLE')} AS corr FROM overlay
"""

SENTIMENT_TIMELINE = SCOPE + f"SELECT date, fear_greed, {_regime('fear_greed')} AS regime FROM y"

SENTIMENT_SUMMARY = SCOPE + f"""
, ranked AS (SELECT fear_greed, row_number() OVER (ORDER BY date DESC, fear_greed DESC) AS rn FROM y)
, s AS (
    SELECT max(CASE WHEN rn = 1 THEN fear_greed END) AS latest,
           max(CASE WHEN rn = 8 THEN fear_greed END) AS base,
           avg(fear_greed) AS mean, count(*) AS n
    FROM ranked
)
SELECT latest::INTEGER AS latest, mean::DOUBLE AS mean,
       CASE WHEN n > 7 AND base <> 0 THEN 100 * (latest::DOUBLE / base - 1) END AS change_pct,
       {_regime('latest')} AS regime
FROM s WHERE n > 0
"""


def _kpis(scope_table: str) -> str:
    return f"""
, h AS (SELECT date, avg(market_health) AS v FROM {scope_table} GROUP BY date)
, vo AS (SELECT date, avg(volatility) AS v FROM {scope_table} GROUP BY date)
, q AS (SELECT date, coalesce(sum(volume), 0)::DOUBLE AS v FROM {scope_table} GROUP BY date)
, series AS (
    SELECT 'health' AS kpi, date, 0 AS tie, v, 4 AS periods FROM h
    UNION ALL SELECT 'volatility', date, 0, v, 5 FROM vo
    UNION ALL SELECT 'volume', date, 0, v, 5 FROM q
    UNION ALL SELECT 'sentiment', date, fear_greed, fear_greed::DOUBLE, 7 FROM y
)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kpi ORDER BY date DESC, tie DESC) AS rn
    FROM series WHERE v IS NOT NULL
)
, kpis AS (
    SELECT kpi,
           max(CASE WHEN rn = 1 THEN v END) * CASE WHEN kpi = 'volatility' THEN 100.0 ELSE 1.0 END AS value,
           CASE WHEN count(*) > max(periods) AND max(CASE WHEN rn = periods + 1 THEN v END) <> 0
                THEN 100 * (max(CASE WHEN rn = 1 THEN v END) / max(CASE WHEN rn = periods + 1 THEN v END) - 1)
           END AS delta_pct
    FROM ranked GROUP BY kpi
    HAVING (SELECT count(*) FROM {scope_table}) > 0
)
"""


PORTFOLIO_KPIS = SCOPE + _kpis("x") + "SELECT * FROM kpis"

KPI_TILES = SCOPE + _kpis("x") + f"""
SELECT kpi,
       CASE kpi WHEN 'health' THEN 'Portfolio Health (avg)' WHEN 'volatility' THEN 'Realized Volatility'
                WHEN 'volume' THEN 'Daily Notional Flow' WHEN 'sentiment' THEN 'Fear & Greed Index' END AS title,
       CASE WHEN kpi IN ('health', 'volume') THEN {_compact('value', '$')}
            WHEN kpi = 'volatility' THEN format('{{:.2f}}', value) || '%'
            ELSE format('{{:.0f}}', value) || '/100' END AS value_text,
       format('{{:.1f}}', delta_pct) ||
       CASE kpi WHEN 'health' THEN '% vs prior window' WHEN 'volatility' THEN '% change'
                WHEN 'volume' THEN '% WoW' ELSE '% vs last week' END AS delta_text
FROM kpis
"""

DEFAULT_BRIEFING_KPIS = SCOPE + _UNIVERSE + """
, picked AS (SELECT * FROM combined_metrics WHERE symbol IN (SELECT symbol FROM chosen))
, xd AS (SELECT * FROM picked WHERE date >= (SELECT max(date) FROM picked) - 90)
""" + _kpis("xd") + "SELECT * FROM kpis"
