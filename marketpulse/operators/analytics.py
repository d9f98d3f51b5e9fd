"""Reporting analytics over the scoped combined metrics and the sentiment series.

Per-symbol results shuffle once on symbol, where a partition holds at most one
row per day (times repeated sentiment days). Portfolio-wide series aggregate by
date first (partial aggregation before the shuffle), so every ordered series
that follows is bounded by the number of calendar days, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.numeric import pct_change, pearson, self_correlation
from marketpulse.functions.regime import sentiment_regime
from marketpulse.functions.text import compact_number, fixed, grouped, signed_fixed
from marketpulse.operators.scope import LOOKBACK_PRESETS
from marketpulse.session import broadcast_if_small

# Momentum windows of the report, in calendar days, and the default one.
MOMENTUM_DAYS = (7, 30, 90)
DEFAULT_PERFORMANCE_DAYS = 30

# Rows of the trailing volatility mean.
TRAILING_ROWS = 7

# Metrics of the correlation matrix, in display order.
CORRELATION_METRICS = ["close", "volume", "volatility", "returns", "volume_change", "fear_greed", "market_health"]

# The four market drivers of the driver series.
DRIVER_METRICS = ["close", "volume", "volatility", "market_health"]

# Observations back of each KPI delta (health depends on the performance window).
VOLATILITY_DELTA_PERIODS = 5
VOLUME_DELTA_PERIODS = 5
SENTIMENT_DELTA_PERIODS = 7

# KPI tiles: title and the text that follows the delta.
KPI_TITLES = {
    "health": "Portfolio Health (avg)",
    "volatility": "Realized Volatility",
    "volume": "Daily Notional Flow",
    "sentiment": "Fear & Greed Index",
}
KPI_DELTA_SUFFIXES = {
    "health": "% vs prior window",
    "volatility": "% change",
    "volume": "% WoW",
    "sentiment": "% vs last week",
}


# --- daily portfolio series -------------------------------------------------


def daily_health(scoped: DataFrame) -> DataFrame:
    """Unweighted mean market health across symbols per date (dates with no value dropped)."""
    return (
        scoped.groupBy("date")
        .agg(F.avg("market_health").alias("market_health"))
        .where(F.col("market_health").isNotNull())
    )


def daily_volume(scoped: DataFrame) -> DataFrame:
    """Total traded notional per date; a date whose volumes are all NULL sums to 0."""
    return scoped.groupBy("date").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("daily_volume")
    )


def daily_volatility(scoped: DataFrame) -> DataFrame:
    """Mean volatility per date over non-NULL values; dates with none are left out."""
    return (
        scoped.groupBy("date")
        .agg(F.avg("volatility").alias("volatility"))
        .where(F.col("volatility").isNotNull())
    )


def daily_rollup(combined: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """One row per date: rows, symbols, mean sentiment, volatility and health, and the traded volume.

    Means are over non-NULL values and NULL where there is none; the volume is then 0.
    To tell symbols apart, all rows are shuffled. ``prices``, the price rows of the same dates with
    one row per symbol and date, are counted instead, if given.
    """
    figures = {
        "rows": F.count(F.lit(1)),
        "symbols": F.count_distinct("symbol"),
        **{c: F.avg(c) for c in ("fear_greed", "volatility", "market_health") if c in combined.columns},
        "volume": F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint"),
    }
    if prices is None:
        return combined.groupBy("date").agg(*[f.alias(name) for name, f in figures.items()])
    days = combined.groupBy("date").agg(*[f.alias(name) for name, f in figures.items() if name != "symbols"])
    symbols = prices.groupBy("date").agg(F.count(F.lit(1)).alias("symbols"))
    return days.join(symbols, "date").select("date", *figures)


# --- per-symbol results -----------------------------------------------------


def _newest_first(*ties: str) -> list[Column]:
    return [F.col("date").desc()] + [F.col(t).desc_nulls_last() for t in ties]


def latest_snapshot(scoped: DataFrame) -> DataFrame:
    """The newest row of each symbol, ties broken by the greatest fear_greed; NULLs kept."""
    w = Window.partitionBy("symbol").orderBy(*_newest_first("fear_greed"))
    return scoped.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _window_start(days: int) -> Column:
    """Close of the earliest row dated on or after the symbol's last date minus ``days``."""
    in_window = F.col("date") >= F.date_sub(F.col("_last_date"), days)
    return F.min_by(F.col("close"), F.when(in_window, F.col("date")))


def _with_symbol_context(scoped: DataFrame) -> DataFrame:
    """Adds each symbol's last date and each row's position counted from the newest."""
    by_symbol = Window.partitionBy("symbol")
    newest = Window.partitionBy("symbol").orderBy(*_newest_first("fear_greed"))
    return scoped.withColumn("_last_date", F.max("date").over(by_symbol)).withColumn(
        "_rn", F.row_number().over(newest)
    )


def window_returns(scoped: DataFrame, days: Sequence[int] = MOMENTUM_DAYS) -> DataFrame:
    """Per symbol and window: 100 * (last close / first close on or after last date - days - 1).

    NULLs are not skipped at either end; a zero start gives NULL and a single row 0.
    """
    x = _with_symbol_context(scoped.select("symbol", "date", "close", "fear_greed"))
    aggs = [F.max_by("close", "date").alias("_end")] + [_window_start(d).alias(f"_start_{d}") for d in days]
    g = x.groupBy("symbol").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(int(d)).alias("days"), pct_change(F.col("_end"), F.col(f"_start_{d}")).alias("window_return"))
            for d in days
        ]
    )
    return g.select("symbol", F.inline(rows))


def window_return(scoped: DataFrame, days: int = DEFAULT_PERFORMANCE_DAYS) -> DataFrame:
    """Per symbol return over one momentum window, as (symbol, window_return)."""
    return window_returns(scoped, (days,)).select("symbol", "window_return")


def trailing_volatility(scoped: DataFrame, rows: int = TRAILING_ROWS) -> DataFrame:
    """Mean of the non-NULL volatility among each symbol's newest ``rows`` rows."""
    w = Window.partitionBy("symbol").orderBy(*_newest_first("fear_greed"))
    newest = scoped.select("symbol", "date", "fear_greed", "volatility").withColumn("_rn", F.row_number().over(w))
    return newest.where(F.col("_rn") <= rows).groupBy("symbol").agg(F.avg("volatility").alias("avg_volatility"))


def asset_scorecard(
    scoped: DataFrame, days: int = DEFAULT_PERFORMANCE_DAYS, rows: int = TRAILING_ROWS
) -> DataFrame:
    """Per symbol: window return, latest close, trailing volatility, latest health and volume.

    One window pass and one aggregate over a single exchange on symbol.
    Symbols without a window return are dropped.
    """
    x = _with_symbol_context(scoped)
    latest = F.col("_rn") == 1
    g = x.groupBy("symbol").agg(
        F.max_by("close", "date").alias("_end"),
        _window_start(days).alias("_start"),
        F.max(F.when(latest, F.col("close"))).alias("latest_close"),
        F.avg(F.when(F.col("_rn") <= rows, F.col("volatility"))).alias("avg_volatility"),
        F.max(F.when(latest, F.col("market_health"))).alias("market_health"),
        F.max(F.when(latest, F.col("volume"))).alias("volume"),
    )
    scored = g.select(
        "symbol",
        pct_change(F.col("_end"), F.col("_start")).alias("window_return"),
        "latest_close",
        "avg_volatility",
        "market_health",
        F.col("volume").cast("bigint"),
    )
    return scored.where(F.col("window_return").isNotNull())


def scorecard_presets(
    combined: DataFrame,
    lookbacks: Sequence[int | None] = LOOKBACK_PRESETS,
    days: Sequence[int] = MOMENTUM_DAYS,
    rows: int = TRAILING_ROWS,
) -> DataFrame:
    """The asset scorecard of every symbol for each lookback preset and momentum window.

    Equal to ``asset_scorecard(scoped_metrics(combined, None, lookback), d)`` for
    each pair, computed in one window pass and one aggregate instead of one
    scan per pair. A lookback keeps a suffix of each symbol's dates, so its
    newest ``rows`` rows in scope are the newest rows overall that fall in
    scope, and its window start is the first row in both the window and the
    scope. Symbols with no row in a scope, or no window return, are left out.
    """
    latest = combined.select(F.max("date")).scalar()
    flags = {
        f"_in{i}": F.lit(True) if lb is None else F.col("date") >= F.date_sub(latest, int(lb))
        for i, lb in enumerate(lookbacks)
    }
    x = _with_symbol_context(combined.withColumns(flags))
    newest = F.col("_rn") == 1
    aggs = [
        F.max_by("close", "date").alias("_end"),
        F.max(F.when(newest, F.col("close"))).alias("latest_close"),
        F.max(F.when(newest, F.col("market_health"))).alias("market_health"),
        F.max(F.when(newest, F.col("volume"))).alias("volume"),
    ]
    cells = []
    for i, lb in enumerate(lookbacks):
        flag = F.col(f"_in{i}")
        aggs.append(F.max(newest & flag).alias(f"_any{i}"))
        aggs.append(F.avg(F.when(flag & (F.col("_rn") <= rows), F.col("volatility"))).alias(f"_vol{i}"))
        for d in days:
            start = F.when(flag & (F.col("date") >= F.date_sub(F.col("_last_date"), int(d))), F.col("date"))
            aggs.append(F.min_by(F.col("close"), start).alias(f"_start{i}_{d}"))
            cells.append(
                F.struct(
                    F.lit(lb).cast("int").alias("lookback_days"),
                    F.lit(int(d)).alias("momentum_days"),
                    F.col(f"_any{i}").alias("_in_scope"),
                    pct_change(F.col("_end"), F.col(f"_start{i}_{d}")).alias("window_return"),
                    F.col(f"_vol{i}").alias("avg_volatility"),
                )
            )
    g = x.groupBy("symbol").agg(*aggs)
    return (
        g.select("symbol", "latest_close", "market_health", "volume", F.inline(F.array(*cells)))
        .where(F.col("_in_scope") & F.col("window_return").isNotNull())
        .select(
            "lookback_days",
            "momentum_days",
            "symbol",
            "window_return",
            "latest_close",
            "avg_volatility",
            "market_health",
            F.col("volume").cast("bigint"),
        )
    )


def ordered_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position in a total order, computed without a single-task window.

    The frame is range-partitioned by the order and checkpointed, so each row's
    partition and in-partition index are fixed; a position is the in-partition
    index plus the row count of all earlier partitions (one small row per partition).
    """
    ranked = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("_id", 33)
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = ranked.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("int")).drop(
        "_id", "_part", "_offset"
    )


def top_movers(scorecard: DataFrame) -> DataFrame:
    """All scorecard symbols by window return, best first (ties by symbol), with positions."""
    order = [F.col("window_return").desc(), F.col("symbol").asc()]
    return ordered_positions(scorecard.select("symbol", "window_return"), order)


def driver_series(scoped: DataFrame, metrics: Sequence[str] = DRIVER_METRICS) -> DataFrame:
    """Long per-symbol daily series of the market drivers, one row per (row, metric)."""
    wide = scoped.select("date", "symbol", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["date", "symbol"], list(metrics), "metric", "value")


def correlation_matrix(scoped: DataFrame, metrics: Sequence[str] = CORRELATION_METRICS) -> DataFrame:
    """Pooled pairwise-complete Pearson correlations as a long len(metrics)^2 matrix.

    Each row becomes one (pair, x, y) row per unordered pair of metrics, and one
    aggregate grouped by pair computes every correlation; partial aggregation
    leaves at most one row per pair in each task before the shuffle. The matrix
    is expanded symmetrically and its diagonal is exactly 1 where defined.
    Constant or too-short pairs give NULL, never an error.
    """
    metrics = list(metrics)
    pairs = [(a, b) for i, a in enumerate(metrics) for b in metrics[i:]]
    cells = F.array(
        *[
            F.struct(F.lit(k).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for k, (a, b) in enumerate(pairs)
        ]
    )
    stats = scoped.select(F.inline(cells)).groupBy("pair").agg(
        pearson(F.col("x"), F.col("y")).alias("_cross"), self_correlation(F.col("x")).alias("_self")
    )
    # Every pair keeps its cells on an empty scope: the pair index has one row per pair.
    index = scoped.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair"))
    by_pair = F.broadcast(index).join(stats, "pair", "left")
    placed = None
    for k, (a, b) in enumerate(pairs):
        orders = [(a, b)] if a == b else [(a, b), (b, a)]
        value = F.col("_self") if a == b else F.col("_cross")
        cell = F.array(*[F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), value.alias("corr")) for x, y in orders])
        placed = F.when(F.col("pair") == k, cell) if placed is None else placed.when(F.col("pair") == k, cell)
    return by_pair.select(F.inline(placed))


def symbol_sentiment_corr(combined: DataFrame) -> DataFrame:
    """Per symbol over its whole history: correlation of returns, volatility and volume change with sentiment."""
    fg = F.col("fear_greed").cast("double")
    return combined.groupBy("symbol").agg(
        pearson(F.col("returns"), fg).alias("corr_returns"),
        pearson(F.col("volatility"), fg).alias("corr_volatility"),
        pearson(F.col("volume_change"), fg).alias("corr_volume_change"),
        F.regr_count(F.col("returns"), fg).cast("bigint").alias("pairs"),
    )


def regime_stats(combined: DataFrame) -> DataFrame:
    """Per sentiment regime, pooled over symbols and history: rows, symbols and feature means.

    Two aggregates: per (regime, symbol) first, which spreads the shuffle over
    symbols, then per regime over those partial sums, so no task ever holds
    one of only five regimes' rows.
    """
    tagged = combined.where(F.col("fear_greed").isNotNull()).withColumn(
        "regime", sentiment_regime(F.col("fear_greed"))
    )
    features = ["returns", "volatility", "volume_change"]
    per_symbol = tagged.groupBy("regime", "symbol").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in features],
        *[F.count(c).alias(f"_n_{c}") for c in features],
    )
    return per_symbol.groupBy("regime").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("symbols"),
        *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(f"mean_{c}") for c in features],
    )


# --- sentiment --------------------------------------------------------------


def sentiment_overlay(scoped: DataFrame, scoped_sent: DataFrame) -> DataFrame:
    """Scoped prices beside the scoped sentiment score of their date (left join).

    The row's own fear_greed keeps its name; the joined score is fear_greed_sentiment.
    """
    right = scoped_sent.select("date", F.col("fear_greed").alias("fear_greed_sentiment"))
    joined = scoped.select("date", "symbol", "close", "fear_greed").join(broadcast_if_small(right), "date", "left")
    return joined.select("date", "symbol", "close", "fear_greed", "fear_greed_sentiment")


def sentiment_price_corr(overlay: DataFrame) -> DataFrame:
    """One pooled correlation of close with the overlay's own fear_greed column."""
    return overlay.agg(pearson(F.col("close"), F.col("fear_greed").cast("double")).alias("corr"))


def sentiment_timeline(scoped_sent: DataFrame) -> DataFrame:
    """Scoped sentiment scores with their regime band."""
    return scoped_sent.select("date", "fear_greed", sentiment_regime(F.col("fear_greed")).alias("regime"))


def newest_values(
    series: DataFrame, value: str, ties: Sequence[str] = (), count: int = 8, by: Sequence[str] = ()
) -> DataFrame:
    """The newest ``count`` non-NULL values of a series, numbered from 1 (newest) as ``_rn``.

    Per group of ``by`` this is a top-k window; without groups a top-k scan
    (each partition keeps only its newest ``count`` rows).
    """
    s = series.where(F.col(value).isNotNull())
    order = [F.col("date").desc()] + [F.col(t).desc() for t in ties]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= count)
    top = s.orderBy(*order).limit(count)
    return top.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))


def pct_delta(
    series: DataFrame, value: str, periods: int = 7, ties: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Latest value and 100 * (latest / value ``periods`` observations earlier - 1).

    NULLs are dropped first; the delta is NULL with ``periods`` or fewer values
    or a zero baseline. One row per group (one row in all without groups, with
    ``observations`` 0 when the series is empty).
    """
    newest = newest_values(series, value, ties, periods + 1, by)
    g = newest.groupBy(*by).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(value))).alias("latest"),
        F.max(F.when(F.col("_rn") == periods + 1, F.col(value))).alias("_base"),
        F.count(F.lit(1)).alias("observations"),
    )
    delta = F.when(F.col("observations") > periods, pct_change(F.col("latest"), F.col("_base")))
    return g.select(*by, "latest", delta.alias("delta_pct"), "observations")


def sentiment_summary(scoped_sent: DataFrame, periods: int = SENTIMENT_DELTA_PERIODS) -> DataFrame:
    """Latest score, mean over the window, change over ``periods`` observations and regime.

    No row when the window is empty.
    """
    mean = scoped_sent.select(F.avg("fear_greed")).scalar()
    d = pct_delta(scoped_sent, "fear_greed", periods, ties=["fear_greed"])
    return d.where(F.col("observations") > 0).select(
        F.col("latest").cast("int").alias("latest"),
        mean.cast("double").alias("mean"),
        F.col("delta_pct").alias("change_pct"),
        sentiment_regime(F.col("latest")).alias("regime"),
    )


def health_delta_periods(performance_days: int) -> int:
    """Observations back of the health delta: one per full week of the window, at least one."""
    return max(int(performance_days) // 7, 1)


def portfolio_kpis(
    scoped: DataFrame, scoped_sent: DataFrame, performance_days: int = DEFAULT_PERFORMANCE_DAYS
) -> DataFrame:
    """The headline KPIs of a scope; see ``kpis_of_days``."""
    return kpis_of_days(daily_rollup(scoped), scoped_sent, performance_days)


def kpis_of_days(days: DataFrame, scoped_sent: DataFrame, performance_days: int = DEFAULT_PERFORMANCE_DAYS) -> DataFrame:
    """Four headline KPIs: (kpi, latest value, percent change against a fixed number of observations back).

    ``days`` is a daily rollup, computed from a scope or read from a store. An empty series
    omits its KPI and an empty scope omits all four.
    """
    series = [
        ("health", "market_health", health_delta_periods(performance_days)),
        ("volatility", "volatility", VOLATILITY_DELTA_PERIODS),
        ("volume", "volume", VOLUME_DELTA_PERIODS),
    ]
    value = lambda kpi, c, periods: F.struct(F.lit(kpi).alias("kpi"), F.lit(0).alias("_tie"), F.col(c).cast("double").alias("_value"), F.lit(periods).alias("_periods"))
    s = days.select("date", F.inline(F.array(*[value(*x) for x in series])))
    sentiment = [F.lit("sentiment").alias("kpi"), F.col("fear_greed").alias("_tie"), F.col("fear_greed").cast("double").alias("_value")]
    s = s.unionByName(scoped_sent.select("date", *sentiment, F.lit(SENTIMENT_DELTA_PERIODS).alias("_periods")))
    s = s.where(F.col("_value").isNotNull())
    w = Window.partitionBy("kpi").orderBy(F.col("date").desc(), F.col("_tie").desc())
    newest = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("_periods") + 1)
    g = newest.groupBy("kpi").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("_value"))).alias("_latest"),
        F.max(F.when(F.col("_rn") == F.col("_periods") + 1, F.col("_value"))).alias("_base"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_periods").alias("_periods"),
    )
    scale = F.when(F.col("kpi") == "volatility", F.lit(100.0)).otherwise(F.lit(1.0))
    out = g.select(
        "kpi",
        (F.col("_latest") * scale).alias("value"),
        F.when(F.col("_n") > F.col("_periods"), pct_change(F.col("_latest"), F.col("_base"))).alias("delta_pct"),
    )
    # Every day has a volume, so without that KPI there is no day in scope.
    in_scope = F.max(F.col("kpi") == "volume").over(Window.partitionBy(F.lit(0)))
    return out.withColumn("_any", in_scope).where("_any").drop("_any")


# --- display formatting -----------------------------------------------------


def _by_kpi(mapping: dict[str, str]) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(F.col("kpi") == k, F.lit(v)) if expr is None else expr.when(F.col("kpi") == k, F.lit(v))
    return expr


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """Display labels of the KPI tiles: title, value text and delta text."""
    kpi = F.col("kpi")
    value = F.col("value")
    value_text = (
        F.when(kpi.isin("health", "volume"), compact_number(value, "$"))
        .when(kpi == "volatility", F.concat(fixed(value, 2), F.lit("%")))
        .when(kpi == "sentiment", F.concat(fixed(value, 0), F.lit("/100")))
    )
    delta_text = F.concat(fixed(F.col("delta_pct"), 1), _by_kpi(KPI_DELTA_SUFFIXES))
    return kpis.select(
        "kpi", _by_kpi(KPI_TITLES).alias("title"), value_text.alias("value_text"), delta_text.alias("delta_text")
    )


def snapshot_view(snapshot: DataFrame) -> DataFrame:
    """Symbol, date, close, returns and volatility in percent, fear_greed and market health."""
    return snapshot.select(
        "symbol",
        "date",
        "close",
        (F.col("returns") * 100).alias("returns"),
        (F.col("volatility") * 100).alias("volatility"),
        "fear_greed",
        "market_health",
    )


def format_metrics(snapshot: DataFrame) -> DataFrame:
    """Display text of a snapshot: dollars with commas, signed percent returns, percent volatility.

    Close with 2 decimals, returns and volatility (in percent) with 2, the score
    with 0 and market health as dollars with 0; NULL stays NULL.
    """
    v = snapshot_view(snapshot)
    return v.select(
        "symbol",
        "date",
        F.concat(F.lit("$"), grouped(F.col("close"), 2)).alias("close_text"),
        F.concat(signed_fixed(F.col("returns"), 2), F.lit("%")).alias("returns_text"),
        F.concat(fixed(F.col("volatility"), 2), F.lit("%")).alias("volatility_text"),
        fixed(F.col("fear_greed"), 0).alias("fear_greed_text"),
        F.concat(F.lit("$"), grouped(F.col("market_health"), 0)).alias("health_text"),
    )


def snapshot_table(snapshot: DataFrame) -> DataFrame:
    """The latest position snapshot with the report's display formatting."""
    return format_metrics(snapshot)


def compact_numbers(volume: DataFrame) -> DataFrame:
    """Daily traded notional with its compact dollar label."""
    return volume.select("date", "daily_volume", compact_number(F.col("daily_volume"), "$").alias("label"))
