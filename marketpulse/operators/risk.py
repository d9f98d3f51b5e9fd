"""Risk of the tracked symbols: episodes of high volatility, and losses of the portfolio by weighting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.operators.scope import lookback_filter

VOLATILITY_THRESHOLD = 0.1
WHAT_IF_DAYS = 365
WEIGHTINGS = ["equal", "volume", "calm"]


def volatility_episodes(prices: DataFrame, threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """Longest runs of successive rows of a symbol whose volatility exceeds ``threshold``.

    A row at or below the threshold or without volatility ends a run, a day without a row
    does not. ``open`` says that the run reaches the symbol's latest row. The window and
    the aggregate share one shuffle on symbol.
    """
    by_symbol = Window.partitionBy("symbol")
    high = F.coalesce(F.col("volatility") > threshold, F.lit(False))
    rows = prices.select("symbol", "date", "volatility").withColumns(
        {
            "_ended": F.count_if(~high).over(by_symbol.orderBy("date")),
            "_latest": F.max("date").over(by_symbol),
        }
    )
    return rows.where(high).groupBy("symbol", "_ended").agg(
        F.min("date").alias("started"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("volatility").alias("peak"),
        (F.max("date") == F.max("_latest")).alias("open"),
    ).drop("_ended")


def new_alerts(episodes: DataFrame, log: DataFrame) -> DataFrame:
    """Episodes that the alert log does not hold yet: those to page for."""
    return episodes.join(log.select("symbol", "started"), ["symbol", "started"], "left_anti").select(*episodes.columns)


def updated_alert_log(episodes: DataFrame, log: DataFrame) -> DataFrame:
    """The alert log with the present state of every episode, one entry per symbol and start date.

    Entries whose episode later corrections removed stay, since they were paged.
    """
    return new_alerts(log, episodes).unionByName(episodes)


def _weighted_means(value: str) -> list[Column]:
    x = F.col(value)
    return [(F.sum(F.col(w) * x) / F.sum(F.when(x.isNotNull(), F.col(w)))).alias(w) for w in WEIGHTINGS]


def portfolio_what_if(prices: DataFrame, days: int = WHAT_IF_DAYS) -> DataFrame:
    """Value at risk, expected shortfall and stress loss of the portfolio under each weighting.

    Symbols weigh the same (equal), as their mean volume (volume) or as the inverse of their
    mean volatility (calm), over the last ``days`` days; those without a positive weight are
    left out. Losses are positive. The stress loss takes every symbol's worst day at once.
    Ranking sees one row per weighting and day, however many symbols there are.
    """
    recent = lookback_filter(prices, days).select("date", "symbol", "volume", "volatility", "returns")
    stats = recent.groupBy("symbol").agg(
        F.max(F.lit(1.0)).alias("equal"),
        F.avg("volume").alias("volume"),
        F.try_divide(F.lit(1.0), F.avg("volatility")).alias("calm"),
        F.min("returns").alias("lowest"),
    )
    weights = stats.select("symbol", "lowest", *[F.when(F.col(w) > 0, F.col(w)).alias(w) for w in WEIGHTINGS])
    daily = recent.select("date", "symbol", "returns").join(weights, "symbol").groupBy("date").agg(*_weighted_means("returns"))
    daily = daily.unpivot(["date"], WEIGHTINGS, "weighting", "value").where(F.col("value").isNotNull())
    by_weighting = Window.partitionBy("weighting")
    ranked = daily.withColumns({"_rank": F.row_number().over(by_weighting.orderBy("value")), "_n": F.count(F.lit(1)).over(by_weighting)})
    worst = lambda share: F.floor(F.col("_n") / share) + 1
    losses = ranked.groupBy("weighting").agg(
        F.count(F.lit(1)).alias("days"),
        (-F.max(F.when(F.col("_rank") == worst(20), F.col("value")))).alias("var_95"),
        (-F.max(F.when(F.col("_rank") == worst(100), F.col("value")))).alias("var_99"),
        (-F.avg(F.when(F.col("_rank") <= worst(20), F.col("value")))).alias("shortfall_95"),
    )
    stress = weights.agg(*_weighted_means("lowest")).unpivot([], WEIGHTINGS, "weighting", "_lowest")
    return losses.join(stress, "weighting").select("*", (-F.col("_lowest")).alias("stress_loss")).drop("_lowest")
