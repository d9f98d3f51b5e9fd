"""Per-symbol price features and the combined table.

Deduplication shuffles on (symbol, date), so a symbol quoted by dozens of
sources spreads over all its days; the feature windows then shuffle the
deduplicated bars on symbol, where each partition holds at most one row per
day. The three features share one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.functions.numeric import change_ratio
from marketpulse.session import broadcast_if_small, spread

# Rows in the rolling volatility window (the row and its six predecessors).
VOLATILITY_ROWS = 7

# Missing inputs of the market health score are read as these values.
HEALTH_DEFAULT_VOLUME = 0
HEALTH_DEFAULT_VOLATILITY = 0.0
HEALTH_DEFAULT_FEAR_GREED = 50



def _by_symbol() -> Window:
    """Each symbol's rows in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def dedup_bars(bars: DataFrame, order_by: str = "ingest_seq", rows: int | None = None) -> DataFrame:
    """One bar per (symbol, date): the one with the lowest ``order_by``.

    Rows sharing that value are identical copies and count once. Few bars repeat, so they are
    divided before they are sorted: sorting whole input splits first would spill them to disk.
    ``rows`` is the number of bars, if known.
    """
    w = Window.partitionBy("symbol", "date").orderBy(F.col(order_by).asc_nulls_last())
    return spread(bars, rows, "symbol", "date").withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _filled(c: str) -> Column:
    """The last non-NULL value of ``c`` up to the row, per symbol in date order."""
    return F.last(c, ignorenulls=True).over(_by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def daily_returns(bars: DataFrame, fill: bool = True) -> DataFrame:
    """returns = close / previous close - 1 per symbol, with the close forward-filled.

    NULL on the first row, for a missing value and for a zero baseline. With
    ``fill=False`` the raw close is used. The stored close keeps its NULLs.
    """
    c = _filled("close") if fill else F.col("close")
    df = bars.withColumn("_c", c)
    return df.withColumn("returns", change_ratio(F.col("_c"), F.lag("_c").over(_by_symbol()))).drop("_c")


def volume_change(bars: DataFrame, fill: bool = True) -> DataFrame:
    """volume_change = volume / previous volume - 1 per symbol, as ``daily_returns``."""
    v = _filled("volume") if fill else F.col("volume")
    df = bars.withColumn("_v", v)
    return df.withColumn("volume_change", change_ratio(F.col("_v"), F.lag("_v").over(_by_symbol()))).drop(
        "_v"
    )


def rolling_volatility(df: DataFrame, rows: int = VOLATILITY_ROWS) -> DataFrame:
    """Sample standard deviation of the last ``rows`` returns; NULL unless all of them exist.

    The window counts rows, not days, so calendar gaps are ignored.
    """
    frame = _by_symbol().rowsBetween(-(rows - 1), Window.currentRow)
    vol = F.when(F.count("returns").over(frame) == rows, F.stddev_samp("returns").over(frame))
    return df.withColumn("volatility", vol)


def price_features(deduped: DataFrame, fill: bool = True, rows: int | None = None) -> DataFrame:
    """The price_data table: bars with returns, volatility and volume_change; ``rows`` is their number, if known."""
    bars = spread(deduped.select(*schemas.BAR_COLUMNS), rows, "symbol")
    df = volume_change(daily_returns(bars, fill), fill)
    return rolling_volatility(df).select(*schemas.PRICE_DATA_COLUMNS)


def attach_sentiment(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join on the exact date: k matching scores give k rows, none gives NULL.

    The sentiment side is one row per feed entry and is broadcast after its size
    is checked, so the large price side is never shuffled for the join.
    """
    scores = sentiment.select("date", "fear_greed").where(F.col("date").isNotNull())
    return prices.join(broadcast_if_small(scores), "date", "left")


def market_health_expr(volume: Column, volatility: Column, fear_greed: Column) -> Column:
    """volume * (1 - volatility) * fear_greed / 100 with missing inputs read as 0, 0 and 50.

    Not clamped: the score is negative when volatility exceeds 1.
    """
    v = F.coalesce(volume, F.lit(HEALTH_DEFAULT_VOLUME)).cast("double")
    s = F.lit(1.0) - F.coalesce(volatility, F.lit(HEALTH_DEFAULT_VOLATILITY))
    g = F.coalesce(fear_greed, F.lit(HEALTH_DEFAULT_FEAR_GREED)).cast("double")
    return v * s * g / F.lit(100.0)


def market_health(df: DataFrame) -> DataFrame:
    """Adds the market health score; its stored inputs keep their NULLs."""
    return df.withColumn(
        "market_health", market_health_expr(F.col("volume"), F.col("volatility"), F.col("fear_greed"))
    )


def combined_metrics(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """The combined_metrics table: price_data beside the day's score, with market health."""
    return market_health(attach_sentiment(prices, sentiment)).select(*schemas.COMBINED_COLUMNS)
