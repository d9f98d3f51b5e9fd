"""Declared schemas of the landed inputs and the refreshed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_BARS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("preferred_rank", T.IntegerType()),
    ]
)

SENTIMENT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

AUDIT_LOG = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("issues_found", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

SENTIMENT_INDEX = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("fear_greed", T.IntegerType()),
    ]
)

BAR_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]
FEATURE_COLUMNS = ["returns", "volatility", "volume_change"]
PRICE_DATA_COLUMNS = BAR_COLUMNS + FEATURE_COLUMNS
COMBINED_COLUMNS = PRICE_DATA_COLUMNS + ["fear_greed", "market_health"]
SENTIMENT_COLUMNS = ["date", "fear_greed"]


class MissingColumnsError(ValueError):
    """A landed file lacks a column that its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Apply a declared schema by name.

    Every declared column must be present (exact, case-sensitive name) and is
    cast to its declared type; columns beyond the schema pass through after
    the declared ones, unchanged.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    declared = {f.name for f in schema.fields}
    return df.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields],
        *[F.col(f"`{c}`") for c in df.columns if c not in declared],
    )
