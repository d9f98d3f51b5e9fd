"""Refresh jobs over a folder of landed tables, one function per result.

Every function takes (spark, root), where ``root`` holds price_bars,
watchlist and sentiment_pages as Parquet datasets, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.operators import scope
from marketpulse.operators.features import dedup_bars as dedup
from marketpulse.operators.features import price_features as features
from marketpulse.plans.refresh import COMBINED_METRICS, landing_path, load_landing, refresh_from_landing, refreshed_tables
from marketpulse.session import new_run_dir
from marketpulse.sources.landing import DEFAULT_START_DATE, read_landed


def refresh_market_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the full refresh into a fresh folder and return the stored combined_metrics."""
    result = refresh_from_landing(spark, root, new_run_dir(spark, "refresh"))
    return result.tables[COMBINED_METRICS]


def ingest_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars of configured symbols from the start date, invalid prices made NULL."""
    return load_landing(spark, root).bars


def parse_sentiment_feed(spark: SparkSession, root: str) -> DataFrame:
    """One (date, fear_greed) row per entry of the sentiment pages."""
    return load_landing(spark, root).sentiment


def dedup_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per symbol and day: the first landed delivery."""
    return dedup(load_landing(spark, root).bars)


def price_features(spark: SparkSession, root: str) -> DataFrame:
    """The price_data table: deduplicated bars with returns, volatility and volume change."""
    return features(dedup(load_landing(spark, root).bars))


def missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Configured symbols that delivered no bar dated on or after the start date (any prices)."""
    landing = load_landing(spark, root)
    raw = read_landed(spark, landing_path(root, "price_bars"), schemas.LANDED_BARS, "price_bars")
    delivered = raw.where(F.col("date") >= F.lit(DEFAULT_START_DATE).cast("date"))
    return scope.missing_symbols(landing.watchlist, delivered)


def last_update_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest day in combined_metrics, NULL when it is empty: the resume point of a load."""
    return scope.last_update_date(refreshed_tables(spark, root)[COMBINED_METRICS])
