"""The nightly full refresh: landed bars and sentiment pages become three tables.

scan -> filter (pushed to Parquet) -> semi join on configured symbols ->
dedup shuffle on (symbol, date) -> feature windows on symbol -> broadcast join
with sentiment -> Parquet. The combined table is built from the stored
price_data, so the feature plan runs once.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.operators.features import combined_metrics, dedup_bars, price_features
from marketpulse.operators.quality import negative_counts, table_null_profiles
from marketpulse.session import new_run_dir, shared_dir
from marketpulse.sources.downloads import LOADED, ROW, read_downloads
from marketpulse.sources.landing import (
    DEFAULT_START_DATE,
    clean_prices,
    read_audit_log,
    read_price_bars,
    read_sentiment_pages,
    read_watchlist,
    union_feeds,
)
from marketpulse.sources.sentiment import parse_sentiment_feed
from marketpulse.sources.tables import read_table, write_tables

log = logging.getLogger(__name__)

PRICE_DATA = "price_data"
SENTIMENT_INDEX = "sentiment_index"
COMBINED_METRICS = "combined_metrics"


def landing_path(root: str, name: str) -> str:
    """Path of a landed table (one Parquet dataset per table) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass
class Landing:
    """The landed inputs of one refresh, as lazy DataFrames."""

    bars: DataFrame
    watchlist: DataFrame
    sentiment: DataFrame


def load_landing(spark: SparkSession, root: str, start_date: str | dt.date = DEFAULT_START_DATE) -> Landing:
    """Scan price_bars, watchlist and sentiment_pages under ``root``."""
    watchlist = read_watchlist(spark, landing_path(root, "watchlist"))
    bars = read_price_bars(spark, landing_path(root, "price_bars"), watchlist, start_date)
    pages = read_sentiment_pages(spark, landing_path(root, "sentiment_pages"))
    return Landing(bars=bars, watchlist=watchlist, sentiment=parse_sentiment_feed(pages))


def load_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """The landed audit log under ``root``."""
    return read_audit_log(spark, landing_path(root, "audit_trail"))


def build_tables(bars: DataFrame, sentiment: DataFrame) -> dict[str, DataFrame]:
    """The three refreshed tables as one lazy plan: price_data, sentiment_index, combined_metrics."""
    prices = price_features(dedup_bars(bars))
    return {
        PRICE_DATA: prices,
        SENTIMENT_INDEX: sentiment,
        COMBINED_METRICS: combined_metrics(prices, sentiment),
    }


def landing_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The refreshed tables computed lazily from the landed inputs under ``root``."""
    landing = load_landing(spark, root)
    return build_tables(landing.bars, landing.sentiment)


class EmptyRefreshError(RuntimeError):
    """No bar or no sentiment row remains; the refresh writes nothing."""


@dataclass
class RefreshResult:
    """The stored tables of one refresh and its quality report."""

    root: str
    tables: dict[str, DataFrame]
    null_counts: DataFrame
    negatives: DataFrame


def refresh_tables(
    spark: SparkSession, bars: DataFrame, sentiment: DataFrame, out_root: str, order_by: str = "ingest_seq"
) -> RefreshResult:
    """Replace price_data, sentiment_index and combined_metrics under ``out_root``.

    Of several bars for a symbol and date the one with the lowest ``order_by`` counts.
    The sentiment feed is parsed once into a reliable checkpoint, which fails
    the run on an unreadable page before anything is written. Empty bars or
    sentiment stop the run before any write. Each write replaces its table.
    """
    shared_dir(spark)
    sentiment = sentiment.checkpoint()
    if sentiment.isEmpty():
        raise EmptyRefreshError("the sentiment feed has no rows; nothing written")
    n = bars.count()
    if not n:
        raise EmptyRefreshError("no price bar remains after filtering; nothing written")
    prices = price_features(dedup_bars(bars, order_by, n), rows=n)
    write_tables({PRICE_DATA: prices, SENTIMENT_INDEX: sentiment}, out_root)
    stored_prices = read_table(spark, out_root, PRICE_DATA)
    stored_sentiment = read_table(spark, out_root, SENTIMENT_INDEX)
    write_tables({COMBINED_METRICS: combined_metrics(stored_prices, stored_sentiment)}, out_root)
    tables = {name: read_table(spark, out_root, name) for name in (PRICE_DATA, SENTIMENT_INDEX, COMBINED_METRICS)}
    result = RefreshResult(
        root=out_root,
        tables=tables,
        null_counts=table_null_profiles(tables[PRICE_DATA], tables[SENTIMENT_INDEX], tables[COMBINED_METRICS]),
        negatives=negative_counts(tables[PRICE_DATA]),
    )
    _report(result)
    return result


def _report(result: RefreshResult) -> None:
    """Log the per-column null counts and the negative close and volume counts (a few dozen rows)."""
    for row in result.null_counts.where("nulls > 0").collect():
        log.info("missing values: %s.%s = %d", row.table_name, row.column_name, row.nulls)
    neg = result.negatives.first()
    if neg.negative_closes:
        log.warning("found %d records with negative prices", neg.negative_closes)
    if neg.negative_volumes:
        log.warning("found %d records with negative volumes", neg.negative_volumes)


def refresh_from_landing(spark: SparkSession, root: str, out_root: str) -> RefreshResult:
    """Run the full refresh of the landed tables under ``root`` into ``out_root``."""
    landing = load_landing(spark, root)
    return refresh_tables(spark, landing.bars, landing.sentiment, out_root)


@dataclass
class DownloadRefresh:
    """A refresh from downloaded frames, and what became of each frame."""

    refresh: RefreshResult
    frames: DataFrame


def refresh_from_downloads(
    spark: SparkSession, folders: list[str], sentiment: DataFrame, out_root: str, start_date: str | dt.date = DEFAULT_START_DATE
) -> DownloadRefresh:
    """Run the full refresh over the downloaded frames in ``folders`` into ``out_root``.

    Empty and unreadable frames are reported and left out. Where frames of several folders have
    a bar for the same symbol and date, the first folder's counts.
    """
    downloads = [read_downloads(spark, folder) for folder in folders]
    place = lambda i: F.struct(F.lit(i).alias("folder"), ROW).alias(ROW)
    bars = union_feeds(*[d.bars.select(*schemas.BAR_COLUMNS, place(i)) for i, d in enumerate(downloads)])
    frames = union_feeds(*[d.frames.select(F.lit(folder).alias("folder"), "*") for folder, d in zip(folders, downloads)])
    for row in frames.groupBy("status").agg(F.count("*").alias("n"), F.slice(F.sort_array(F.collect_set("symbol")), 1, 10).alias("some")).collect():
        log.log(logging.INFO if row.status == LOADED else logging.WARNING, "%d %s frames, such as %s", row.n, row.status, ", ".join(row.some))
    kept = clean_prices(bars.where(F.col("date") >= F.lit(str(start_date)).cast("date")))
    return DownloadRefresh(refresh_tables(spark, kept, sentiment, out_root, order_by=ROW), frames)


LANDED_INPUTS = ("price_bars", "watchlist", "sentiment_pages")

# Folders that refreshed_tables made and filled in this process, by the signature of their landed inputs.
_REFRESHED: dict[tuple, str] = {}


def landing_signature(spark: SparkSession, root: str) -> tuple | None:
    """Identity of the landed inputs: path, size and modification time of every file.

    None when the file system cannot say.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        parts = [spark.sparkContext.applicationId]
        for name in LANDED_INPUTS:
            path = jvm.org.apache.hadoop.fs.Path(landing_path(root, name))
            fs = path.getFileSystem(conf)
            files = fs.listFiles(path, True)
            while files.hasNext():
                status = files.next()
                parts.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return tuple(parts)
    except Exception:
        return None


def _complete(spark: SparkSession, out_root: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{out_root.rstrip('/')}/{COMBINED_METRICS}/_SUCCESS")
        return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))
    except Exception:
        return False


def refreshed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored tables of the refresh of the landed inputs under ``root``.

    Reports and audits read what the refresh stored, as they do after the
    nightly run: a refresh of the same landed files that this function ran before
    in this application is reused; otherwise the refresh runs first, into a folder
    of its own. Landed inputs without any bar or score give empty tables.
    """
    signature = landing_signature(spark, root)
    out_root = _REFRESHED.get(signature) if signature is not None else None
    if out_root is None or not _complete(spark, out_root):
        try:
            out_root = refresh_from_landing(spark, root, new_run_dir(spark, "refresh")).root
        except EmptyRefreshError:
            return {name: spark.createDataFrame([], df.schema) for name, df in landing_tables(spark, root).items()}
        if signature is not None:
            _REFRESHED[signature] = out_root
    return {name: read_table(spark, out_root, name) for name in (PRICE_DATA, SENTIMENT_INDEX, COMBINED_METRICS)}
