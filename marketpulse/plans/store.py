"""The versioned store of the refreshed tables.

The store keeps, per committed version, the ingest_seq of each deduplicated bar, the
price rows with their forward-filled close and volume, the sentiment index, the combined table,
the configured symbols and a daily rollup of the combined table. The bar, price and combined
tables are split by calendar month, and a version writes only the months it changes. A commit log
(one JSON record per version) names the folder of every month of every table, so unchanged months
are referenced, not copied, and all tables always come from one commit. A version is visible only
once its commit record is written.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse import schemas
from marketpulse.operators.scope import DEFAULT_LOOKBACK_DAYS, Symbols, filter_symbols
from marketpulse.sources.tables import COMPRESSION

# The folder key of a stored month: yyyymm of the row's date.
MONTH = "_month"

# A month with more files than this is gathered anew when it is next written.
MONTH_FILES = 16

# A stored table: (yyyymm, folder) for each month that holds rows, in month order.
Parts = tuple[tuple[int, str], ...]

PARTS_TYPE = T.ArrayType(
    T.StructType([T.StructField("month", T.IntegerType()), T.StructField("path", T.StringType())])
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("bars", PARTS_TYPE),
        T.StructField("prices", PARTS_TYPE),
        T.StructField("sentiment", T.StringType()),
        T.StructField("combined", PARTS_TYPE),
        T.StructField("watermark_micros", T.LongType()),
        T.StructField("committed_at_micros", T.LongType()),
        T.StructField("symbols", T.StringType()),
        T.StructField("daily", T.StringType()),
    ]
)

RUN_SCHEMA = "run_at_micros long, applied boolean, reason string, version long, daily string"

# Internal columns of the stored price rows: the forward-filled close and volume of rows without their own.
FILLED = ["_close_ff", "_volume_ff"]
# What a merge asks of the stored bars; the price rows have their values.
BAR_STATE_COLUMNS = ["ingest_seq", "symbol", "date"]


@dataclass(frozen=True)
class Commit:
    version: int
    bars: Parts
    prices: Parts
    sentiment: str
    combined: Parts
    watermark_micros: int | None
    symbols: str | None = None
    daily: str | None = None


def month_of(date: Column) -> Column:
    """yyyymm of a date; 0 for a NULL date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0)).cast("int")


def _parts(rows) -> Parts:
    return tuple((r.month, r.path) for r in rows or [])


def read_parts(
    spark: SparkSession, parts: Parts, keep: Callable[[int], bool] = lambda m: True
) -> DataFrame | None:
    """The rows of the stored months that ``keep`` selects; None when it selects none.

    Months are chosen by folder, so unselected months are never listed or read.
    """
    paths = [path for month, path in parts if keep(month)]
    return spark.read.parquet(*paths) if paths else None


def write_months(df: DataFrame | None, folder: str, in_place: DataFrame | None = None) -> Parts:
    """Writes ``df`` split by month of its date under ``folder``; returns the written months.

    Rows of ``in_place`` were read from stored months and are written by the tasks that read
    them, without a shuffle, so they keep about as many files as they had.

    The rebalance hint lets adaptive execution merge small months into one
    file and split a large month into advisory-size files, so the file count
    follows the data, not the number of upstream tasks. Rows are sorted by
    symbol and date inside each file, so the Parquet row group statistics let
    lookups by symbol skip most of a month.
    """
    rows = df.withColumn(MONTH, month_of(F.col("date"))).hint("rebalance", MONTH) if df is not None else None
    if in_place is not None:
        stay = in_place.withColumn(MONTH, month_of(F.col("date")))
        rows = stay.unionByName(rows) if rows is not None else stay
    (
        rows.sortWithinPartitions(MONTH, "symbol", "date")
        .write.mode("errorifexists")
        .partitionBy(MONTH)
        .parquet(folder, compression=COMPRESSION)
    )
    try:
        months = sorted(files_per_month(rows.sparkSession.read.parquet(folder)))
    except AnalysisException:
        return ()
    base = folder.rstrip("/")
    return tuple((m, f"{base}/{MONTH}={m}") for m in months)


def files_per_month(stored: DataFrame) -> Counter[int]:
    """Number of files of each stored month that a frame reads."""
    return Counter(int(m.group(1)) for f in stored.inputFiles() if (m := re.search(rf"/{MONTH}=(\d+)/", f)))


def replace_months(parts: Parts, written: Parts, months: Iterable[int] = ()) -> Parts:
    """``parts`` with the written months in place of the stored ones; ``months`` without rows now are left out."""
    kept = {m: path for m, path in parts if m not in set(months)}
    return tuple(sorted((kept | dict(written)).items()))


def months_in(df: DataFrame) -> set[int]:
    """The distinct months of a frame's dates: a few hundred values at most."""
    return set(month_counts(df))


def month_counts(df: DataFrame) -> dict[int, int]:
    """Rows per month of a frame's dates: a few hundred entries at most."""
    return {r[0]: r[1] for r in df.groupBy(month_of(F.col("date")).alias("m")).count().collect()}


def _commit(row) -> Commit:
    return Commit(
        row.version, _parts(row.bars), _parts(row.prices), row.sentiment, _parts(row.combined), row.watermark_micros, row.symbols, row.daily
    )


class TableStore:
    """A versioned store of the refreshed tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()  # folders of tables and months that this object wrote

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def current(self, before: int | None = None) -> Commit | None:
        """The newest committed version (below ``before`` when given), or None."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.orderBy(F.col("version").desc(), F.col("committed_at_micros").desc()).first()
        if row is None:
            return None
        return _commit(row)

    def new_folder(self, version: int, table: str) -> str:
        return f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:10]}/{table}"

    def write(self, df: DataFrame, version: int, table: str) -> str:
        """Write a table that is not split by month; returns its folder."""
        path = self.new_folder(version, table)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    def write_daily(self, days: DataFrame, version: int) -> str:
        """Write a version's daily rollup; its rows name their folder, so that many can be read at once."""
        path = self.new_folder(version, "daily")
        days.withColumn("folder", F.lit(path)).coalesce(1).write.mode("errorifexists").parquet(path)
        return path

    def write_months(self, df: DataFrame | None, version: int, table: str, in_place: DataFrame | None = None) -> Parts:
        parts = write_months(df, self.new_folder(version, table), in_place)
        self._made |= {path for _, path in parts}
        return parts

    def commit(self, commit: Commit) -> None:
        now = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
        record = [
            (
                commit.version,
                list(commit.bars),
                list(commit.prices),
                commit.sentiment,
                list(commit.combined),
                commit.watermark_micros,
                now,
                commit.symbols,
                commit.daily,
            )
        ]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)

    def price_data(self, commit: Commit) -> DataFrame:
        return read_parts(self.spark, commit.prices).select(*schemas.PRICE_DATA_COLUMNS)

    def sentiment_index(self, commit: Commit) -> DataFrame:
        return self.spark.read.parquet(commit.sentiment)

    def combined_metrics(self, commit: Commit) -> DataFrame:
        return read_parts(self.spark, commit.combined).select(*schemas.COMBINED_COLUMNS)

    def recent_metrics(self, symbols: Symbols = None, lookback_days: int = DEFAULT_LOOKBACK_DAYS, commit: Commit | None = None) -> DataFrame:
        """The report scope of the combined table, as ``scoped_metrics`` gives it, from its own months only.

        The newest month with a row of the selected symbols tells where the scope ends.
        """
        commit = commit or self.current()
        latest, months = None, [month for month, _ in commit.combined]
        while latest is None and months:
            newest = months.pop()
            latest = filter_symbols(read_parts(self.spark, commit.combined, lambda m: m == newest), symbols).agg(F.max("date")).first()[0]
        if latest is None:
            return self.combined_metrics(commit).limit(0)
        start = latest - dt.timedelta(days=lookback_days)
        rows = read_parts(self.spark, commit.combined, lambda m: start.year * 100 + start.month <= m <= newest)
        return filter_symbols(rows.select(*schemas.COMBINED_COLUMNS), symbols).where(F.col("date") >= F.lit(start))

    def tables(self, commit: Commit | None = None) -> dict[str, DataFrame]:
        """The three public tables of a commit (the current one by default)."""
        commit = commit or self.current()
        if commit is None:
            raise LookupError(f"nothing committed under {self.root}")
        return {
            "price_data": self.price_data(commit),
            "sentiment_index": self.sentiment_index(commit),
            "combined_metrics": self.combined_metrics(commit),
        }

    def symbols(self, commit: Commit) -> DataFrame:
        """The symbols that the version was filled for, with or without bars."""
        if commit.symbols is None:
            return read_parts(self.spark, commit.prices).select("symbol").distinct()
        return self.spark.read.schema("symbol string").parquet(commit.symbols)

    def daily(self, commit: Commit | None = None) -> DataFrame:
        """The daily rollup of the version's combined table: one row per date."""
        commit = commit or self.current()
        if commit is None:
            raise LookupError(f"nothing committed under {self.root}")
        return self.spark.read.parquet(commit.daily).drop("folder")

    def remove_outdated(self, keep: int) -> list[str]:
        """Delete the months that only versions older than the newest ``keep`` refer to; returns their folders.

        Only months that this object wrote are deleted, so that a long stream cleans up behind
        itself. Symbol lists, scores and rollups are small and stay. Readers must be done with a
        version before ``keep`` newer ones are committed.
        """
        log = self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
        recent = [_commit(row) for row in log.orderBy(F.col("version").desc(), F.col("committed_at_micros").desc()).limit(max(1, keep)).collect()]
        outdated = self._made - {path for c in recent for parts in (c.bars, c.prices, c.combined) for _, path in parts}
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in outdated:
            path = hadoop.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._made -= outdated
        return sorted(outdated)

    def record_run(self, run_at_micros: int, applied: bool, reason: str | None = None) -> None:
        """Note in the journal that a run was applied or failed, and what the tables are since."""
        commit = self.current()
        run = (run_at_micros, applied, reason, commit.version if commit else None, commit.daily if commit else None)
        self.spark.createDataFrame([run], RUN_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_runs")

    def runs(self) -> list:
        """The journal, oldest run first: a row of ``RUN_SCHEMA`` for each run."""
        try:
            return self.spark.read.schema(RUN_SCHEMA).json(f"{self.root}/_runs").orderBy("run_at_micros").collect()
        except AnalysisException:
            return []
