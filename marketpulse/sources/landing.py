"""Landed inputs: daily bars, the configured symbols, sentiment pages, the audit log.

Each reader applies the declared schema by name, fails on a missing column and
lets extra columns pass through. Filters are expressed on the scan so they reach
the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.functions.numeric import finite_or_null
from marketpulse.session import broadcast_if_small

# First day of history the refresh keeps.
DEFAULT_START_DATE = "2020-01-01"

PRICE_COLUMNS = ["open", "high", "low", "close"]


def read_landed(
    spark: SparkSession,
    path: str,
    schema,
    table: str,
    format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Scan landed files of any format and apply ``schema`` by column name."""
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", "true")
    if options:
        reader = reader.options(**options)
    return schemas.conform(reader.load(path), schema, table)


def read_watchlist(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The configured symbols with their added date and preferred rank."""
    return read_landed(spark, path, schemas.WATCHLIST, "watchlist", format)


def read_sentiment_pages(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Raw pages of the sentiment feed, one JSON body per page."""
    return read_landed(spark, path, schemas.SENTIMENT_PAGES, "sentiment_pages", format)


def read_audit_log(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The audit log: seven stamped rule rows per run."""
    return read_landed(spark, path, schemas.AUDIT_LOG, "audit_log", format)


# Fields of a downloaded bar frame, as the feed names them, and the names the tables use.
FEED_FIELDS = {"Date": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}


def normalize_bars(raw: DataFrame, symbol: str | Column | None = None, separator: str = "|") -> DataFrame:
    """Bars of a downloaded frame as (date, symbol, open, high, low, close, volume) rows.

    A single-symbol frame (columns Date, Open, ..., Volume) is tagged with
    ``symbol``; a column tags the frames of many symbols at once. A frame whose price columns carry a ticker level, named
    ``field<separator>ticker`` (such as ``Close|BTC-USD``), becomes one row per
    (date, ticker) through ``inline``; ``symbol`` then keeps only that ticker.
    Other columns pass through on single-symbol frames.
    """
    qualified = [c for c in raw.columns if separator in c]
    if not qualified:
        if symbol is None:
            raise ValueError("a single-symbol frame needs its symbol")
        renamed = [F.col(f"`{c}`").alias(FEED_FIELDS.get(c, c)) for c in raw.columns]
        df = raw.select(*renamed).withColumn("symbol", F.lit(symbol))
        head = ["date", "symbol", "open", "high", "low", "close", "volume"]
        return df.select(*head, *[c for c in df.columns if c not in head])
    tickers = sorted({c.split(separator, 1)[1] for c in qualified})
    if symbol is not None:
        tickers = [t for t in tickers if t == symbol]
    fields = [f for f in FEED_FIELDS if f != "Date"]

    def value(field: str, ticker: str):
        name = f"{field}{separator}{ticker}"
        return (F.col(f"`{name}`") if name in raw.columns else F.lit(None)).alias(FEED_FIELDS[field])

    rows = F.array(*[F.struct(F.lit(t).alias("symbol"), *[value(f, t) for f in fields]) for t in tickers])
    out = raw.select(F.col("`Date`").alias("date"), F.inline(rows))
    return out.select(
        F.col("date").cast("date"),
        "symbol",
        *[F.col(c).cast("double") for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint"),
    )


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Union-all of per-symbol or per-source frames, aligned by column name.

    A column missing from a frame is NULL there. For files that share a schema,
    a single multi-file scan of their folder is the cheaper equivalent.
    """
    if not frames:
        raise ValueError("union_feeds needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def clean_prices(bars: DataFrame) -> DataFrame:
    """NaN and +/-Infinity in open, high, low and close become NULL; all else is kept."""
    return bars.withColumns({c: finite_or_null(F.col(c)) for c in PRICE_COLUMNS if c in bars.columns})


def keep_configured(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars whose symbol text exactly equals a configured symbol (case and spaces count).

    A left semi join never multiplies bars; the symbol list is broadcast only
    after its size is checked.
    """
    configured = symbols.select("symbol").where(F.col("symbol").isNotNull())
    return bars.join(broadcast_if_small(configured), "symbol", "left_semi")


def landed_bars(
    bars: DataFrame,
    watchlist: DataFrame,
    start_date: str | dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    """Configured bars from ``start_date`` with invalid prices made NULL.

    One row per landed row: repeats and re-deliveries are kept, nothing is
    sorted, and negative or inconsistent values stay for the audits to report.
    """
    start = F.lit(str(start_date)).cast("date")
    scoped = bars.where(F.col("date") >= start)
    kept = keep_configured(scoped, watchlist)
    return clean_prices(kept).select(*bars.columns)


def read_price_bars(
    spark: SparkSession,
    path: str,
    watchlist: DataFrame,
    start_date: str | dt.date = DEFAULT_START_DATE,
    format: str = "parquet",
) -> DataFrame:
    """Scan landed bars with their declared schema, keep configured symbols from the start date."""
    raw = read_landed(spark, path, schemas.LANDED_BARS, "price_bars", format)
    return landed_bars(raw, watchlist, start_date)
