"""Incremental refresh: merge newly landed bars into the table store instead of rebuilding it.

A merge dedups only the new bars, looks them up in the stored months they fall in, and keeps
those whose key is new or has a lower ingest_seq than the stored bar. A bar can change its own row,
the rows that took over its close or volume, the next change of either and the volatility of six
more rows. Exactly these rows are computed again, after up to 7 stored rows before them, which
carry everything the features look back on, and only their months are written.

The store remembers the symbols it was filled for. Symbols that are configured later bring their
whole history with them, and those no longer configured lose all their rows. Every version is
written to fresh folders and becomes visible with its commit record, so a run stopped part-way
leaves the version before it current, and a restart computes the same result. Merging the same
bars again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.functions.numeric import change_ratio
from marketpulse.operators.analytics import daily_rollup
from marketpulse.operators.features import VOLATILITY_ROWS, combined_metrics, dedup_bars
from marketpulse.plans.refresh import EmptyRefreshError
from marketpulse.plans.store import (
    BAR_STATE_COLUMNS,
    FILLED,
    MONTH_FILES,
    Commit,
    Parts,
    TableStore,
    files_per_month,
    month_counts,
    month_of,
    months_in,
    read_parts,
    replace_months,
)
from marketpulse.session import BROADCAST_MAX_ROWS, broadcast_if_small, shared_dir, spread
from marketpulse.sources.landing import DEFAULT_START_DATE, landed_bars
from marketpulse.sources.sentiment import parse_sentiment_feed

log = logging.getLogger(__name__)

HISTORY_SCHEMA = """run_at timestamp, applied boolean, date date, rows long, symbols long, fear_greed double, volatility double,
market_health double, volume long"""


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def _features(rows: DataFrame, context: Column) -> DataFrame:
    """Forward fill, changes and volatility over warm-up rows followed by rows to compute.

    Warm-up rows (``context`` true) contribute their stored filled values and
    returns; the other rows are computed exactly as the full refresh computes them.
    A filled value is kept only where the row has none of its own.
    """
    upto = _by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = {"_close_ff": "close", "_volume_ff": "volume"}
    df = rows.withColumns({ff: F.last(F.coalesce(c, F.when(context, F.col(ff))), ignorenulls=True).over(upto) for ff, c in own.items()})
    df = df.withColumns(
        {
            "returns": F.when(context, F.col("returns")).otherwise(
                change_ratio(F.col("_close_ff"), F.lag("_close_ff").over(_by_symbol()))
            ),
            "volume_change": F.when(context, F.col("volume_change")).otherwise(
                change_ratio(F.col("_volume_ff"), F.lag("_volume_ff").over(_by_symbol()))
            ),
        }
    )
    frame = _by_symbol().rowsBetween(-(VOLATILITY_ROWS - 1), Window.currentRow)
    vol = F.when(F.count("returns").over(frame) == VOLATILITY_ROWS, F.stddev_samp("returns").over(frame))
    return df.withColumns({"volatility": vol} | {ff: F.when(F.col(c).isNull(), F.col(ff)) for ff, c in own.items()})


PRICE_STATE_COLUMNS = schemas.PRICE_DATA_COLUMNS + FILLED


def _full_features(bars: DataFrame, n: int) -> DataFrame:
    rows = spread(bars.select(*schemas.BAR_COLUMNS), n, "symbol").withColumns(
        {c: F.lit(None).cast("double") for c in ["returns", "volume_change"]}
        | {"_close_ff": F.lit(None).cast("double"), "_volume_ff": F.lit(None).cast("bigint")}
    )
    return _features(rows, F.lit(False)).select(*PRICE_STATE_COLUMNS)


def _last_rows(prices: DataFrame, affected: DataFrame) -> DataFrame:
    """Each affected symbol's (at most) 7 stored rows before its first changed date.

    The row_number limit is applied per task before the shuffle, so at most 7
    rows per symbol and task are exchanged however long the history is.
    """
    before = prices.join(affected, "symbol").where(F.col("date") < F.col("_from"))
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (
        before.withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") <= VOLATILITY_ROWS)
        .select(*PRICE_STATE_COLUMNS)
    )


def _warmup(spark: SparkSession, prices: Parts, affected: DataFrame, first_month: int) -> DataFrame:
    """The warm-up rows of every affected symbol, reading old months only for symbols that need them.

    The stored months from the one before the earliest change onward give a
    symbol its 7 rows unless it has fewer there; only such symbols (new or
    sparsely traded ones) are looked up in the older months.
    """
    start = first_month - 1 if first_month % 100 != 1 else first_month - 89
    near_rows = read_parts(spark, prices, lambda m: m >= start)
    older = read_parts(spark, prices, lambda m: m < start)
    if near_rows is None:
        # Nothing is stored near the change (a gap across all symbols): every warm-up lies before it.
        return _last_rows(older, affected)
    if older is None:
        return _last_rows(near_rows, affected)
    near = _last_rows(near_rows, affected).checkpoint()
    full = near.groupBy("symbol").count().where(F.col("count") == VOLATILITY_ROWS).select("symbol")
    short = affected.join(F.broadcast(full), "symbol", "left_anti").checkpoint()
    if short.isEmpty():
        return near
    short = broadcast_if_small(short)
    far = _last_rows(older.unionByName(near_rows), short)
    return near.join(short.select("symbol"), "symbol", "left_anti").unionByName(far)


def _changed_rows(rows: DataFrame) -> DataFrame:
    """Of each symbol's rows in date order, those that its new bars (``_new``) change, computed again.

    The other rows have their stored features. A close or volume is in doubt from a new bar up
    to the next row with a value of its own, whose change then starts from another value.
    """
    upto = _by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def in_doubt(c: str) -> Column:
        new = F.max(F.when(F.col("_new"), F.col("date"))).over(upto)
        own = F.max(F.when(~F.col("_new") & F.col(c).isNotNull(), F.col("date"))).over(upto)
        return F.coalesce(new > own, new.isNotNull())

    df = rows.withColumns({f"_doubt_{c}": in_doubt(c) for c in ("close", "volume")})
    moved = {f"_moved_{c}": F.col(f"_doubt_{c}") | F.lag(f"_doubt_{c}", 1, False).over(_by_symbol()) for c in ("close", "volume")}
    df = df.withColumns(moved)
    window = _by_symbol().rowsBetween(-(VOLATILITY_ROWS - 1), Window.currentRow)
    df = df.withColumn("_changed", F.max("_moved_close").over(window) | F.col("_moved_volume"))
    ahead = _by_symbol().rowsBetween(1, VOLATILITY_ROWS)
    df = df.withColumn("_before", F.coalesce(F.max("_changed").over(ahead), F.lit(False))).where("_changed OR _before")
    return _features(df, ~F.col("_changed")).where("_changed").select(*PRICE_STATE_COLUMNS, "_replaces")


def _recomputed(spark: SparkSession, base: Commit, changed: DataFrame, first_month: int) -> DataFrame:
    """All price rows that the ``changed`` bars add or alter (``_replaces``).

    Their symbols and the stored bars they replace are few beside the bars themselves, so however
    many bars are merged, stored rows are shuffled once: on symbol, to be computed again.
    """
    affected = broadcast_if_small(changed.groupBy("symbol").agg(F.min("date").alias("_from")))
    empty = {c: F.lit(None).cast("double") for c in [*schemas.FEATURE_COLUMNS, "_close_ff"]} | {"_volume_ff": F.lit(None).cast("bigint")}
    rows = changed.select(*schemas.BAR_COLUMNS, "_replaces").withColumns(empty).withColumn("_new", F.lit(True))
    stored = _warmup(spark, base.prices, affected, first_month)
    later = read_parts(spark, base.prices, lambda m: m >= first_month)
    if later is not None:
        replaced = broadcast_if_small(changed.where("_replaces").select("symbol", "date"))
        later = later.join(affected, "symbol").where(F.col("date") >= F.col("_from")).join(replaced, ["symbol", "date"], "left_anti")
        stored = stored.unionByName(later.select(*PRICE_STATE_COLUMNS))
    return _changed_rows(rows.unionByName(stored.withColumns({"_new": F.lit(False), "_replaces": F.lit(True)}))).checkpoint()


def _changed_dates(new: DataFrame, old: DataFrame) -> DataFrame:
    """Dates whose sentiment rows differ between two sentiment indexes; empty when they hold the same rows."""
    both = new.select("date", "fear_greed", F.lit(1).alias("n")).unionAll(old.select("date", "fear_greed", F.lit(-1)))
    return both.groupBy("date", "fear_greed").agg(F.sum("n").alias("n")).where("n <> 0").select("date").distinct()


def _new_bars(spark: SparkSession, base: Commit, candidates: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """The candidates that add or replace (``_replaces``) a stored bar, with their number per month.

    The keys are broadcast after a size check and the stored keys of their months are
    streamed past them: no other month is read. Too many keys are shuffled, but not their bars,
    as few bars have a stored one.
    """
    candidates = candidates.checkpoint()
    counts = month_counts(candidates)
    stored = read_parts(spark, base.bars, lambda m: m in counts)
    if stored is None:
        return candidates.withColumn("_replaces", F.lit(False)), counts
    keys = broadcast_if_small(candidates.select("symbol", "date"), rows=sum(counts.values()))
    before = stored.select("symbol", "date", F.col("ingest_seq").alias("_seq"), F.lit(True).alias("_stored")).join(keys, ["symbol", "date"])
    before = broadcast_if_small(before.checkpoint())
    changed = candidates.join(before, ["symbol", "date"], "left").where("_seq IS NULL OR ingest_seq < _seq")
    changed = changed.withColumn("_replaces", F.coalesce("_stored", F.lit(False))).drop("_seq", "_stored").checkpoint()
    return changed, month_counts(changed)


def symbol_changes(held: DataFrame, wanted: DataFrame) -> DataFrame:
    """(symbol, change) for two lists of symbols: added, dropped or kept."""
    sides = [df.select("symbol").where("symbol IS NOT NULL").distinct().withColumn(side, F.lit(True)) for df, side in ((held, "_held"), (wanted, "_wanted"))]
    change = F.when(F.col("_held").isNull(), "added").when(F.col("_wanted").isNull(), "dropped").otherwise("kept")
    return sides[0].join(sides[1], "symbol", "full").select("symbol", change.alias("change"))


def _first_version(store: TableStore, bars: DataFrame, n: int, sentiment: DataFrame, symbols: DataFrame | None, version: int, watermark: int | None) -> Commit | None:
    spark = store.spark
    if not n:
        return None
    parts = store.write_months(bars.select(*BAR_STATE_COLUMNS), version, "bars")
    prices = store.write_months(_full_features(bars, n), version, "prices")
    scores = store.write(sentiment, version, "sentiment_index")
    rows = combined_metrics(read_parts(spark, prices).select(*schemas.PRICE_DATA_COLUMNS), spark.read.parquet(scores))
    combined = store.write_months(None, version, "combined_metrics", in_place=rows)
    daily = store.write_daily(daily_rollup(read_parts(spark, combined), read_parts(spark, prices)), version)
    listed = store.write(symbols, version, "symbols") if symbols is not None else None
    return Commit(version, parts, prices, scores, combined, watermark, listed, daily)


def merge_bars(
    store: TableStore,
    new_bars: DataFrame,
    sentiment: DataFrame,
    version: int | None = None,
    watermark_micros: int | None = None,
    symbols: DataFrame | None = None,
) -> Commit | None:
    """Upsert configured, cleaned bars into the store; None when nothing changed.

    ``symbols`` are all symbols configured now: stored rows of others are removed. The merge
    starts from the newest commit below ``version``, by default from the newest one. A merge that
    would leave no bar or no score raises ``EmptyRefreshError`` and changes nothing.
    """
    spark = store.spark
    shared_dir(spark)
    base = store.current(before=version)
    version = version or (base.version + 1 if base else 1)
    n_bars = new_bars.count()
    candidates = dedup_bars(new_bars, rows=n_bars).select("ingest_seq", *schemas.BAR_COLUMNS)
    sentiment = sentiment.checkpoint()
    if sentiment.isEmpty():
        raise EmptyRefreshError("the sentiment feed has no rows; the stored tables stay as they are")
    if base is None:
        commit = _first_version(store, candidates, n_bars, sentiment, symbols, version, watermark_micros)
        if commit:
            store.commit(commit)
        return commit

    dropped, dropped_months, listed = None, set(), base.symbols
    if symbols is not None:
        moves = symbol_changes(store.symbols(base), symbols).checkpoint()
        n = {r["change"]: r["count"] for r in moves.groupBy("change").count().collect()}
        if listed is None or n.keys() - {"kept"}:
            log.info("configured symbols: %d added, %d dropped, %d kept", *[n.get(c, 0) for c in ("added", "dropped", "kept")])
            listed = store.write(symbols, version, "symbols")
        if "dropped" in n:
            dropped = broadcast_if_small(moves.where("change = 'dropped'").select("symbol"), rows=n["dropped"])
            dropped_months = months_in(read_parts(spark, base.bars).join(dropped, "symbol", "left_semi"))
    kept = lambda df: df if dropped is None else df.join(dropped, "symbol", "left_anti")

    changed, counts = _new_bars(spark, base, candidates)
    if dropped_months and not counts and kept(read_parts(spark, base.bars)).isEmpty():
        raise EmptyRefreshError("no configured symbol has a bar; the stored tables stay as they are")
    prices, price_months = base.prices, dropped_months
    with ThreadPoolExecutor(2) as pool:  # none of the three needs another
        writing = pool.submit(_replaced, store, base.bars, changed.select(*BAR_STATE_COLUMNS, "_replaces"), counts, dropped_months, kept, version, "bars")
        # Months of the dates whose scores changed (0 stands for a NULL date, which no price row has).
        scoring = pool.submit(lambda: months_in(_changed_dates(sentiment, store.sentiment_index(base))))
        recomputed = _recomputed(spark, base, changed, min(counts)) if counts else None
        bars, score_months = writing.result(), scoring.result()
    if recomputed is not None or dropped_months:
        altered = month_counts(recomputed) if recomputed is not None else {}
        prices = _replaced(store, base.prices, recomputed, altered, dropped_months, kept, version, "prices")
        price_months = dropped_months | set(altered)

    months = price_months | score_months
    if not months and listed == base.symbols:
        return None
    scores = store.write(sentiment, version, "sentiment_index") if score_months else base.sentiment
    combined, daily = base.combined, base.daily
    if months:
        written: Parts = ()
        month_prices = read_parts(spark, prices, lambda m: m in months)
        if month_prices is not None:
            rows = combined_metrics(month_prices.select(*schemas.PRICE_DATA_COLUMNS), spark.read.parquet(scores))
            written = store.write_months(None, version, "combined_metrics", in_place=rows)
        combined = replace_months(base.combined, written, months)
        days = store.daily(base).where(~month_of(F.col("date")).isin(sorted(months))) if daily else None
        new_days, day_prices = (read_parts(spark, table, lambda m: m in months or not daily) for table in (combined, prices))
        parts = [df for df in (days, daily_rollup(new_days, day_prices) if new_days is not None else None) if df is not None]
        daily = store.write_daily(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), version)
    commit = Commit(version, bars, prices, scores, combined, watermark_micros or base.watermark_micros, listed, daily)
    store.commit(commit)
    return commit


def _replaced(
    store: TableStore, parts: Parts, rows: DataFrame | None, counts: dict[int, int], dropped_months: set[int], kept: Callable[[DataFrame], DataFrame], version: int, table: str
) -> Parts:
    """Write the months of ``rows`` anew, with these in place of stored rows of the same symbol and date.

    ``counts`` has the number of rows per month; ``_replaces`` marks those whose symbol and date are
    stored. Months with dropped symbols are written without them. Only the new rows are shuffled, but for
    months of many files and for more replaced rows than a broadcast takes.
    """
    months = set(counts) | dropped_months
    if not months:
        return parts
    old = read_parts(store.spark, parts, lambda m: m in months)
    if old is None:
        return replace_months(parts, store.write_months(rows.drop("_replaces"), version, table), months)
    crowded = {m for m, n in files_per_month(old).items() if n > MONTH_FILES}
    replaced, small = None, True
    if counts:
        replaced = rows.where("_replaces").select("symbol", "date")
        n = replaced.count()
        small = n <= BROADCAST_MAX_ROWS
        replaced = broadcast_if_small(replaced, rows=n) if n else None
    gathered = [rows.drop("_replaces")] if counts else []
    in_place = None
    for stay in (True, False):
        part = read_parts(store.spark, parts, lambda m: m in months and (small and m not in crowded) == stay)
        if part is None:
            continue
        part = kept(part)
        if counts:
            part = part.select(*gathered[0].columns)
        if replaced is not None:
            part = part.join(replaced, ["symbol", "date"], "left_anti")
        if stay:
            in_place = part
        else:
            gathered.append(part)
    moved = reduce(DataFrame.unionByName, gathered) if gathered else None
    return replace_months(parts, store.write_months(moved, version, table, in_place), months)


def incremental_refresh(
    spark: SparkSession,
    bars: DataFrame,
    watchlist: DataFrame,
    sentiment: DataFrame,
    store_root: str,
    start_date: str | dt.date = DEFAULT_START_DATE,
) -> dict[str, DataFrame]:
    """One incremental run: merge the bars landed since the last run and return the current tables.

    ``bars`` is every landed bar visible now (declared schema applied). Read are those landed
    since the stored watermark, and the whole history of symbols that the store was not filled for
    before. Symbols that ``watchlist`` no longer has are removed. A run with nothing new leaves the
    store unchanged; one without any bar or score raises ``EmptyRefreshError`` before it writes.
    """
    store = TableStore(spark, store_root)
    base = store.current()
    wanted = watchlist.select("symbol").where("symbol IS NOT NULL").distinct()
    fresh = late = bars
    if base is not None and base.watermark_micros is not None:
        seen = F.timestamp_micros(F.lit(base.watermark_micros))
        fresh = late = bars.where(F.col("landed_at") >= seen)
        added = symbol_changes(store.symbols(base), wanted).where("change = 'added'").select("symbol").checkpoint()
        if not added.isEmpty():
            history = bars.where(F.col("landed_at") < seen).join(broadcast_if_small(added), "symbol", "left_semi")
            late = fresh.unionByName(history.select(*fresh.columns))
    latest = fresh.agg(F.max(F.unix_micros(F.col("landed_at")))).first()[0]
    merged = merge_bars(store, landed_bars(late, watchlist, start_date), sentiment, None, latest, wanted)
    if merged is None and base is None:
        raise EmptyRefreshError("no configured symbol has a bar yet; nothing to refresh")
    return store.tables()


def recorded_refresh(
    spark: SparkSession, bars: DataFrame, watchlist: DataFrame, pages: DataFrame, store_root: str, run_at_micros: int
) -> bool:
    """An incremental run over fetched sentiment ``pages`` that the store's journal records.

    A page that cannot be read, or a lack of bars or scores, makes the run fail: it changes no
    table, and the journal tells why. A run that the journal has already is not repeated.
    Returns whether the run was applied.
    """
    store = TableStore(spark, store_root)
    for run in store.runs():
        if run.run_at_micros == run_at_micros:
            return run.applied
    shared_dir(spark)
    pages = pages.checkpoint()  # a filter on the pages would otherwise run beside the parser, not before it
    reason = None
    try:
        sentiment = parse_sentiment_feed(pages).checkpoint()
    except (PySparkException, Py4JJavaError) as e:
        told = e.java_exception.getMessage() if isinstance(e, Py4JJavaError) else str(e)
        reason = f"sentiment feed: {told.splitlines()[0]}"
    else:
        try:
            incremental_refresh(spark, bars, watchlist, sentiment, store_root)
        except EmptyRefreshError as e:
            reason = str(e)
    if reason:
        log.warning("run failed: %s", reason)
    store.record_run(run_at_micros, reason is None, reason)
    return reason is None


def daily_history(spark: SparkSession, store_root: str) -> DataFrame:
    """The daily figures as known after each recorded run: run_at, applied, and the columns of the rollup.

    Failed runs show the figures that stayed in place; runs on an empty store have no row.
    """
    runs = [r for r in TableStore(spark, store_root).runs() if r.daily]
    if not runs:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    days = spark.read.parquet(*sorted({r.daily for r in runs}))
    listed = spark.createDataFrame([(r.run_at_micros, r.applied, r.daily) for r in runs], "run_at_micros long, applied boolean, folder string")
    joined = days.join(F.broadcast(listed), "folder")
    return joined.select(F.timestamp_micros("run_at_micros").alias("run_at"), "applied", *[c for c in days.columns if c != "folder"])
