"""Report scope: symbol selection, lookback window and the default selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import broadcast_if_small

# Lookback presets of the report, in days; None keeps the whole history.
LOOKBACK_PRESETS = (90, 180, 365, None)
DEFAULT_LOOKBACK_DAYS = 90

# How many preferred symbols form the default selection, and the fallback count.
DEFAULT_PREFERRED = 3
DEFAULT_FALLBACK = 2

Symbols = Sequence[str] | DataFrame | None


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Rows of the selected symbols; None selects all, an empty list selects none.

    A DataFrame of symbols is applied as a left semi join, broadcast after a size check.
    """
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        chosen = symbols.select("symbol").where(F.col("symbol").isNotNull())
        return df.join(broadcast_if_small(chosen), "symbol", "left_semi")
    chosen = list(symbols)
    if not chosen:
        return df.where(F.lit(False))
    return df.where(F.col("symbol").isin(chosen))


def lookback_filter(df: DataFrame, days: int | None = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows dated on or after the frame's own latest date minus ``days`` (inclusive).

    The latest date is an uncorrelated scalar subquery, computed once by a
    partial and final aggregate; None keeps every row.
    """
    if days is None:
        return df
    latest = df.select(F.max("date")).scalar()
    return df.where(F.col("date") >= F.date_sub(latest, int(days)))


def scoped_metrics(
    combined: DataFrame, symbols: Symbols = None, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Rows of the selected symbols within the lookback window.

    The window is anchored on the selected symbols' latest date; features keep
    the values computed on the whole history.
    """
    return lookback_filter(filter_symbols(combined, symbols), lookback_days)


def scoped_sentiment(sentiment: DataFrame, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Sentiment rows within the lookback window, anchored on the feed's own latest date."""
    return lookback_filter(sentiment, lookback_days)


def available_symbols(combined: DataFrame) -> DataFrame:
    """Distinct symbols of the table."""
    return combined.select("symbol").distinct()


def symbol_universe(
    combined: DataFrame,
    watchlist: DataFrame,
    preferred: int = DEFAULT_PREFERRED,
    fallback: int = DEFAULT_FALLBACK,
) -> DataFrame:
    """Distinct symbols with the default selection flagged.

    The default is the present symbols holding the ``preferred`` lowest
    preferred ranks, or, when none is ranked, the first ``fallback`` symbols in
    binary order. Both candidate lists are top-k scans, so at most
    ``preferred + fallback`` rows are ever broadcast back.
    """
    symbols = available_symbols(combined)
    ranks = watchlist.select("symbol", "preferred_rank").where(F.col("preferred_rank").isNotNull())
    ranked = symbols.join(broadcast_if_small(ranks), "symbol")
    top = ranked.orderBy("preferred_rank", "symbol").limit(preferred).select("symbol", F.lit(0).alias("_tier"))
    first = symbols.orderBy("symbol").limit(fallback).select("symbol", F.lit(1).alias("_tier"))
    candidates = top.unionByName(first)
    chosen = candidates.where(F.col("_tier") == candidates.select(F.min("_tier")).scalar())
    flags = chosen.select("symbol", F.lit(True).alias("is_default"))
    return symbols.join(F.broadcast(flags), "symbol", "left").select(
        "symbol", F.coalesce(F.col("is_default"), F.lit(False)).alias("is_default")
    )


def default_symbols(universe: DataFrame) -> DataFrame:
    """The symbols flagged as the default selection."""
    return universe.where(F.col("is_default")).select("symbol")


def scope_counts(scoped: DataFrame, selected: DataFrame) -> DataFrame:
    """Number of selected symbols and number of rows in scope, repeats counted."""
    n_symbols = selected.select(F.count_distinct("symbol")).scalar()
    return scoped.agg(F.count(F.lit(1)).alias("rows")).select(
        n_symbols.cast("bigint").alias("symbols"), F.col("rows").cast("bigint")
    )


def last_update_date(combined: DataFrame) -> DataFrame:
    """Latest loaded date as one row (NULL when the table is empty): the resume point of a load."""
    return combined.agg(F.max("date").alias("last_date"))


def missing_symbols(expected: DataFrame, bars: DataFrame) -> DataFrame:
    """Expected symbols that delivered no bar; a run goes on without them.

    The bars are first limited to expected symbols, then reduced to distinct symbols by each
    task, so they are read once and a symbol with a tenth of all bars costs one row per task.
    """
    wanted = expected.select("symbol").where(F.col("symbol").isNotNull())
    delivered = bars.select("symbol").join(broadcast_if_small(wanted), "symbol", "left_semi").distinct()
    return wanted.join(delivered, "symbol", "left_anti")
