"""Data-quality rules over the refreshed tables, and views of the audit log.

Each rule is one aggregate that returns exactly one (rule_name, record_count,
issues_found) row, even on empty input. ``record_count`` means something
different per rule: a day span, an issue count, a symbol count, an age, or the
number of checks. Offending rows are counted where they are; the listing
operators return them as DataFrames, never through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.operators.features import dedup_bars, price_features
from marketpulse.session import broadcast_if_small

# Rule names, in the order a run writes them.
MISSING_DATES = "Missing Dates"
DUPLICATE_RECORDS = "Duplicate Records"
NEGATIVE_VALUES = "Negative Values"
VOLATILITY_OUTLIERS = "Volatility Outliers"
DATA_CONSISTENCY = "Data Consistency"
DATA_FRESHNESS = "Data Freshness"
VALUE_RANGE_VALIDATION = "Value Range Validation"
RULES = [
    MISSING_DATES,
    DUPLICATE_RECORDS,
    NEGATIVE_VALUES,
    VOLATILITY_OUTLIERS,
    DATA_CONSISTENCY,
    DATA_FRESHNESS,
    VALUE_RANGE_VALIDATION,
]

# Data older than this many whole days is stale.
MAX_AGE_DAYS = 2
# Outlier threshold: mean plus this many times the spread.
OUTLIER_FACTOR = 3
# Valid range of the sentiment score.
SCORE_MIN, SCORE_MAX = 0, 100
# Rows of the audit trail view.
RECENT_AUDIT_ROWS = 20


def _rule(df: DataFrame, name: str, record_count: Column, issues_found: Column) -> DataFrame:
    return df.select(
        F.lit(name).alias("rule_name"),
        record_count.cast("bigint").alias("record_count"),
        issues_found.cast("bigint").alias("issues_found"),
    )


def _as_of(as_of: str | dt.datetime) -> Column:
    return F.lit(str(as_of)).cast("timestamp_ntz")


def audit_missing_dates(combined: DataFrame) -> DataFrame:
    """Missing Dates: (days from the first to the last date, days with no row for any symbol)."""
    g = combined.agg(
        F.min("date").alias("lo"), F.max("date").alias("hi"), F.count_distinct("date").alias("present")
    )
    span = F.coalesce(F.datediff("hi", "lo") + 1, F.lit(0))
    return _rule(g, MISSING_DATES, span, span - F.coalesce(F.col("present"), F.lit(0)))


def missing_dates(df: DataFrame) -> DataFrame:
    """Every calendar day inside the frame's date span on which it has no row.

    The span is generated from one aggregate row and is bounded by the calendar;
    present dates are deduplicated before the anti join.
    """
    span = df.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    present = df.select(F.col("date").alias("missing_date")).distinct()
    return days.join(present, "missing_date", "left_anti")


def audit_duplicates(combined: DataFrame) -> DataFrame:
    """Duplicate Records: (n, n), n the number of (date, symbol) keys carried by two or more rows."""
    n = duplicate_keys(combined).agg(F.count(F.lit(1)).alias("n"))
    return _rule(n, DUPLICATE_RECORDS, F.col("n"), F.col("n"))


def duplicate_keys(combined: DataFrame) -> DataFrame:
    """(symbol, date) keys with two or more rows, with their row counts."""
    return (
        combined.groupBy("symbol", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def _negative(c: str) -> Column:
    return F.coalesce(F.col(c) < 0, F.lit(False))


def audit_negative_values(prices: DataFrame) -> DataFrame:
    """Negative Values: (n, n), rows with close < 0 or volume < 0, each row once."""
    g = prices.agg(F.count_if(_negative("close") | _negative("volume")).alias("n"))
    return _rule(g, NEGATIVE_VALUES, F.col("n"), F.col("n"))


def negative_counts(prices: DataFrame) -> DataFrame:
    """Advisory counts of negative closes and negative volumes (the rows stay loaded)."""
    return prices.agg(
        F.count_if(_negative("close")).cast("bigint").alias("negative_closes"),
        F.count_if(_negative("volume")).cast("bigint").alias("negative_volumes"),
    )


def volatility_threshold(combined: DataFrame, spread: str = "variance") -> Column:
    """Scalar subquery: pooled mean plus three times the population variance of volatility.

    ``spread="stddev"`` uses the population standard deviation instead.
    """
    if spread not in ("variance", "stddev"):
        raise ValueError("spread must be 'variance' or 'stddev'")
    dispersion = F.var_pop("volatility") if spread == "variance" else F.stddev_pop("volatility")
    return combined.select(F.avg("volatility") + F.lit(float(OUTLIER_FACTOR)) * dispersion).scalar()


def volatility_outlier_rows(combined: DataFrame, spread: str = "variance") -> DataFrame:
    """Rows whose volatility exceeds the pooled threshold (upper tail only), with the threshold."""
    t = volatility_threshold(combined, spread)
    flagged = combined.select("symbol", "date", "volatility").withColumn("threshold", t)
    return flagged.where(F.col("volatility") > F.col("threshold"))


def audit_volatility_outliers(combined: DataFrame, spread: str = "variance") -> DataFrame:
    """Volatility Outliers: (n, n), rows above mean + 3 x population variance, pooled over symbols."""
    t = volatility_threshold(combined, spread)
    g = combined.agg(F.count_if(F.coalesce(F.col("volatility") > t, F.lit(False))).alias("n"))
    return _rule(g, VOLATILITY_OUTLIERS, F.col("n"), F.col("n"))


def audit_consistency(combined: DataFrame) -> DataFrame:
    """Data Consistency: (symbols, greatest minus least row count per symbol)."""
    per_symbol = combined.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    g = per_symbol.agg(F.count(F.lit(1)).alias("symbols"), (F.max("n") - F.min("n")).alias("spread"))
    return _rule(g, DATA_CONSISTENCY, F.col("symbols"), F.coalesce(F.col("spread"), F.lit(0)))


def _age_days(last_date: Column, as_of: str | dt.datetime) -> Column:
    """Whole days from ``last_date`` at midnight to the wall-clock ``as_of``, rounded down."""
    return F.datediff(F.to_date(_as_of(as_of)), last_date)


def audit_freshness(combined: DataFrame, as_of: str | dt.datetime, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Data Freshness: (whole days since the latest date, 1 if older than ``max_age_days``).

    Empty input gives (0, 1); a future date gives a negative age and no issue.
    """
    g = combined.agg(F.max("date").alias("hi"))
    age = _age_days(F.col("hi"), as_of)
    stale = F.when(F.col("hi").isNull() | (age > max_age_days), F.lit(1)).otherwise(F.lit(0))
    return _rule(g, DATA_FRESHNESS, F.coalesce(age, F.lit(0)), stale)


def audit_value_ranges(sentiment: DataFrame, combined: DataFrame) -> DataFrame:
    """Value Range Validation: (2 checks, scores outside 0-100 plus negative volatility rows)."""
    bad_scores = sentiment.select(
        F.count_if(F.coalesce((F.col("fear_greed") < SCORE_MIN) | (F.col("fear_greed") > SCORE_MAX), F.lit(False)))
    ).scalar()
    g = combined.agg(F.count_if(F.coalesce(F.col("volatility") < 0, F.lit(False))).alias("n"))
    return _rule(g, VALUE_RANGE_VALIDATION, F.lit(2), F.col("n") + bad_scores)


def run_audit(
    prices: DataFrame, sentiment: DataFrame, combined: DataFrame, as_of: str | dt.datetime
) -> DataFrame:
    """The seven rules in order, every row stamped with the one run timestamp ``as_of``.

    Gives what the single rules give, from two scans of ``combined``: one for the outlier
    threshold, one that counts rows by symbol and date. These counts are then summed up by symbol
    and by date, and the few figures of all rules come from that.
    """
    flag = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    scored = combined.select("symbol", "date", "volatility").withColumn("_limit", volatility_threshold(combined))
    keys = scored.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n"), flag(F.col("volatility") > F.col("_limit")).alias("outliers"), flag(F.col("volatility") < 0).alias("negative")
    )
    parts = keys.groupingSets([["symbol"], ["date"]], "symbol", "date").agg(
        F.grouping("date").alias("_of_symbol"), F.sum("n").alias("n"), F.count_if(F.col("n") > 1).alias("repeated"), F.sum("outliers").alias("outliers"), F.sum("negative").alias("negative")
    )
    of_symbol = F.col("_of_symbol") == 1
    total = lambda c: F.coalesce(F.sum(F.when(of_symbol, F.col(c))), F.lit(0))
    size = F.when(of_symbol, F.col("n"))
    found = parts.agg(
        F.min("date").alias("lo"), F.max("date").alias("hi"), F.count("date").alias("days"), F.count_if(of_symbol).alias("symbols"),
        F.coalesce(F.max(size) - F.min(size), F.lit(0)).alias("spread"), *[total(c).alias(c) for c in ("repeated", "outliers", "negative")],
    )
    span = F.coalesce(F.datediff("hi", "lo") + 1, F.lit(0))
    age = _age_days(F.col("hi"), as_of)
    bad_prices = prices.select(F.count_if(_negative("close") | _negative("volume"))).scalar()
    bad_scores = sentiment.select(flag((F.col("fear_greed") < SCORE_MIN) | (F.col("fear_greed") > SCORE_MAX))).scalar()
    figures = [
        (span, span - F.col("days")),
        (F.col("repeated"), F.col("repeated")),
        (bad_prices, bad_prices),
        (F.col("outliers"), F.col("outliers")),
        (F.col("symbols"), F.col("spread")),
        (F.coalesce(age, F.lit(0)), F.when(F.col("hi").isNull() | (age > MAX_AGE_DAYS), 1).otherwise(0)),
        (F.lit(2), F.col("negative") + bad_scores),
    ]
    rows = [F.struct(F.lit(rule).alias("rule_name"), a.cast("bigint").alias("record_count"), b.cast("bigint").alias("issues_found")) for rule, (a, b) in zip(RULES, figures)]
    return found.select(F.inline(F.array(*rows))).withColumn("timestamp", _as_of(as_of))


def audit_total(results: DataFrame) -> DataFrame:
    """Total issues of one run; zero means the run is clean."""
    return results.agg(F.coalesce(F.sum("issues_found"), F.lit(0)).cast("bigint").alias("total_issues"))


def null_profile(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column, as (table_name, column_name, nulls) rows, in one aggregate."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "nulls")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "nulls")


def table_null_profiles(prices: DataFrame, sentiment: DataFrame, combined: DataFrame) -> DataFrame:
    """Null profile of the three refreshed tables."""
    return (
        null_profile(prices, "price_data", schemas.PRICE_DATA_COLUMNS)
        .unionByName(null_profile(sentiment, "sentiment_index", schemas.SENTIMENT_COLUMNS))
        .unionByName(null_profile(combined, "combined_metrics", schemas.COMBINED_COLUMNS))
    )


def recent_audit(log: DataFrame, limit: int = RECENT_AUDIT_ROWS) -> DataFrame:
    """The newest ``limit`` log rows (a limit of rows, not runs), ties in a fixed order."""
    return log.orderBy(
        F.col("timestamp").desc(), F.col("rule_name").asc(), F.col("record_count").asc(), F.col("issues_found").asc()
    ).limit(limit)


def outstanding_issues(log: DataFrame, limit: int = RECENT_AUDIT_ROWS) -> DataFrame:
    """Sum of issues_found over the newest ``limit`` log rows; 0 for an empty log."""
    return recent_audit(log, limit).agg(
        F.coalesce(F.sum("issues_found"), F.lit(0)).cast("bigint").alias("outstanding")
    )


def audit_alerts(log: DataFrame) -> DataFrame:
    """Log rows that found at least one issue, repeats kept."""
    return log.where(F.col("issues_found") > 0)


def audit_run_totals(log: DataFrame) -> DataFrame:
    """Per run (rows sharing a timestamp): rule rows written, total issues and whether it was clean."""
    g = log.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("rules"), F.coalesce(F.sum("issues_found"), F.lit(0)).alias("total_issues")
    )
    return g.select(
        "timestamp",
        F.col("rules").cast("bigint"),
        F.col("total_issues").cast("bigint"),
        (F.col("total_issues") == 0).alias("clean"),
    )


def symbol_gaps(combined: DataFrame) -> DataFrame:
    """Per symbol: first and last date, distinct days present and calendar days missing inside."""
    g = combined.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count_distinct("date").alias("days")
    )
    return g.select(
        "symbol",
        "first_date",
        "last_date",
        F.col("days").cast("bigint"),
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint").alias("missing_days"),
    )


def symbol_freshness(
    combined: DataFrame, as_of: str | dt.datetime, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Per symbol: latest date, whole days since it at ``as_of`` and whether that is stale."""
    g = combined.groupBy("symbol").agg(F.max("date").alias("last_date"))
    age = _age_days(F.col("last_date"), as_of)
    return g.select("symbol", "last_date", age.cast("int").alias("age_days"), (age > max_age_days).alias("stale"))


def sentiment_repeated_dates(sentiment: DataFrame) -> DataFrame:
    """Sentiment dates with two or more rows: row count and distinct non-NULL scores."""
    g = sentiment.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("fear_greed").alias("distinct_scores")
    )
    return g.where(F.col("rows") > 1).select(
        "date", F.col("rows").cast("bigint"), F.col("distinct_scores").cast("bigint")
    )




# Bars that land more than this many days after their date count as late.
LATE_AFTER_DAYS = 2


def source_disagreement(bars: DataFrame) -> DataFrame:
    """Per (symbol, date) quoted by two or more sources: source count and the spread of their closes.

    ``spread_pct`` = 100 * (greatest / least close - 1) over the non-NULL closes, NULL when the
    least close is not positive. The aggregate is keyed by (symbol, date), so a symbol quoted by
    dozens of sources still spreads over all its days.
    """
    g = bars.groupBy("symbol", "date").agg(
        F.count_distinct("source").alias("sources"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    spread = F.when(F.col("min_close") > 0, F.lit(100.0) * (F.col("max_close") / F.col("min_close") - F.lit(1.0)))
    return g.where(F.col("sources") > 1).select(
        "symbol", "date", F.col("sources").cast("bigint"), "min_close", "max_close", spread.alias("spread_pct")
    )


def landed_day(c: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def late_bars(kept: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per symbol, over its kept bars: how many landed more than ``late_after_days`` after their date.

    ``max_delay_days`` is the greatest delay of any kept bar; late bars are the ones an
    incremental refresh has to merge behind rows it already stored.
    """
    delay = F.datediff(landed_day(F.col("landed_at")), F.col("date"))
    return kept.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.count_if(delay > late_after_days).cast("bigint").alias("late_bars"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


# A bar landed within this many microseconds of the newest landing belongs to the latest run.
LATEST_RUN_MICROS = 24 * 3600 * 1_000_000

# Columns compared between two refreshes, in output order.
IMPACT_COLUMNS = ["close", "volume", "returns", "volatility", "volume_change"]


def late_bar_impact(bars: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Price rows that the bars landed after ``as_of`` add or change, with values before and after.

    Compares a refresh of the bars landed by ``as_of`` (by default 24 hours
    before the newest landing) with a refresh of all bars. Only symbols with a
    later bar are recomputed, and only their rows from that bar's date onward
    are compared, since a row depends on bars of its own and earlier dates
    alone. A later bar that dedup drops (a higher ingest_seq) changes nothing.
    """
    if as_of is None:
        newest = bars.select(F.max(F.unix_micros(F.col("landed_at")))).scalar()
        as_of = F.timestamp_micros(newest - F.lit(LATEST_RUN_MICROS))
    later = F.col("landed_at") > as_of
    # One row per symbol with a later bar, materialised once: it is joined three times.
    affected = broadcast_if_small(bars.where(later).groupBy("symbol").agg(F.min("date").alias("_from")).checkpoint())
    mine = bars.join(affected.select("symbol"), "symbol", "left_semi")

    def side(rows: DataFrame, tag: str) -> DataFrame:
        prices = price_features(dedup_bars(rows)).join(affected, "symbol").where(F.col("date") >= F.col("_from"))
        return prices.select("symbol", "date", F.lit(True).alias(f"_{tag}"), *[F.col(c).alias(f"{c}_{tag}") for c in IMPACT_COLUMNS])

    joined = side(mine.where(~later), "before").join(side(mine, "after"), ["symbol", "date"], "full")
    differs = F.lit(False)
    for c in IMPACT_COLUMNS:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    pairs = [F.col(f"{c}_{t}") for c in IMPACT_COLUMNS for t in ("before", "after")]
    return joined.where(F.col("_before").isNull() | F.col("_after").isNull() | differs).select(
        "symbol", "date", change.alias("change"), *pairs
    )


def rule_history(log: DataFrame) -> DataFrame:
    """Per audit rule over the log: runs, runs that found issues, total issues and the newest run's issues.

    A run is a timestamp; a run appended twice counts once, with its largest figure.
    """
    per_run = log.groupBy("rule_name", "timestamp").agg(F.max("issues_found").alias("issues"))
    return per_run.groupBy("rule_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(F.col("issues") > 0).cast("bigint").alias("runs_with_issues"),
        F.sum("issues").cast("bigint").alias("total_issues"),
        F.max("timestamp").alias("latest_run"),
        F.max_by("issues", "timestamp").cast("bigint").alias("latest_issues"),
    )
