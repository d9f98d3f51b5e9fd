"""Audit jobs: the seven rules, their listings and views of the audit log.

Every function takes (spark, root) and reads the landed tables under ``root``;
the rules run on the refreshed tables computed from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import quality
from marketpulse.operators.features import dedup_bars
from marketpulse.plans.audit import audit_and_append
from marketpulse.plans.refresh import (
    COMBINED_METRICS,
    PRICE_DATA,
    SENTIMENT_INDEX,
    load_audit_trail,
    load_landing,
    refreshed_tables,
)
from marketpulse.session import new_run_dir, shared_dir

# Run time of the nightly audit that these jobs evaluate (wall clock, no zone).
AUDIT_AS_OF = "2027-01-03 12:00:00"


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = refreshed_tables(spark, root)
    return t[PRICE_DATA], t[SENTIMENT_INDEX], t[COMBINED_METRICS]


def run_audit(spark: SparkSession, root: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    """Evaluate the seven rules on the refreshed tables and append them to a new audit log."""
    return audit_and_append(spark, refreshed_tables(spark, root), new_run_dir(spark, "audit"), as_of)


def audit_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Missing Dates rule: calendar days of the span with no row for any symbol."""
    return quality.audit_missing_dates(_tables(spark, root)[2])


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar day of the loaded span on which no symbol has a row."""
    return quality.missing_dates(_tables(spark, root)[2])


def audit_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate Records rule: (date, symbol) keys carried by more than one row."""
    return quality.audit_duplicates(_tables(spark, root)[2])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The repeated (symbol, date) keys of combined_metrics with their row counts."""
    return quality.duplicate_keys(_tables(spark, root)[2])


def audit_negative_values(spark: SparkSession, root: str) -> DataFrame:
    """Negative Values rule: price rows with a negative close or volume."""
    return quality.audit_negative_values(_tables(spark, root)[0])


def negative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Advisory counts of negative closes and negative volumes."""
    return quality.negative_counts(_tables(spark, root)[0])


def audit_volatility_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Volatility Outliers rule: rows above the pooled mean plus three population variances."""
    return quality.audit_volatility_outliers(_tables(spark, root)[2])


def volatility_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows flagged by the volatility outlier rule, with the threshold."""
    return quality.volatility_outlier_rows(_tables(spark, root)[2])


def audit_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Data Consistency rule: number of symbols and the spread of their row counts."""
    return quality.audit_consistency(_tables(spark, root)[2])


def audit_freshness(spark: SparkSession, root: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    """Data Freshness rule: whole days since the latest date, stale after two."""
    return quality.audit_freshness(_tables(spark, root)[2], as_of)


def audit_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Value Range Validation rule: scores outside 0-100 plus negative volatility values."""
    _, sentiment, combined = _tables(spark, root)
    return quality.audit_value_ranges(sentiment, combined)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of each of the three refreshed tables."""
    return quality.table_null_profiles(*_tables(spark, root))


def symbol_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: loaded date range and the calendar days missing inside it."""
    return quality.symbol_gaps(_tables(spark, root)[2])


def symbol_freshness(spark: SparkSession, root: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    """Per symbol: whole days since its latest date and whether it is stale."""
    return quality.symbol_freshness(_tables(spark, root)[2], as_of)


def sentiment_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days inside the sentiment span without a score (they join as NULL fear_greed)."""
    return quality.missing_dates(_tables(spark, root)[1])


def sentiment_repeated_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment dates carrying more than one score."""
    return quality.sentiment_repeated_dates(_tables(spark, root)[1])


def recent_audit(spark: SparkSession, root: str) -> DataFrame:
    """The newest twenty rows of the audit log."""
    return quality.recent_audit(load_audit_trail(spark, root))


def outstanding_issues(spark: SparkSession, root: str) -> DataFrame:
    """Total issues over the newest twenty audit log rows."""
    return quality.outstanding_issues(load_audit_trail(spark, root))


def audit_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Audit log rows that found at least one issue."""
    return quality.audit_alerts(load_audit_trail(spark, root))


def audit_run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per audit run: rule rows written, total issues and whether it was clean."""
    return quality.audit_run_totals(load_audit_trail(spark, root))


def source_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days quoted by several sources, with the spread of their closes."""
    return quality.source_disagreement(load_landing(spark, root).bars)


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: kept bars, how many landed more than two days late, and the longest delay."""
    return quality.late_bars(dedup_bars(load_landing(spark, root).bars))


def late_bar_impact(spark: SparkSession, root: str) -> DataFrame:
    """Price rows added or changed by the bars of the latest landing day (24 hours), before and after."""
    shared_dir(spark)
    return quality.late_bar_impact(load_landing(spark, root).bars)


def rule_history(spark: SparkSession, root: str) -> DataFrame:
    """Per audit rule: runs, runs with issues, total issues and the newest run's issues."""
    return quality.rule_history(load_audit_trail(spark, root))
