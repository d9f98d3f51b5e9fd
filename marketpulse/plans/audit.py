"""The nightly audit: seven rules on the refreshed tables, appended to the log."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators.quality import audit_total, run_audit
from marketpulse.plans.refresh import COMBINED_METRICS, PRICE_DATA, SENTIMENT_INDEX
from marketpulse.session import shared_dir
from marketpulse.sources.tables import append_audit_log, read_table, table_path

log = logging.getLogger(__name__)


def audit_and_append(
    spark: SparkSession, tables: dict[str, DataFrame], log_root: str, as_of: str | dt.datetime
) -> DataFrame:
    """Evaluate the rules on the refreshed tables and append them to the log under ``log_root``.

    All seven rows are computed into a checkpoint first, so a failing rule
    appends nothing and fails the run. Returns the seven appended rows.
    """
    shared_dir(spark)
    results = run_audit(tables[PRICE_DATA], tables[SENTIMENT_INDEX], tables[COMBINED_METRICS], as_of).checkpoint()
    append_audit_log(results, log_root)
    total = audit_total(results).first().total_issues
    if total:
        log.warning("audit completed with %d issues found", total)
    else:
        log.info("audit completed with no issues found")
    return results


def audit_stored(spark: SparkSession, tables_root: str, log_root: str, as_of: str | dt.datetime) -> DataFrame:
    """Audit the tables stored under ``tables_root`` and append the run to the log."""
    tables = {name: read_table(spark, tables_root, name) for name in (PRICE_DATA, SENTIMENT_INDEX, COMBINED_METRICS)}
    return audit_and_append(spark, tables, log_root, as_of)


def read_audit_log_table(spark: SparkSession, log_root: str) -> DataFrame:
    """The audit log appended under ``log_root``."""
    return spark.read.parquet(table_path(log_root, "audit_log"))
