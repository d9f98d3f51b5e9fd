"""Stored tables: scans and sinks of the refreshed tables and the audit log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse import schemas

# Codec of the stored tables.
COMPRESSION = "zstd"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table; a ``date`` kept as text is parsed to DATE."""
    df = spark.read.parquet(table_path(root, name))
    if "date" in df.columns and isinstance(df.schema["date"].dataType, T.StringType):
        df = df.withColumn("date", F.to_date(F.substring("date", 1, 10)))
    return df


def write_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Replace each named table under ``root`` with the given DataFrame.

    Each table is written on its own; a failure leaves the tables already
    written in place.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(root, name), compression=COMPRESSION)


def append_audit_log(results: DataFrame, root: str, name: str = "audit_log") -> None:
    """Append one audit run to the log, creating the log on first use."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.AUDIT_LOG.fields]
    results.select(*cols).write.mode("append").parquet(table_path(root, name))
