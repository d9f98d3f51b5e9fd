"""Positions of rows in an order, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small

ROW_BITS = 33  # the bits of monotonically_increasing_id that number the rows of one task


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``position``, their place from 1 on within ``group`` (null is a group) by ``order``.

    All tasks sort a range of the rows each; the part of a group in one task then starts
    behind its parts in the tasks before. Rows that tie get places in no particular order.
    """
    by = [F.col(group).isNull(), F.col(group), *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, "sorted").withColumn("_task", F.shiftright("_at", ROW_BITS))
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(parts.select("*", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")), "starts")
    joined = placed.join(broadcast_if_small(starts), (F.col("_task") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*rows.columns, (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("position"))
