"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.work import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the smallest node reachable.

    Alternates large-star and small-star steps until the edges no longer change:
    each joins neighbours to the smallest of them, so that long chains shorten by a
    factor at each step. Minima are pre-aggregated and joined back, which lets
    adaptive execution split the edges of a hub. Loops are ignored; an empty graph
    gives an empty table.
    """
    larger = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    state = stored(larger.distinct(), "edges")
    before = None
    while True:
        after = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                state.select("v", "v").distinct()
            )
        before = after
        both = state.union(state.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        state = stored(small.select("e.u", "e.v").where("u <> v").distinct(), "edges")
