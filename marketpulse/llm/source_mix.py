"""A mix of sources by target weights, drawn from the documents by systematic sampling.

Every document of a source is expected in the mix equally often. Summed up over the
documents of the source, plus one random offset, this expectation crosses a whole number
once for each copy that the mix takes. The documents are summed up by size, so that short
and long ones are taken alike and the words taken differ from the target by less than the
longest document holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.positions import numbered
from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2.0
WEIGHTS = (3, 1, 2)  # of the sources in code point order, repeating
SHARE = 1.5  # size of the whole mix as a multiple of all documents


def targets(sources: DataFrame, words: float, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: their shares of ``words`` by weight.

    No target exceeds ``most`` times the source's size; what is cut off goes to the others by
    weight. Each pass over the sources finds those that the level reached so far cuts off.
    """
    limit = most * F.col("source_size")
    level, cut = 0.0, -1
    while True:
        above = level * F.col("weight") > limit
        row = sources.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == cut or not row[2]:
            break
        cut, level = row[0], (words - (row[1] or 0.0)) / row[2]
    return sources.withColumn("target", (F.least(level * F.col("weight"), limit) if row[2] else limit).cast("double"))


def copies(
    docs: DataFrame,
    keep: list[str] | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often the mix takes each document: row (its columns ``keep``, or all), size, source_size, target, copies.

    Sizes count words. The sources, in code point order and null last, have the ``weights``
    in turn. The mix holds ``share`` times the words of all documents, but ``most`` times those
    of a source at most. Null and empty texts have size 0 and get copies like any other;
    repeated rows are documents of their own. The same documents and ``seed`` give the same mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    placed = stored(numbered(rows, "source", [F.col("size"), F.xxhash64("id", F.lit(seed)), F.col("id")]).drop("id"), "placed")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0))
    ranked = numbered(sources, "all", [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.select(F.col("source").alias("of"), "source_size", weight.cast("double").alias("weight")), "sources")
    aimed = targets(ranked, share * (ranked.agg(F.sum("source_size")).first()[0] or 0), most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("of", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = lambda documents: F.floor(expected * documents + offset)
    taken = crossed(F.col("position")) - crossed(F.col("position") - 1)
    joined = placed.join(broadcast_if_small(aimed), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("row", "size", "source_size", "target", taken.cast("long").alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``copies`` says."""
    return copies(docs, **options).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document of the documents table, in words."""
    taken = copies(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
