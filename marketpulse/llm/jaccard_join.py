"""Exact near-duplicate join of documents by the Jaccard similarity of their word shingles.

Shingles are hashed, and ranges of the hash space are the groups that the shingles of
a document are counted in. The counts are a point, and the sum over the groups of the
smaller count bounds how many shingles two documents share.

Distribution. Boxes over such points prune little between unrelated documents of like
length, so they cannot divide the work among machines by themselves. A second, finer
grouping does: two documents that link differ in at most d shingles, so with more than
d groups some group holds the very same shingles in both. Documents that agree on a
group and whose points allow a link form blocks, and each block is searched with a tree
of boxes over its points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.graph import connected_components
from marketpulse.llm.text import mix, shingle_sets, slices, sums_before
from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small

GROUPS = 64
RANGE_SHINGLES = 16
LEAF = 32
CELL_SHINGLES = 4_000_000
MOST_AGREEING = 20_000  # documents on one key whose points are compared before they form blocks
_BOUNDS = np.array([i * 2**64 // GROUPS for i in range(GROUPS)], np.uint64)


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, the same for equal sets."""
    total = np.add.reduce(mix(shingles), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


@lru_cache
def _levels(percent: int) -> np.ndarray:
    """Lower bounds of set sizes such that linked sets lie in one level or in adjacent ones."""
    bounds = [1]
    while bounds[-1] < 2**40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


@lru_cache(maxsize=512)
def _edges(level: int, percent: int) -> tuple[int, np.ndarray]:
    """The most shingles in which two linked sets of a level differ, and the bounds of its groups."""
    most = 2 * (int(_levels(percent)[level + 1]) - 1) * (100 - percent) // (100 + percent)
    parts = most + 3 + (most + 1) // 8
    return most, np.array([i * 2**64 // parts for i in range(parts)], np.uint64)


def agreement_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets that link have at least one in common.

    Of a level's g groups, linked sets agree on g - d at least. Groups of few shingles,
    on which unrelated sets agree by chance, are left out as long as fewer than g - d
    of them are: then one group on which both agree remains with both.
    """
    n, keys = len(shingles), []
    if not n:
        return np.zeros(0, np.int64)
    sums = sums_before(mix(shingles))
    own = int(np.searchsorted(_levels(percent), n, "right")) - 1
    for level in (own, own + 1):
        most, bounds = _edges(level, percent)
        if not most:
            continue
        at = np.append(np.searchsorted(shingles, bounds), n)
        counts = np.diff(at)
        least = next(c for c in (4, 3, 2, 1, 0) if (counts < c).sum() < len(bounds) - most)
        part = np.flatnonzero(counts >= least)
        content = sums[at[part + 1]] - sums[at[part]]
        keys.append(mix(content + mix((part + (level << 40)).astype(np.uint64))))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def point_of(shingles: np.ndarray) -> np.ndarray:
    """The number of shingles in each of ``GROUPS`` ranges of the hash space."""
    return np.diff(np.append(np.searchsorted(shingles, _BOUNDS), len(shingles))).astype(np.int32)


def fine_point(shingles: np.ndarray) -> bytes:
    """Counts as in ``point_of``, over so many ranges that each holds about ``RANGE_SHINGLES`` at most.

    Counts of unrelated texts differ enough for the bound to tell them apart only while
    they are small. Hashes are uniform, so a count does not come near the 255 of a byte.
    """
    bits = max(GROUPS.bit_length() - 1, (len(shingles) // RANGE_SHINGLES).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes()


def _comparable(points: np.ndarray) -> np.ndarray:
    """Fine points as rows of one matrix, over the ranges of the coarsest."""
    ranges = min(map(len, points))
    return np.array([np.frombuffer(p, np.uint8).reshape(ranges, -1).sum(1) for p in points], np.int32)


def _class_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in slices(b, 1)):
        sets = [(class_of(s) if len(s) else None, len(s), fine_point(s)) for s in shingle_sets(batch.column(1), width)]
        columns = [pa.array(c, t) for c, t in zip(zip(*sets), (pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "class", "n_shingles", "point"])


def _key_rows(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in (part for b in batches for part in slices(b, 0)):
        classes, keys, size = [], [], 0
        for shingles in shingle_sets(batch.column(0), width):
            name = class_of(shingles)
            if name not in seen:
                if len(seen) < 1_000_000:
                    seen.add(name)
                keys.append(agreement_keys(shingles, percent))
                classes.append(np.full(len(keys[-1]), name))
                size += len(keys[-1])
            if size > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(classes))], ["key", "class"])
                classes, keys, size = [], [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(classes))], ["key", "class"])


def _possible_links(names: np.ndarray, points: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all sets whose points allow a link, directly or by way of others."""
    size, root = points.sum(1), np.arange(len(names))
    for i in range(len(names) - 1):
        j = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        j = j[(100 + percent) * np.minimum(points[j], points[i]).sum(1) >= percent * (size[i] + size[j])]
        for k in j:
            if root[k] != root[i]:
                root[root == root[k]] = root[i]
                yield names[i], names[k]


def _agreeing_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Possible links among the rows (key, class, point) of each key; the rows come in the order of keys."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            own = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            held = own if held is None else tuple(np.concatenate(x) for x in zip(held, own))
        if held is None or not len(held[0]):
            continue
        cuts = np.flatnonzero(np.diff(held[0])) + 1
        ends = cuts if batch is not None else np.append(cuts, len(held[0]))
        links, begin = [], 0
        for end in ends:
            links.extend(_possible_links(held[1][begin:end], _comparable(held[2][begin:end]), percent))
            begin = end
        held = tuple(x[begin:] for x in held)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])


def _set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in slices(b, 2)):
        found = list(shingle_sets(batch.column(2), width))
        own = np.array([class_of(s) for s in found], np.int64) == batch.column(0).to_numpy()  # an id may repeat
        sets = [s.view(np.int64) for s, keep in zip(found, own) if keep]
        batch = batch.filter(pa.array(own))
        ends = np.cumsum([0, *map(len, sets)])
        values = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
        lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), values).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists, batch.column(3), batch.column(4)], ["class", "block", "shingles", "parts", "part"])


def spanning_links(names: np.ndarray, sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links among ``sets`` do.

    A tree of boxes over the count points bounds the overlap; sets already connected
    are not compared again. ``sides`` limits the search to pairs with different marks.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    names, sets = names[order], [sets[i] for i in order]
    sides = sides[order] if sides is not None else None
    n = np.array([len(s) for s in sets])
    points = np.array([point_of(s) for s in sets])
    leaf = np.arange(0, len(sets), LEAF)
    boxes = np.maximum.reduceat(points, leaf)
    ends = np.cumsum(n)
    _, every = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(every.max(initial=0) + 1, bool)
    root, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(n, n[i] * 100 // percent, "right"))
        near = leaf[(leaf < last) & (leaf + LEAF > i + 1)]
        near = near[(100 + percent) * np.minimum(boxes[near // LEAF], points[i]).sum(1) >= percent * (n[i] + n[near])]
        j = (near[:, None] + np.arange(LEAF)).ravel()
        j = j[(j > i) & (j < last)]
        j = j[root[j] != root[i]]
        if sides is not None:
            j = j[sides[j] != sides[i]]
        j = j[(100 + percent) * np.minimum(points[j], points[i]).sum(1) >= percent * (n[i] + n[j])]
        if not len(j):
            continue
        own = every[ends[i] - n[i] : ends[i]]
        mark[own] = True
        shared = np.array([np.count_nonzero(mark[every[ends[k] - n[k] : ends[k]]]) for k in j])
        mark[own] = False
        for k in j[(100 + percent) * shared >= percent * (n[i] + n[j])]:
            if root[k] != root[i]:
                root[root == root[k]] = root[i]
                links.append((int(names[i]), int(names[k])))
    return links


def _cell_links(cell: pa.Table, percent: int) -> pa.Table:
    one, two = (cell.column(c)[0].as_py() for c in ("one", "two"))
    sets = [np.asarray(s.values).view(np.uint64) for s in cell.column("shingles")]
    part = cell.column("part").to_numpy()
    links = spanning_links(cell.column("class").to_numpy(), sets, percent, part if one != two else None)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """Groups of documents connected by links, a link being a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per document: ``id_col``, n_shingles (distinct shingles of ``width``
    words), class_id (the same for documents with equal shingles; null without any) and
    component_id (smallest id reachable by links, the own id included). Documents without
    words, null ones included, link with nothing. Repeated rows stay and are copies of each
    other; null ids get the component of their copies. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    classes = stored(
        rows.mapInArrow(lambda it: _class_rows(it, width), f"id {kind}, class long, n_shingles long, point binary"), "classes"
    )
    keys = rows.select("text").mapInArrow(lambda it: _key_rows(it, width, percent), "key long, class long")
    on_key = Window.partitionBy("key")
    spans = F.struct(F.min("class").over(on_key).alias("low"), F.max("class").over(on_key).alias("high"), F.count("*").over(on_key).alias("n"))
    agreeing = stored(keys.withColumn("on_key", spans).where("on_key.low < on_key.high"), "agreeing")
    many = agreeing.where(F.col("on_key.n") > MOST_AGREEING).select(F.col("class").alias("a"), F.col("on_key.low").alias("b"))
    points = classes.groupBy("class").agg(F.first("point").alias("point"))
    few = agreeing.where(F.col("on_key.n") <= MOST_AGREEING).join(points, "class").select("key", "class", "point")
    few = few.repartition("key").sortWithinPartitions("key").mapInArrow(lambda it: _agreeing_rows(it, percent), "a long, b long")
    blocks = stored(connected_components(few.union(many)), "blocks")

    chosen = classes.join(blocks, F.col("class") == F.col("node")).groupBy("class").agg(
        F.min("id").alias("id"), F.first("root").alias("block"), F.first("n_shingles").alias("n")
    )
    chosen = stored(chosen.where("id is not null"), "chosen")
    parts = chosen.groupBy("block").agg(F.ceil(2 * F.sum("n") / CELL_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    placed = stored(chosen.join(parts, "block").select("id", "class", "block", "parts", part.alias("part")), "placed")
    sets = rows.join(broadcast_if_small(placed), "id").select("class", "block", "text", "parts", "part").mapInArrow(
        lambda it: _set_rows(it, width), "class long, block long, shingles array<long>, parts int, part int"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    cells = sets.select("*", other).select(
        "block", "class", "shingles", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")
    )
    # The cells of a block must not stay in one task, where a join on the block would leave them.
    cells = cells.repartition("block", "one", "two")
    links = cells.groupBy("block", "one", "two").applyInArrow(lambda cell: _cell_links(cell, percent), "a long, b long")

    roots = stored(connected_components(links), "roots")
    grouped = classes.join(roots, F.col("class") == F.col("node"), "left").select(
        "id", "n_shingles", "class", F.coalesce("root", "class").alias("root")
    )
    first = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(first, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.col("class").alias("class_id"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: four-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
