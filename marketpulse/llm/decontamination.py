"""Benchmark passages in training documents, found by greedy string tiling.

Runs of words that a document shares with a benchmark item are seeds. They are found with
running hashes, and the matches around them are marked from the longest down without
overlap. The share of the item that is marked does not depend on the order of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.text import SIGNS, Words, long_runs, runs, slices, words
from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small

MIN_TILE = 5
COVERAGE = 0.6
BLOCK_ITEMS = 20_000
_FOUND = "item_id long, coverage double, tiles array<struct<item_word:long, doc_word:long, n_words:long>>"


Placed = tuple[np.ndarray, np.ndarray]  # places of words in ascending order, and the words' hashes


def _runs_at(words: Placed, n: int) -> Placed:
    """First place and hash of every run of ``n`` words without a gap."""
    at, hashes = words
    whole = np.flatnonzero(at[n - 1 :] - at[: max(0, len(at) - n + 1)] == n - 1)
    return at[whole], long_runs(hashes, n)[whole]


def _common_run(item: Placed, doc: Placed, n: int) -> tuple[int, int] | None:
    """Places in item and document of a run of ``n`` words in both: the first one of the document."""
    (item_at, item_runs), (doc_at, doc_runs) = _runs_at(item, n), _runs_at(doc, n)
    shared = np.flatnonzero(np.isin(doc_runs, item_runs))
    return (int(item_at[np.argmax(item_runs == doc_runs[shared[0]])]), int(doc_at[shared[0]])) if len(shared) else None


def tiles(item: Placed, doc: Placed, least: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches of ``least`` words or more: (item word, document word, words).

    The length of the longest match is found by halving, since a match of n words holds one
    of n - 1. Its words are taken out on both sides, and the search goes on at that length.
    """
    found, most = [], min(len(item[0]), len(doc[0]))
    while most >= least:
        best, low, high, n = None, least - 1, most, most
        while low < high:
            match = _common_run(item, doc, n)
            if match:
                best, low = match, n
            else:
                high = n - 1
            n = (low + high + 1) // 2
        if not best:
            break
        found.append((*best, low))
        item, doc = (tuple(x[(w[0] < a) | (w[0] >= a + low)] for x in w) for w, a in zip((item, doc), best))
        most = min(low, len(item[0]), len(doc[0]))
    return sorted(found)


class _Items:
    """Benchmark items of a block that share a seed width, with their seeds sorted by hash."""

    def __init__(self, ids: list[int], hashes: list[np.ndarray], width: int):
        self.ids, self.hashes, self.width = ids, hashes, width
        self.size = np.array([len(h) for h in hashes])
        own = [runs(h, width) for h in hashes]
        seeds, count = np.concatenate(own), np.array([len(s) for s in own])
        order = np.argsort(seeds, kind="stable")
        self.item = np.repeat(np.arange(len(own)), count)[order]
        self.place = np.concatenate([np.arange(n) for n in count])[order]
        self.seeds, first = np.unique(seeds[order], return_index=True)
        self.first = np.append(first, len(seeds))  # where the places of each distinct seed begin


def _by_width(block: pa.Table, least: int) -> list[_Items]:
    """The items of a block: those of fewer than ``least`` words are one seed each."""
    block = block.combine_chunks()
    if not len(block):
        return []
    found = words(block.column("text").chunk(0), SIGNS)
    size, ids = np.minimum(np.diff(found.row), least), block.column("item_id").to_pylist()
    groups = {int(w): np.flatnonzero(size == w) for w in np.unique(size) if w}
    return [_Items([ids[i] for i in own], [found.hashes[found.row[i] : found.row[i + 1]] for i in own], w) for w, own in groups.items()]


def _tiled(found: Words, items: _Items, coverage: float) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
    """Row, item, coverage and tiles of every text that holds ``coverage`` of an item.

    Equal seeds of a text count once when texts meet items, so repeated words make no more
    pairs. Only where the shared seeds reach the coverage are the tiles worked out.
    """
    width = items.width
    seeds = runs(found.hashes, width)
    seed = np.minimum(np.searchsorted(items.seeds, seeds), len(items.seeds) - 1)
    hits = np.flatnonzero(items.seeds[seed] == seeds)
    row = np.searchsorted(found.row, hits, "right") - 1
    inside = hits + width <= found.row[row + 1]
    hits, row = hits[inside], row[inside]
    seed = seed[hits]
    rows, kinds = np.divmod(np.unique(row * len(items.seeds) + seed), len(items.seeds))
    count = items.first[kinds + 1] - items.first[kinds]
    at = np.arange(count.sum()) + np.repeat(items.first[kinds] - (np.cumsum(count) - count), count)
    rows, item, place = np.repeat(rows, count), items.item[at], items.place[at]
    order = np.lexsort((place, item, rows))
    rows, item, place, at = rows[order], item[order], place[order], at[order]
    starts = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(item) != 0))) if len(rows) else np.zeros(0, int)
    covers = np.minimum(np.append(np.diff(place), width), width)
    covers[starts[1:] - 1] = width
    ends = np.append(starts[1:], len(rows))
    reached = np.add.reduceat(covers, starts) >= coverage * items.size[item[starts]] if len(starts) else starts
    for a, b in zip(starts[reached], ends[reached]) if len(starts) else ():
        r, i = int(rows[a]), int(item[a])
        own = slice(*np.searchsorted(row, [r, r + 1]))
        shared = np.unique(np.searchsorted(items.first, at[a:b], "right") - 1)
        begin = hits[own][np.isin(seed[own], shared)]
        edge = np.zeros(found.row[r + 1] - found.row[r] + 1, np.int64)
        np.add.at(edge, begin - found.row[r], 1)
        np.add.at(edge, begin - found.row[r] + width, -1)
        doc_at = np.flatnonzero(np.cumsum(edge)[:-1])
        tiled = tiles((np.arange(items.size[i]), items.hashes[i]), (doc_at, found.hashes[doc_at + found.row[r]]), width)
        share = sum(n for _, _, n in tiled) / int(items.size[i])
        if share >= coverage:
            yield r, items.ids[i], share, tiled


def _matches(batches: Iterator[pa.RecordBatch], groups: list[_Items], coverage: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_word", "doc_word", "n_words")]))
    for batch in (part for whole in batches for part in slices(whole, 1)):
        found = words(batch.column(1), SIGNS)
        rows = [row for items in groups for row in _tiled(found, items, coverage)]
        if rows:
            at, ids, shares, tiled = zip(*rows)
            spans = [[dict(zip(("item_word", "doc_word", "n_words"), t)) for t in own] for own in tiled]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(ids, pa.int64()), pa.array(shares, pa.float64()), pa.array(spans, kind)],
                ["doc_id", "item_id", "coverage", "tiles"],
            )


def contaminated(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, coverage: float = COVERAGE) -> DataFrame:
    """Documents (doc_id, text) that hold ``coverage`` or more of a benchmark item (item_id, text).

    Returns doc_id, item_id, coverage and tiles, the matches of ``min_tile`` words or more by
    their first word in item and document. Case, signs and the order of an item's parts do
    not matter. An item of fewer than ``min_tile`` words must occur whole. Items without words
    and null texts match nothing; repeated rows match each for itself; texts may be of any length. The benchmark is sent to the tasks in blocks of
    ``BLOCK_ITEMS`` items, and each block reads the documents once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_FOUND}"
    found = spark.createDataFrame([], schema)
    for b in range(blocks):
        sent = spark.sparkContext.broadcast(_by_width(items.where(block == b).toArrow(), min_tile))
        found = found.union(rows.mapInArrow(lambda it, sent=sent: _matches(it, sent.value, coverage), schema))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is contaminated; rows without an id are kept."""
    bad = stored(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(bad), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the documents table that holds an item of the benchmark table."""
    return contaminated(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")))
