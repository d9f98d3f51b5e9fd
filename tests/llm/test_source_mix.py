"""The source mix: targets against a plain redistribution, copies against the expected ones."""

import random
import re

import pytest

from marketpulse.llm import source_mix

SCHEMA = "doc_id long, source string, text string, size int, copies string"


def expected_targets(sizes):
    """Hand out the words by weight, again and again, while a source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(2 * sizes[s] for s in capped)
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 2 * sizes[s]}
        if not above:
            return {s: share.get(s, 2 * sizes[s]) for s in names}
        capped |= above


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    names = ["b", "a", "ä", "Z", None, "hot", "tiny"]
    made = [(i, rng.choice(names[:5]) if i % 3 else "hot", "w x \t" * int(rng.paretovariate(1.2) * 5), 1, "x") for i in range(3000)]
    return made + [(3000, "tiny", "a b", 1, "x"), (3001, "a", None, 1, "x"), (3002, "a", " \n", 1, "x"), (None, "b", "a b c", 1, "x"), (7, "b", "a b", 1, "x"), (7, "b", "a b", 1, "x")]


def test_targets_and_copies(spark, rows):
    found = source_mix.copies(spark.createDataFrame(rows, SCHEMA), keep=["doc_id", "source"]).collect()
    assert len(found) == len(rows)
    sizes, longest, taken = {}, {}, {}
    for _, source, text, *_ in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] = sizes.get(source, 0) + size
        longest[source] = max(longest.get(source, 0), size)
    targets = expected_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.row.source] and r.target == pytest.approx(targets[r.row.source])
        assert 0 <= r.copies <= 2 and abs(r.copies - r.target / r.source_size) < 1
        taken[r.row.source] = taken.get(r.row.source, 0) + r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def test_reruns_and_rows_of_the_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    again = source_mix.copies(docs.repartition(7), keep=["doc_id"]).select("row.doc_id", "size", "copies")
    first = source_mix.copies(docs, keep=["doc_id"]).select("row.doc_id", "size", "copies")
    assert first.exceptAll(again).count() == 0
    mix = source_mix.mixed(docs)
    assert mix.columns == docs.columns and mix.count() == first.agg({"copies": "sum"}).first()[0]


def test_empty_table_and_texts_without_words(spark):
    assert source_mix.copies(spark.createDataFrame([], SCHEMA)).count() == 0
    found = source_mix.copies(spark.createDataFrame([(1, "a", "", 0, ""), (2, None, None, 0, "")], SCHEMA)).collect()
    assert [(r.size, r.target, r.copies) for r in found] == [(0, 0.0, 0)] * 2
