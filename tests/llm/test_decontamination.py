"""Greedy string tiling against a direct version, and planted passages."""

import random

import numpy as np

from marketpulse.llm import decontamination


HASHES = dict(zip("abcdef", np.random.default_rng(1).integers(1, 2**63, 6, dtype=np.uint64)))


def direct_tiles(item, doc, least):
    """Mark the longest unmarked common run again and again, by comparing every pair of places."""
    a, b, found = [*item], [*doc], []
    while True:
        best = max(
            ((n, -j, -i) for i in range(len(a)) for j in range(len(b)) for n in [run(a, b, i, j)] if n >= least), default=None
        )
        if not best:
            return sorted(found)
        n, j, i = best[0], -best[1], -best[2]
        found.append((i, j, n))
        a[i : i + n], b[j : j + n] = [None] * n, [()] * n


def run(a, b, i, j):
    n = 0
    while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
        n += 1
    return n


def test_tiles_equal_direct_version():
    rng = random.Random(3)
    for _ in range(60):
        item, doc = [rng.choices("ab" + "c" * (rng.random() < 0.5), k=n) for n in (14, 40)]
        hashed = [(np.arange(len(w)), np.array([HASHES[c] for c in w])) for w in (item, doc)]
        assert decontamination.tiles(*hashed, 3) == direct_tiles(item, doc, 3)


def test_planted_passages(spark):
    item = [f"q{i}" for i in range(30)]
    other = " ".join(f"z{i}" for i in range(50))
    docs = [
        (1, f"{other} {' '.join(item)} {other}"),
        (2, f"{' '.join(item[15:])}, {other}. {' '.join(item[:15]).upper()}!"),
        (3, f"{other} {' '.join(item[:10])}"),
        (4, other), (5, None), (6, ""), (7, "q1 q2"), (None, " ".join(item)), (1, " ".join(item)),
    ]
    benchmark = [(7, " ".join(item)), (8, "q1 q2"), (9, None), (7, " ".join(item))]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    long_item = [(0, 7, 1.0), (1, 7, 1.0), (2, 7, 1.0)]
    short_item = [(d, 8, 1.0) for d in (0, 1, 2, 3, 7)]
    assert sorted({(r.doc_id or 0, r.item_id, r.coverage) for r in found}) == sorted(long_item + short_item)
    assert {r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()} == {4, 5, 6, None}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), benchmark).count() == 0


def test_equal_to_tiling_every_pair(spark):
    rng = random.Random(5)
    texts = [rng.choices("abcdef", k=rng.choice([0, 1, 3, 8, 40])) for _ in range(40)]
    items = [rng.choices("abcdef", k=rng.choice([0, 1, 2, 4, 9, 15])) for _ in range(25)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): [tuple(t) for t in r.tiles] for r in decontamination.contaminated(docs, benchmark, min_tile=3).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            tiled = direct_tiles(item, text, min(3, len(item))) if item else []
            if tiled and sum(n for *_, n in tiled) >= 0.6 * len(item):
                expected[d, i] = tiled
    assert found == expected


def test_one_word_repeated(spark):
    docs = spark.createDataFrame([(1, "so " * 300_000), (2, "so " * 80)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "so " * 150)], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert [(r.doc_id, r.coverage, [tuple(t) for t in r.tiles]) for r in found] == [(1, 1.0, [(0, 0, 150)])]
