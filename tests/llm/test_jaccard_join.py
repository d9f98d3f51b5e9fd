"""The near-duplicate join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketpulse.llm import jaccard_join, text


def brute_force(rows, width, percent):
    """Component and set size of each row, from every pair of plain Python sets."""
    sets = []
    for _, body in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        k = min(width, len(w))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = part[i], part[j]
                part = [new if x == old else x for x in part]
    least = {p: min(rows[i][0] for i in range(len(rows)) if part[i] == p) for p in part}
    return {r[0]: (len(s), least[p]) for r, s, p in zip(rows, sets, part)}


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    rng = random.Random(percent)
    bodies = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "İ x y z \x1c w", "x" * 5000]
    passage = [f"p{i}" for i in range(60)]
    for length in (5, 9, 17, 40, 120, 400, 1500):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for share in (0, 0.002, 0.01, 0.02, 0.03, 0.05) * 5:
            bodies.append(rng.choice((" ", "\n", "  ")).join(edited(rng, base, share)))
        bodies.append(" ".join(base[: length // 2] + passage + base[length // 2 :]))
    rows = list(enumerate(bodies, start=10))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS class", "2 AS id", "3 AS root")
    found = jaccard_join.near_duplicates(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, width, percent)


def test_large_blocks_are_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 3000)
    monkeypatch.setattr(jaccard_join, "MOST_AGREEING", 20)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(edited(rng, base, 0.015))) for i in range(120)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 85)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "v w x y z"), (None, "v w x y z")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert [r.component_id for r in found] == [1, 1, 1, 1]


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    column = pa.array(["alpha beta", None, "", "x" * 300 + " beta", "ALPHA", " gamma\tbeta "] * 3)[1:]
    whole = text.words(column)
    monkeypatch.setattr(text, "_PIECE_BYTES", 16)
    pieces = text.words(column)
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))
    assert len(whole.row) == len(column) + 1 and whole.row[-1] == len(whole.hashes)
    assert len(set(whole.hashes.tolist())) == 4
