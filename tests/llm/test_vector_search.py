"""Nearest neighbours against brute force."""

import numpy as np

from marketpulse.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>"


def exact(rows, every, k):
    ids = np.array([r[0] for r in rows])
    m = np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for q in ids[ids % every == 0]:
        s = np.sum(m * m[ids == q][0], axis=1)
        out[int(q)] = [(int(ids[i]), s[i]) for i in np.lexsort((ids, -s)) if ids[i] != q][:k]
    return out


def test_recall_order_and_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 48))
    rows = [(i, (centres[i % 30] + 0.6 * rng.standard_normal(48)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[7][1]) for i in range(60)]
    found = {}
    for r in vector_search.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    expected = exact(rows, 20, 20)
    assert found.keys() == expected.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.99 * 20 * len(expected)
    assert found[3000] == expected[3000]
    scores = {(q, i): s for q in expected for i, s in expected[q]}
    assert all(abs(s - scores[q, i]) < 1e-9 for q in found for i, s in found[q] if (q, i) in scores)


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, [-1.0, 0.0])]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 9, -1.0)]
    assert vector_search.nearest_neighbours(spark.createDataFrame([], SCHEMA), 5).count() == 0


def test_each_length_by_itself_and_clashing_columns(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 1.0]), (5, [1.0, 1.0, 1.0]), (6, [0.0, 2.0, 0.0]), (10, [1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS score", "1 AS rank", "2 AS query_id", "3 AS code")
    found = vector_search.nearest_neighbours(vectors, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 3.0), (0, 2, 1, 2.0), (5, 1, 6, 2.0)]
