"""The tagger on held-out documents, and its forward-backward pass against enumeration."""

import itertools
import os

import numpy as np
import pytest

from marketpulse.llm import toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    emission, moves = rng.normal(size=(3, 6)), rng.normal(size=(2, 2))
    lengths = [6, 1, 4]
    taken = np.arange(6) < np.array(lengths)[:, None]
    found, expected = toxicity.marginals(emission, taken, moves)
    pairs = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        total, toxic, own = 0, np.zeros(6), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=n):
            w = np.exp(sum(emission[row, t] for t in range(n) if tags[t]) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            total += w
            toxic[:n] += w * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                own[a, b] += w
        assert np.allclose(found[row], toxic / total)
        pairs += own / total
    assert np.allclose(expected, pairs)


def test_sequences_of_a_text_equal_one_long_sequence():
    rng = np.random.default_rng(5)
    lengths, width = [31, 4, 8, 17, 1], 4
    moves = rng.normal(size=(2, 2))
    rows, begins, expected = [], [], []
    for n in lengths:
        own = 2 * rng.normal(size=n)
        expected.append(toxicity.marginals(own[None], np.ones((1, n), bool), moves)[0][0])
        for at in range(0, n, width):
            rows.append(own[at : at + width])
            begins.append(at == 0)
    taken = np.arange(width) < np.array([len(r) for r in rows])[:, None]
    emission = np.zeros(taken.shape)
    emission[taken] = np.concatenate(rows)
    found, _ = toxicity.marginals(emission, taken, moves, np.array(begins))
    assert np.allclose(found[taken], np.concatenate(expected))


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = toxicity.document_toxicity(spark, root).join(labels, "doc_id").join(docs, "doc_id").where("held_out").collect()
    toxic = np.array([r.toxic for r in rows]) == 1
    score = np.array([r.score for r in rows])
    better = (score[toxic][:, None] > score[~toxic]).mean() + 0.5 * (score[toxic][:, None] == score[~toxic]).mean()
    assert better > 0.85
    assert (score[~toxic] >= 0.5).mean() < 0.01
    english = np.array([r.lang == "en" for r in rows])
    for own in (english, ~english):
        assert (score[toxic & own] >= 0.5).mean() > 0.8


@pytest.fixture(scope="module")
def model(spark):
    # Made-up labelled texts: "vilex" words mark the toxic ones.
    rng = np.random.default_rng(0)
    plain = [f"w{a}{b}ord" for a in "abcdefgh" for b in "klmnop"]
    rows = []
    for i in range(400):
        own = list(rng.choice(plain, 30))
        if i % 4 == 0:
            own[i % 30] = "Vilex" + "abc"[i % 3]
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(frame.drop("toxic"), frame.drop("text"))


def test_spans_and_odd_rows(spark, model):
    texts = ["waklord 日本 vilexa, waklord", None, "", "..", "vilexb " * 300, "waklord " * 9000, "waklord 日本 vilexa, waklord"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = sorted(toxicity.score_documents(docs, model).collect())
    assert [r.score > 0.5 for r in found] == [True, False, False, False, True, False, True]
    assert [tuple(s) for s in found[0].toxic_spans] == [(11, 17)]
    assert len(found[4].toxic_spans) == 300
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.score_documents(docs, toxicity.train(docs, labels)).first().score == 0.5
