"""Toxic spans and document scores from a linear-chain conditional random field.

Tokens are tagged toxic or not from the letter sequences in them. Labels are given for
documents only, so the training tokens are labelled first: a token of a toxic document is
toxic if it holds a letter sequence that is far likelier in toxic documents, be it once or
repeatedly. Some stems stand in clean documents too, but rarely twice, so the score of a
document depends on how many tokens are tagged and how surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.text import SIGNS, mix, slices, utf8, words
from marketpulse.session import broadcast_if_small

SAMPLE_DOCUMENTS = 8_000
GRAMS = (5, 6, 7, 8)  # bytes of a letter sequence, a word's ends included
TABLE = 1 << 21
CHAIN = 64  # tokens in a sequence
EVIDENCE = 40  # doubled log likelihood ratio of a telling feature; chance passes it less than once in a billion features
LIFT = 15  # times likelier in toxic documents than in others, for a telling feature
MOST_ODDS = 8  # log odds of a token beyond which it weighs no more
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[SIGNS] = 32


class Tokens(NamedTuple):
    """Tokens of some texts: the byte range of each, its text, and its letter sequences (token, feature)."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    owner: np.ndarray
    feature: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray  # of the features, for the toxic tag
    bias: float
    moves: np.ndarray  # log weights of tag to tag
    score: np.ndarray  # from (1, log of the toxic tokens' summed log odds, log of their number) to the document's log odds


def tokens(column: pa.Array) -> Tokens:
    raw, _ = utf8(column)
    found = words(column, SIGNS)
    padded = np.full(len(raw) + max(GRAMS) + 1, 32, np.uint8)
    padded[1 : len(raw) + 1] = _LOWER[raw]
    owners, features = [], []
    for size in GRAMS:
        count = np.maximum(found.end - found.begin + 3 - size, 0)
        owner = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        place, last = found.begin[owner] + at, count[owner] - 1
        code = np.zeros(len(owner), np.uint64)
        for k in range(size):
            letter = padded[place + k]
            if k == 0:
                letter = np.where(at == 0, 32, letter)  # the neighbour may be another text
            if k == size - 1:
                letter = np.where(at == last, 32, letter)
            code = (code << np.uint64(8)) | letter
        owners.append(owner)
        features.append((mix(code) % np.uint64(TABLE)).astype(np.int64))
    text = np.repeat(np.arange(len(column)), np.diff(found.row))
    return Tokens(found.begin, found.end, text, np.concatenate(owners), np.concatenate(features))


def _chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens in sequences of one text each, and which places are taken."""
    first = np.searchsorted(text, text)
    place = np.arange(len(text)) - first
    starts = place % CHAIN == 0
    row = np.cumsum(starts) - 1
    grid = np.zeros((int(row[-1]) + 1 if len(row) else 0, CHAIN), np.int64)
    taken = np.zeros(grid.shape, bool)
    grid[row, place % CHAIN], taken[row, place % CHAIN] = np.arange(len(text)), True
    return grid, taken


def _carried(lift: np.ndarray, taken: np.ndarray, go: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the sequences of a text tell each other: odds of the toxic tag just before each, and the weight of what follows it.

    The steps through a sequence multiply up to one matrix; these pass the states on.
    """
    before, after = np.ones((2, len(lift)))
    linked = np.flatnonzero(~begins | np.append(~begins[1:], False))
    step = np.empty((len(linked), 2, 2))
    through = np.broadcast_to(np.eye(2), step.shape)
    for t in range(lift.shape[1]):
        step[:, :, 0], step[:, :, 1] = go[:, 0], go[:, 1] * lift[linked, t, None]
        if t == 0:
            step[begins[linked]] = np.stack([np.ones(len(linked)), lift[linked, 0]], axis=1)[begins[linked], None]
        through = np.where(taken[linked, t, None, None], through @ step, through)
        through = through / through.sum((1, 2), keepdims=True)
    steps, first = through.reshape(-1, 4).tolist(), begins[linked].tolist()
    odds = 1.0
    for row, (a, b, c, d) in zip(linked, steps):
        before[row] = odds
        odds = (b + odds * d) / (a + odds * c)
    weight = 1.0
    for row, (a, b, c, d), new in zip(linked[::-1], steps[::-1], first[::-1]):
        after[row] = weight
        weight = 1.0 if new else (c + d * weight) / (a + b * weight)
    return before, after


def marginals(
    emission: np.ndarray, taken: np.ndarray, moves: np.ndarray, begins: np.ndarray | None = None, times: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all sequences at once: P(toxic) of each place, and expected moves from tag to tag.

    Each sequence stands alone, unless ``begins`` marks those that begin a text: then the others go
    on from the one before. Moves count as often as ``times`` says.
    """
    go, lift = np.exp(moves), np.exp(np.clip(emission, -30, 30))
    forward, behind = np.empty(emission.shape), np.ones(emission.shape)
    odds = lift[:, 0]
    if begins is not None and not begins.all():
        before, behind[:, -1] = _carried(lift, taken, go, begins)
        odds = np.where(begins, odds, odds * (go[0, 1] + before * go[1, 1]) / (go[0, 0] + before * go[1, 0]))
    for t in range(emission.shape[1]):
        if t:
            p = forward[:, t - 1]
            odds = lift[:, t] * ((1 - p) * go[0, 1] + p * go[1, 1]) / ((1 - p) * go[0, 0] + p * go[1, 0])
        forward[:, t] = odds / (1 + odds)
    for t in range(emission.shape[1] - 2, -1, -1):
        x = lift[:, t + 1] * behind[:, t + 1]
        behind[:, t] = np.where(taken[:, t + 1], (go[1, 0] + go[1, 1] * x) / (go[0, 0] + go[0, 1] * x), 1)
    odds = forward / np.maximum(1 - forward, 1e-300) * behind
    before, x = forward[:, :-1], lift[:, 1:] * behind[:, 1:]
    pair = np.stack([(1 - before) * go[0, 0], (1 - before) * go[0, 1] * x, before * go[1, 0], before * go[1, 1] * x])
    counted = taken[:, 1:] if times is None else taken[:, 1:] * times[:, None]
    expected = (pair / pair.sum(0) * counted).sum((1, 2)).reshape(2, 2)
    return np.where(taken, odds / (1 + odds), 0), expected


def _evidence(hit: np.ndarray, miss: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely features of ``hit`` toxic and ``miss`` clean documents are likelier in toxic ones.

    The doubled log likelihood ratio of two rates against one, or 0 below ``LIFT``.
    """
    rate = np.clip((hit + miss) / (n_toxic + n_clean), 1e-12, 1 - 1e-12)
    part = lambda k, size, share: k * np.log(np.maximum(k, 1) / size / share)
    ratio = part(hit, n_toxic, rate) + part(miss, n_clean, rate) + part(n_toxic - hit, n_toxic, 1 - rate) + part(n_clean - miss, n_clean, 1 - rate)
    return np.where(hit * n_clean > LIFT * miss * n_toxic, 2 * ratio, 0)


def _telling_features(parts: list[tuple[pa.Array, np.ndarray]]) -> np.ndarray:
    """Which features are far likelier to be found in toxic documents, or to be found there twice."""
    once, twice = np.zeros((2, TABLE)), np.zeros((2, TABLE))  # clean and toxic documents
    for column, toxic in parts:
        found = tokens(column)
        pairs, times = np.unique(found.text[found.owner] * TABLE + found.feature, return_counts=True)
        rows, features = np.divmod(pairs, TABLE)
        for kind in (0, 1):
            own = toxic[rows] == kind
            once[kind] += np.bincount(features[own], minlength=TABLE)
            twice[kind] += np.bincount(features[own & (times > 1)], minlength=TABLE)
    n_toxic = int(sum(t.sum() for _, t in parts))
    n_clean = sum(len(t) for _, t in parts) - n_toxic
    if not n_toxic or not n_clean:
        return np.zeros(TABLE, bool)
    return np.maximum(*(_evidence(toxic, clean, n_toxic, n_clean) for clean, toxic in (once, twice))) > EVIDENCE


def _training_chains(column: pa.Array, toxic: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, ...]:
    """All sequences: tags, taken places, how often each occurs, and telling features by place.

    Sequences without telling features differ in their length only, so one stands for all of a length.
    """
    found = tokens(column)
    known = np.zeros(len(found.begin), bool)
    known[found.owner[telling[found.feature]]] = True
    label = known & toxic[found.text]
    grid, taken = _chains(found.text)
    own = (known[grid] & taken).any(1)
    alike = np.bincount(taken[~own].sum(1), minlength=CHAIN + 1)
    lengths = np.flatnonzero(alike)
    grid, taken = grid[own], taken[own]
    place = np.full(len(label), -1)
    place[grid[taken]] = np.flatnonzero(taken)
    keep = telling[found.feature]
    tags = np.concatenate([label[grid] & taken, np.zeros((len(lengths), CHAIN), bool)])
    taken = np.concatenate([taken, np.arange(CHAIN) < lengths[:, None]])
    return tags, taken, np.append(np.ones(len(grid)), alike[lengths]), place[found.owner[keep]], found.feature[keep]


def _document_features(chance: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    toxic = chance >= 0.5
    odds = np.log(chance[toxic] / np.maximum(1 - chance[toxic], 1e-12))
    strength = np.bincount(text[toxic], np.minimum(odds, MOST_ODDS), n)
    return np.stack([np.ones(n), np.log1p(strength), np.log1p(np.bincount(text[toxic], minlength=n))], axis=1)


def fit(column: pa.Array, toxic: np.ndarray, steps: int = 40) -> Model:
    """Train on labelled texts by gradient ascent on the likelihood of the token tags.

    Training takes the ``CHAIN`` tokens of a sequence by themselves; tagging goes through whole texts.
    """
    table = pa.RecordBatch.from_arrays([column, pa.array(toxic)], ["text", "toxic"])
    parts = [(p.column(0), p.column(1).to_numpy(zero_copy_only=False)) for p in slices(table, 0, 1_000_000)]
    telling = _telling_features(parts)
    chains = [_training_chains(*part, telling) for part in parts]
    before = np.cumsum([0, *(c[1].size for c in chains)])
    tags, taken, times = (np.concatenate([c[i] for c in chains]) for i in (0, 1, 2))
    place = np.concatenate([c[3] + n for c, n in zip(chains, before)])
    feature = np.concatenate([c[4] for c in chains])
    seen = np.array([[((tags[:, :-1] == a) & (tags[:, 1:] == b) & taken[:, 1:]).sum(1) @ times for b in (0, 1)] for a in (0, 1)])
    weights, bias, moves = np.zeros(TABLE), -2.0, np.zeros((2, 2))
    scale = [np.full(TABLE, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(steps):
        emission = np.bincount(place, weights[feature], taken.size).reshape(taken.shape) + bias
        chance, expected = marginals(emission, taken, moves, times=times)
        wrong = np.where(taken, tags - chance, 0) * times[:, None]
        slopes = [np.bincount(feature, wrong.ravel()[place], TABLE) - 0.01 * weights, wrong.sum(), seen - expected - 0.1 * moves]
        scale = [s + g**2 for s, g in zip(scale, slopes)]
        weights, bias, moves = (x + 0.5 * g / np.sqrt(s) for x, g, s in zip((weights, bias, moves), slopes, scale))
    model = Model(weights.astype(np.float32), float(bias), moves, np.zeros(3))
    x = np.concatenate([_document_features(_chances(found, model), found.text, len(t)) for c, t in parts for found in [tokens(c)]])
    score = np.zeros(3)
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-x @ score))
        score += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * score)
    return model._replace(score=score)


def _chances(found: Tokens, model: Model) -> np.ndarray:
    emission = np.bincount(found.owner, model.weights[found.feature], len(found.begin)) + model.bias
    grid, taken = _chains(found.text)
    chance = np.zeros(len(found.begin))
    if len(grid):
        begins = np.diff(found.text[grid[:, 0]], prepend=-1) != 0
        chance[grid[taken]] = marginals(emission[grid], taken, model.moves, begins)[0][taken]
    return chance


def _scored(batches: Iterator[pa.RecordBatch], model: Model, at: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for part in slices(batch, at, 1_000_000):
            raw, offsets = utf8(part.column(at))
            found = tokens(part.column(at))
            chance = _chances(found, model)
            score = 1 / (1 + np.exp(-_document_features(chance, found.text, len(part)) @ model.score))
            points = np.cumsum((raw & 0xC0) != 0x80) if (chance >= 0.5).any() else raw  # code points up to each byte
            spans: list[list] = [[] for _ in range(len(part))]
            for k in np.flatnonzero(chance >= 0.5):
                text = found.text[k]
                before = points[offsets[text] - 1] if offsets[text] else 0
                spans[text].append({"start": int(points[found.begin[k]] - 1 - before), "end": int(points[found.end[k] - 1] - before)})
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array(spans, kind)], [*part.schema.names, "score", "toxic_spans"])


def train(docs: DataFrame, labels: DataFrame, most_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit on at most ``most_documents`` labelled documents, those first in the order of a hash of doc_id.

    ``labels`` has doc_id and toxic; rows with null in either are left out. Without any
    labelled document the model gives every text the score 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_documents)
    rows = docs.select("doc_id", "text").join(broadcast_if_small(sample, rows=most_documents), "doc_id").select("text", "toxic")
    table = rows.toArrow().combine_chunks()
    if not len(table):
        return Model(np.zeros(TABLE, np.float32), 0.0, np.zeros((2, 2)), np.zeros(3))
    return fit(table.column("text").combine_chunks(), table.column("toxic").to_numpy() == 1)


def score_documents(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1) and toxic_spans, the code points of each toxic token.

    Null and empty texts have no tokens and get the score of a text without toxic ones.
    Columns of these two names are replaced; repeated rows stay.
    """
    docs = docs.drop("score", "toxic_spans")
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)
    schema = docs.limit(0).selectExpr("*", "0D AS score", "array(struct(0 AS start, 0 AS end)) AS toxic_spans").schema
    return docs.mapInArrow(lambda it: _scored(it, sent.value, at), schema)


def held_out() -> Column:
    """A fifth of the documents, by id, that no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = score_documents(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
