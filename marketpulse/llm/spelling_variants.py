"""Spelling variants: words one letter apart, grouped under their most frequent form.

Letters fall into groups, and a word is placed by how often each group occurs in it. These
counts, taken one after the other, are the levels of a trie. One inserted, deleted or replaced
letter changes them by a surplus and a deficit of one at most, so a search goes down the trie
with a budget of one each and compares words only where it ends. The upper levels divide the
words: a task gets two branches that the budget can connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 5, 3
GROUPS = 12  # letter groups: code points by their remainder
TOP = 3  # levels that divide the words between tasks
BLOCK_WORDS = 50_000  # a larger branch is divided once more
WORDS_OF_TASK = 10_000
LEAF_PAIRS = 2_000  # where a node has no more pairs than this, they are compared at once
END_LETTERS = 4  # letters at either end that are compared before whole words, if half a word has so many


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words (word, n) of all texts, A-Z as a-z, that have enough letters and occurrences."""
    text = F.translate(F.col(text_col), UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _group_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % GROUPS
    return np.bincount(np.repeat(np.arange(len(words)), sizes) * GROUPS + codes, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def _candidates(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose counts differ by a surplus and a deficit of one at most, and few others.

    Depth-first search of the trie of ``right``: its rows are sorted, so a node is a range of
    them. All rows of ``left`` go down together, each with the budget it has left.
    """
    order = np.lexsort(right.T[::-1])
    right = right[order]
    none = np.zeros(len(left), bool)
    nodes = [(0, 0, len(right), np.arange(len(left)), none, none)]
    while nodes:
        level, a, b, rows, more, less = nodes.pop()
        if level == GROUPS or len(rows) * (b - a) <= LEAF_PAIRS:
            step = max(1, 1_000_000 // (b - a))
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                yield np.repeat(part, b - a), np.tile(order[a:b], len(part))
            continue
        cuts = a + np.flatnonzero(np.diff(right[a:b, level], prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            change = left[rows, level] - right[low, level]
            fits = (change == 0) | ((change == 1) & ~more) | ((change == -1) & ~less)
            if fits.any():
                change = change[fits]
                nodes.append((level + 1, low, high, rows[fits], more[fits] | (change == 1), less[fits] | (change == -1)))


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point makes ``b`` of ``a``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def near_pairs(left: list[str], right: list[str]) -> Iterator[tuple[int, int]]:
    """Places in both lists of the words that are one letter apart."""
    halves, starts, ends = [], [], []
    for words in (left, right):
        halves.append(np.array([min(len(w) // 2, END_LETTERS) for w in words]))
        starts.append(np.array([[hash(w[:k]) for k in range(END_LETTERS + 1)] for w in words]))
        ends.append(np.array([[hash(w[len(w) - k :]) if k <= len(w) else 0 for k in range(END_LETTERS + 1)] for w in words]))
    for i, j in _candidates(_group_counts(left), _group_counts(right)) if left and right else []:
        # One change leaves the first or the last half of the shorter word as it is.
        half = np.minimum(halves[0][i], halves[1][j])
        likely = (starts[0][i, half] == starts[1][j, half]) | (ends[0][i, half] == ends[1][j, half])
        yield from ((a, b) for a, b in zip(i[likely].tolist(), j[likely].tolist()) if one_letter_apart(left[a], right[b]))


def _compared(table: pa.Table) -> pa.Table:
    """Near words of two branches, or within one (``side`` 0), in both directions."""
    side, words, n = table.column("side").to_numpy(), table.column("word").to_pylist(), table.column("n").to_numpy()
    places = [np.flatnonzero(side == s) for s in (1, 2)] if side.any() else [np.arange(len(side))] * 2
    pairs = np.array(list(near_pairs(*[[words[k] for k in at] for at in places])), np.int64).reshape(-1, 2)
    a, b = places[0][pairs[:, 0]], places[1][pairs[:, 1]]
    if side.any():
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
    column = table.column("word").combine_chunks()
    return pa.table({"word": column.take(pa.array(a)), "near": column.take(pa.array(b)), "near_n": pa.array(n[b], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words one letter apart, in both directions; ``words`` are distinct (word, n)."""
    letters = LOWER + "".join(map(chr, range(0xC0, 0x100)))
    top = lambda g: F.length("word") - F.length(F.translate("word", "".join(c for c in letters if ord(c) % GROUPS == g), ""))
    rows = words.select("word", "n", F.array(*map(top, range(TOP))).alias("branch"))
    branches = stored(rows.groupBy("branch").agg(F.count("*").alias("words")), "branches")
    total = branches.agg(F.sum("words")).first()[0] or 0
    branches = F.broadcast(branches.select("branch", F.ceil(F.col("words") / BLOCK_WORDS).cast("int").alias("parts")))  # a few hundred: words are short, levels few
    placed = rows.join(branches, "branch").withColumn("own", F.array_append("branch", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")))
    unit = [[int(i == k) for i in range(TOP)] for k in range(TOP)] + [[0] * TOP]
    changes = {tuple(a - b for a, b in zip(more, less)) for more in unit for less in unit}
    reached = F.array(*[F.array(*[F.col("branch")[i] + d for i, d in enumerate(change)]) for change in sorted(changes)])
    met = placed.select("word", "n", "own", F.explode(reached).alias("branch")).join(branches, "branch")
    met = met.select("word", "n", "own", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: F.array_append("branch", part))).alias("other"))
    side = F.when(F.col("own") < F.col("other"), 1).when(F.col("own") > F.col("other"), 2).otherwise(0)
    pairs = met.select("word", "n", side.alias("side"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    spread = pairs.repartition(1 + total // WORDS_OF_TASK, "low", "high")
    return spread.groupBy("low", "high").applyInArrow(_compared, "word string, near string, near_n long")


def variant_forms(words: DataFrame) -> DataFrame:
    """The form and root of each of the distinct ``words`` (word, n).

    Returns word, form, root, n, n_near and form_n. A word's form is its most frequent near
    word, the first in code-point order of equals, if it is at least twice as frequent. The root
    is found by following the forms; frequencies double on the way, so it has few steps.
    """
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    rows = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best")).alias("best"))
    rows = stored(rows.select("word", "best.form", "n", "n_near", (-F.col("best.less")).alias("form_n")), "forms")
    roots, moved = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while moved:
        further = broadcast_if_small(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        steps = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots, moved = steps.select("word", "root"), steps.where("moved").count()
    return rows.join(broadcast_if_small(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``variant_forms`` of the words of all texts; null and empty texts have none, repeated rows count again."""
    return variant_forms(stored(word_counts(docs, text_col, least_letters, least_count), "words"))
