"""Spelling variants against comparing all words with each other."""

import random

from marketpulse.llm import spelling_variants as spelling


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def made_words(n=3000):
    rng = random.Random(8)
    letters = "aeinrstéß"
    words = {"".join(rng.choices(letters, k=rng.choice((1, 2, 3, 5, 6, 7, 8)))) for _ in range(n // 2)}
    words |= {rng.choice(list(edits(w, letters))) for w in sorted(words)} | {"x" * 3000, "x" * 3001, "Ωμέγα", "Ωμεγα"}
    return {w: rng.choice((3, 3, 4, 6, 12, 50, 100)) for w in sorted(words - {""})}


def expected(words):
    letters = sorted(set("".join(words)))
    near = {w: ({e for e in edits(w, letters) if e in words} - {w}) if len(w) < 100 else {v for v in words if len(v) > 100} - {w} for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, words[w], len(near[w]), words.get(form[w])


def test_equal_to_comparing_all(spark, monkeypatch):
    words = made_words()
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    want = sorted(expected(words), key=str)
    assert sorted(map(tuple, spelling.variant_forms(frame).collect()), key=str) == want
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)
    assert sorted(map(tuple, spelling.variant_forms(frame).collect()), key=str) == want


def test_search_goes_down_the_trie(monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", 0)
    words = [w for w in made_words(400) if len(w) < 100]
    found = {(words[a], words[b]) for a, b in spelling.near_pairs(words, words)}
    assert found == {(w, v) for w in words for v in set(edits(w, set("".join(words)))) - {w} if v in words}


def test_few_words_are_compared_letter_by_letter(monkeypatch):
    """Words that share only two letters at an end are told apart before; these are made up of the same letters."""
    rng = random.Random(3)
    words = sorted({"".join(["ab", *rng.sample("cdefgh", 6), "ij"]) for _ in range(400)} | {"abcdefghij", "abcdefghiij"})
    compared, apart = [], spelling.one_letter_apart
    monkeypatch.setattr(spelling, "one_letter_apart", lambda a, b: compared.append((a, b)) or apart(a, b))
    found = {(words[a], words[b]) for a, b in spelling.near_pairs(words, words)}
    assert found == {(w, v) for w in words for v in words if apart(w, v)} and ("abcdefghij", "abcdefghiij") in found
    assert len(compared) < len(words) ** 2 / 5


def test_words_of_texts(spark):
    rows = [(1, "Wörter wörter WöRTER, ÄPFEL äpfel x2yzzyx", 0), (2, None, 0), (3, "", 0), (4, "yzzyx Yzzyx\nyzzy", 0), (4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("wörter", 3), ("yzzyx", 3)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
