"""Secrets in documents: known forms, and strings that look random and unlike text.

A battery of tests rejects strings whose digits are not random. What it leaves must also be
unlikely as ordinary text, judged by how letters follow each other in the documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.spans import joined, matches, of_kind
from marketpulse.llm.work import stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
VALUE = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
LONG = r"[A-Za-z0-9+/_-]{20,}+"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SINGLE_CASE = ("0123456789abcdef", LETTERS + "234567", "0123456789" + LETTERS)  # hexadecimal, base 32, base 36
BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
BASE64 = (BASE62 + "+/", BASE62 + "_-")  # the usual digits, and those for addresses
APART = rf"{LONG}|[^A-Za-z]+"  # what stands between ordinary words
NEW_WORD = 0.2  # chance that a letter begins a new word, as in names joined from words
FALSE_DISCOVERIES = 0.05  # of the strings rejected as not random, those that are random
FALSE_SECRETS = 0.001  # of the strings reported as unlike text, those that are text


def _two_sided(z: Column) -> Column:
    """P(|Z| > |z|) of the normal distribution, within 0.0003."""
    a = F.abs(z)
    return 2 / (1 + F.exp(F.least(1.5976 * a + 0.07056 * a * a * a, F.lit(700.0))))


def randomness(value: Column, digits: Column) -> Column:
    """P value of ``value`` as a string of independent, equally likely ``digits``.

    Combines a chi-squared test of the digit counts, a runs test of high and low digits and
    a test of the correlation of neighbours: three times the smallest of their P values.
    """
    n, m = F.length(value).cast("double"), F.length(digits).cast("double")
    codes = F.transform(F.split(value, ""), lambda c: (F.instr(digits, c) - 1).cast("double"))
    squares = F.aggregate(F.transform(F.split(digits, ""), lambda c: F.length(value) - F.length(F.replace(value, c, F.lit("")))), F.lit(0.0), lambda s, x: s + x * x)
    free = m - 1
    chi = F.greatest(squares * m / n - n, F.lit(0.0))
    chi_z = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.length(value) - 1).alias("a"), F.slice(codes, F.lit(2), F.length(value) - 1).alias("b"))
    high = F.size(F.filter(codes, lambda c: c >= m / 2)).cast("double")
    runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= m / 2) != (p["b"] >= m / 2)))
    mean_runs = 1 + 2 * high * (n - high) / n
    runs_z = (runs - mean_runs) * F.sqrt(n - 1) / F.greatest(mean_runs - 1, F.lit(0.5))
    middle, spread = (m - 1) / 2, (m * m - 1) / 12
    products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    return F.least(F.lit(1.0), 3 * F.least(_two_sided(chi_z), _two_sided(runs_z), _two_sided(products / spread / F.sqrt(n - 1))))


def letter_pairs(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """How often each letter follows another in the words of all texts, case and long strings left out."""
    words = docs.select(F.explode(F.split(text_col, APART)).alias("word")).groupBy(F.lower("word").alias("word")).count()
    pairs = words.select(F.explode(F.regexp_extract_all("word", F.lit("(?=([a-z]{2}))"), F.lit(1))).alias("pair"), "count")
    return {r.pair: r.n for r in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}  # 676 rows at most


def textlike(value: Column, pairs: dict[str, int]) -> Column:
    """Upper bound of the P value of ``value`` as ordinary text, given the letter pairs of such text.

    Each letter after another is more or less surprising; the sum is compared with what text
    has, taken as normal. Hexadecimal strings have few letters side by side, but text hardly
    keeps to those letters, so the chance of that counts too. Without letters to compare it is 1.
    """
    share = sum(n for pair, n in pairs.items() if pair[0] in SINGLE_CASE[0]) / max(1, sum(pairs.values()))
    fits = F.when(F.lower(value).rlike(f"^[{SINGLE_CASE[0]}]+$"), F.pow(F.lit(share or 1.0), F.length(F.regexp_replace(value, "[0-9]", "")))).otherwise(1.0)
    excess, spread = [], []
    for a in LETTERS:
        counts = [pairs.get(a + b, 0) + 1 for b in LETTERS]
        chances = [(1 - NEW_WORD) * n / sum(counts) + NEW_WORD / len(LETTERS) for n in counts]
        mean = -sum(p * math.log(p) for p in chances)
        excess += [-math.log(p) - mean for p in chances]
        spread.append(sum(p * (math.log(p) + mean) ** 2 for p in chances))
    codes = F.transform(F.split(F.lower(value), ""), lambda c: F.instr(F.lit(LETTERS), c))
    both = F.arrays_zip(F.slice(codes, F.lit(1), F.length(value) - 1).alias("a"), F.slice(codes, F.lit(2), F.length(value) - 1).alias("b"))
    both = F.filter(both, lambda p: (p["a"] > 0) & (p["b"] > 0))
    above = F.aggregate(both, F.lit(0.0), lambda s, p: s + F.element_at(F.lit(excess), 26 * (p["a"] - 1) + p["b"]))
    variance = F.aggregate(both, F.lit(0.0), lambda s, p: s + F.element_at(F.lit(spread), p["a"]))
    unusual = F.when((above > 0) & (variance > 0), F.exp(-above * above / variance / 2) / 2).otherwise(1.0)
    return F.least(F.lit(1.0), 2 * F.least(unusual, fits))


def _digits(value: Column) -> Column:
    """The smallest alphabet of a known encoding that ``value`` fits, or null.

    Letters of one case beside digits are hexadecimal, base 32 or base 36; both cases are base 64.
    """
    lower, upper = value.rlike("[a-z]"), value.rlike("[A-Z]")
    found = F.when(F.lit(False), "")
    for digits in BASE64:
        found = found.when(lower & upper & value.rlike(f"^[{digits}]+$"), F.lit(digits))
    for digits in SINGLE_CASE:
        for own in (digits, digits.upper()):
            found = found.when((lower | upper) & value.rlike(f"^[{own}]+$"), F.lit(own))
    return F.when(value.rlike("[0-9]"), found)


def _rejected(tested: DataFrame, p: str, rate: float) -> Column:
    """The largest rejected P value of column ``p`` by length band, as a map.

    Benjamini and Hochberg's rule within bands of like length, since long strings are
    rejected far more easily. P values are rounded up, so a few thousand counts suffice.
    """
    counts = tested.groupBy("band", p).count()
    band = Window.partitionBy("band")
    up_to = F.sum("count").over(band.orderBy(p)) / F.sum("count").over(band)
    most = counts.withColumn("share", up_to).where(F.col(p) <= rate * F.col("share")).groupBy("band").agg(F.max(p).alias("p")).collect()
    return F.create_map(*[F.lit(x) for r in most or [(-1, -1.0)] for x in r])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets of each document: ``id_col`` and spans, array of (start, order, end, kind, value).

    Kinds are assign (a value of 6 characters or more given to a password, token or the
    like), access (access key ids), hex (24 characters or more) and random: other strings of
    20 or more characters in a known encoding that look random. A string counts as not
    random when the tests reject it at the false-discovery ``rate`` over all documents, and
    as a secret only if it is also unlike the documents' text, at the rate ``FALSE_SECRETS``.
    Null texts have no spans; repeated rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), matches(text, ASSIGN).alias("assign"), matches(text, ACCESS).alias("access"), matches(text, HEX).alias("hex"), matches(text, LONG).alias("long"))
    value = lambda x: F.regexp_extract(x["value"], VALUE, 1)
    known = F.concat(
        of_kind(F.filter("assign", lambda x: F.length(value(x)) >= 6), "assign", 0), of_kind(F.col("access"), "access", 1), of_kind(F.col("hex"), "hex", 2)
    )
    found = found.select("id", known.alias("known"), F.filter("long", lambda x: _digits(x["value"]).isNotNull()).alias("long"))
    apart = lambda x: ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
    random_p = lambda x: F.ceil(1000 * randomness(x["value"], _digits(x["value"]))) / 1000
    pairs = letter_pairs(docs, text_col)
    text_p = lambda x: F.pow(F.lit(10.0), F.ceil(10 * F.log10(F.greatest(textlike(x["value"], pairs), F.lit(1e-30)))) / 10)
    tested = F.transform(
        F.filter("long", apart),
        lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), F.log2(F.length(x["value"]).cast("double")).cast("int").alias("band"), random_p(x).alias("random_p"), text_p(x).alias("text_p")),
    )
    found = stored(found.select("id", "known", tested.alias("tested")), "secrets")
    strings = found.select(F.explode("tested").alias("t")).select("t.band", "t.random_p", "t.text_p")
    ordered, unlike_text = _rejected(strings, "random_p", rate), _rejected(strings, "text_p", FALSE_SECRETS)
    up_to = lambda most, t: F.coalesce(F.try_element_at(most, t["band"]), F.lit(-1.0))
    random = F.filter("tested", lambda t: (t["random_p"] > up_to(ordered, t)) & (t["text_p"] <= up_to(unlike_text, t)))
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", of_kind(random, "random", 3))).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
