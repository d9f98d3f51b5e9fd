"""Personal data in documents, and the terms that give it away.

Addresses and numbers are found by their form. Then co-occurrence over the corpus shows how
much a word tells about what such values have in common, like their kind, an e-mail domain
or the first digits: a word that is hardly found without them reveals them even where the
value itself is masked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.spans import joined, matches, of_kind
from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small

# A match starts where the one before ended or where its first run of characters does.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
APART = r"\x20\x09-\x0D!-/:-@\[-`{-~"  # white space and ASCII signs, which stand between words
DISCLOSURE = 0.8  # share of an entity's information that a term may reveal
MIN_DOCUMENTS = 3  # that a term and an entity share before their co-occurrence counts


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), "").cast("array<int>"), doubled), F.lit(0), lambda s, d: s + d) % 10 == 0


def _known(text: Column) -> Column:
    """Spans of the four forms, by kind and then start."""
    small = lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255)
    ip = F.filter(matches(text, IP), lambda x: F.forall(F.split(x["value"], r"\."), small))
    card = F.filter(matches(text, CARD), lambda x: F.length(_digits(x["value"])).between(16, 19) & _luhn(_digits(x["value"])))
    phone = F.filter(matches(text, PHONE), lambda x: F.length(_digits(x["value"])).between(8, 15))
    return F.concat(*[of_kind(found, kind, i) for i, (kind, found) in enumerate(zip(KINDS, (matches(text, EMAIL), ip, card, phone)))])


def _replaced(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """``text`` with ``mask`` of each span in its place; of overlapping spans the first counts."""
    step = lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(
        F.struct(x["end"].alias("at"), F.concat(s["out"], F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0))), mask(x)).alias("out"))
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.array_sort(spans), start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def _entities(x: Column) -> Column:
    """What a value may have in common with others: itself, its kind, and its domain or first digits."""
    value = F.lower(x["value"])
    group = (
        F.when(x["kind"] == "email", F.regexp_extract(value, "@.*", 0))
        .when(x["kind"] == "ip", F.substring_index(value, ".", 2))
        .otherwise(F.substring(_digits(value), 1, 6))
    )
    return F.array(F.concat_ws(" ", F.lit("value"), x["kind"], value), F.concat_ws(" ", F.lit("kind"), x["kind"]), F.concat_ws(" ", F.lit("group"), x["kind"], group))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, f"[{APART}]+"), lambda w: w != ""))


def _lower(words: str) -> Column:
    """Each term of a word list, once."""
    return F.explode(F.array_distinct(F.transform(words, F.lower))).alias("term")


def _revealing(texts: DataFrame, owners: DataFrame) -> DataFrame:
    """Terms whose pointwise mutual information with an entity reaches ``DISCLOSURE`` of the entity's information.

    ``owners`` are the documents with values: their entities, a hash of the values, their
    words (``raw_words``) and those outside the values (``words``). Copies of a text are no further
    evidence for what different values have in common, so as many different sets of values must
    be found with the term. Rare terms meet an entity by chance, so only those count that chance
    would not yield among as many terms and entities as there are documents.
    """
    known = owners.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("with_entity"))
    known = broadcast_if_small(stored(known.where(F.col("with_entity") >= MIN_DOCUMENTS), "entities"))
    met = owners.select("values", "words", F.explode("entities").alias("entity")).join(known.select("entity"), "entity", "left_semi")
    met = met.select("entity", "values", _lower("words"))
    together = stored(met.groupBy("entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= MIN_DOCUMENTS), "together")
    terms = broadcast_if_small(stored(together.select("term").distinct(), "terms"))
    # Words inside values do not count as terms, so those of the owners are taken back and counted anew.
    every = [(texts.select(_words(F.col("text")).alias("words")), 1), (owners.select(F.col("raw_words").alias("words")), -1), (owners.select("words"), 1)]
    counted = [df.select(_lower("words"), F.lit(n).alias("n")).join(terms, "term", "left_semi") for df, n in every]
    spread = counted[0].unionAll(counted[1]).unionAll(counted[2]).groupBy("term").agg(F.sum("n").alias("with_term"))
    total = F.lit(float(max(2, texts.count())))
    share = F.log2(F.col("both") * total / (F.col("with_term") * F.col("with_entity"))) / F.log2(total / F.col("with_entity"))
    part, rate = F.col("both") / F.col("with_term"), F.col("with_entity") / total
    rest = F.when(part < 1, (1 - part) * F.log((1 - part) / F.greatest(1 - rate, 1 / total))).otherwise(0.0)
    surprise = F.col("with_term") * (part * F.log(part / rate) + rest)  # chance does as well with at most exp(-surprise)
    told = together.join(spread, "term").join(known, "entity").where((share >= DISCLOSURE) & (surprise > 2 * F.log(total)))
    told = broadcast_if_small(stored(told.select("entity", "term"), "told"))
    sets = met.join(told, ["entity", "term"], "left_semi").groupBy("entity", "term").agg(F.count_distinct("values").alias("sets"))
    return sets.where((F.col("sets") >= MIN_DOCUMENTS) | F.col("entity").startswith("value ")).select("term").distinct()


def _with_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row of ``docs`` as row, its text, and the spans of its personal data.

    Texts are read again for each step and never stored; only what the documents with values hold is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text.alias("text"))
    owners = texts.select("text", _known(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    outside = _replaced(F.col("text"), F.col("spans"), lambda x: F.lit(" "))
    entities = F.array_distinct(F.flatten(F.transform("spans", _entities)))
    values = F.xxhash64(F.transform("spans", lambda x: x["value"]))
    owners = stored(owners.select(_words(F.col("text")).alias("raw_words"), _words(outside).alias("words"), entities.alias("entities"), values.alias("values")), "owners")
    terms = stored(_revealing(texts, owners), "revealing")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), _known(text).alias("spans"))
    if terms.isEmpty():
        return rows
    keyed = rows.withColumn("key", F.xxhash64(F.col("row")[id_col], "text"))
    words = keyed.select("key", F.explode(_words(F.col("text"))).alias("word"))
    told = words.withColumn("term", F.lower("word")).join(broadcast_if_small(terms), "term", "left_semi")
    told = stored(told.groupBy("key").agg(F.collect_set("word").alias("told")), "told")  # bounded by one text's words
    keyed = keyed.join(broadcast_if_small(told, max_rows=200_000), "key", "left")
    pattern = F.concat(F.lit(f"(?<![^{APART}])(?:"), F.array_join("told", "|"), F.lit(f")(?![^{APART}])"))
    apart = lambda x: ~F.exists("spans", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
    none = F.expr("cast(array() AS array<struct<start:int,end:int,value:string>>)")
    found = F.when(F.col("told").isNotNull(), F.filter(matches(F.col("text"), pattern), apart)).otherwise(none)
    return keyed.select("row", "text", F.concat("spans", of_kind(found, "term", len(KINDS))).alias("spans"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each document: ``id_col`` and spans, array of (start, order, end, kind, value).

    Kinds are email, ip, card, phone and term: a word that reveals such values, by
    co-occurrence over all of ``docs``, wherever it stands. Spans are in the order of kinds
    and then places. Null texts have none.
    """
    found = _with_spans(docs.select(id_col, text_col), id_col, text_col)
    return found.select(F.col("row")[id_col].alias(id_col), "spans")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``.

    Values become their kind in angle brackets. Revealing terms are generalised, each digit
    to 0, when they hold digits, and removed otherwise. Texts without findings do not change.
    """
    mask = lambda x: F.when(x["kind"] != "term", F.concat(F.lit("<"), x["kind"], F.lit(">"))).when(x["value"].rlike("[0-9]"), F.regexp_replace(x["value"], "[0-9]", "0")).otherwise(F.lit(""))
    masked = F.when(F.size("spans") > 0, _replaced(F.col("text"), F.col("spans"), mask)).otherwise(F.col("row")[text_col])
    return _with_spans(docs, id_col, text_col).select(*[(masked if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda x: x["kind"] != "term")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
