"""The sentiment feed: JSON pages of dated daily scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The part of a page body the feed needs; other members and entry fields are ignored.
PAGE_SCHEMA = "STRUCT<data: ARRAY<STRUCT<value: STRING, timestamp: STRING>>, mark: BIGINT>"

_INTEGER = r"^[+-]?[0-9]+$"

SECONDS_PER_DAY = 86400


class SentimentFeedError(RuntimeError):
    """Raised (inside Spark tasks) when a page or an entry cannot be read."""


def _integer_text(c):
    """Text of a JSON string or number without white space around it, checked to be a plain integer."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    return text, text.rlike(_INTEGER)


def parse_sentiment_feed(pages: DataFrame, column: str = "body") -> DataFrame:
    """Unnest pages into one (date, fear_greed) row per feed entry.

    ``date`` is the UTC calendar day of the entry's epoch-seconds timestamp,
    ``fear_greed`` its value as an integer; both may arrive as JSON strings
    (padded with white space or not) or numbers. Repeated entries and days with two
    scores are all kept. A page that is not valid JSON or lacks the data array,
    or has text behind it, or an entry whose value or timestamp is not an integer, fails the whole job:
    the check is a filter, so column pruning can never skip it.
    """
    # Read as the first of two elements of an array, the second being a hash of the page: text
    # behind the document, even if it closes the array, would go unnoticed, but hides the hash.
    mark = F.xxhash64(column)
    framed = F.concat(F.lit("["), F.col(column), F.lit(',{"mark":'), mark.cast("string"), F.lit("}]"))
    parsed = pages.select(F.from_json(framed, f"ARRAY<{PAGE_SCHEMA}>", {"mode": "FAILFAST"}).alias("pages"), mark.alias("mark"))
    one = F.when((F.size("pages") == 2) & (F.col("pages")[1]["mark"] == F.col("mark")), F.col("pages")[0]["data"])
    checked = parsed.where(
        F.when(one.isNotNull(), F.lit(True)).otherwise(
            F.raise_error(F.lit("sentiment page is not one document with a data array"))
        )
    ).select(F.col("pages")[0].alias("page"))
    entries = checked.select(F.explode("page.data").alias("e"))
    value, value_ok = _integer_text(F.col("e.value"))
    stamp, stamp_ok = _integer_text(F.col("e.timestamp"))
    typed = entries.select(
        value.try_cast("int").alias("fear_greed"),
        stamp.try_cast("bigint").alias("_epoch"),
        (value_ok & stamp_ok).alias("_ok"),
    )
    valid = typed.where(
        F.when(
            F.col("_ok") & F.col("fear_greed").isNotNull() & F.col("_epoch").isNotNull(), F.lit(True)
        ).otherwise(F.raise_error(F.lit("sentiment entry with a non-integer value or timestamp")))
    )
    day = F.floor(F.col("_epoch") / F.lit(SECONDS_PER_DAY)).cast("int")
    return valid.select(F.date_from_unix_date(day).alias("date"), F.col("fear_greed"))
