"""Places of pattern matches in texts, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str | Column) -> Column:
    """The leftmost non-overlapping matches: array of (start, end, value) in code points, end exclusive.

    Matches must not be empty. The places follow from the lengths of the pieces of text
    between the matches.
    """
    pattern = F.lit(pattern)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    none = F.expr("struct(0 AS at, cast(array() AS array<struct<start:int,end:int,value:string>>) AS found)")
    begin = lambda s, x: s["at"] + F.length(x["gap"])
    end = lambda s, x: begin(s, x) + F.length(x["value"])
    placed = F.aggregate(
        F.arrays_zip(between.alias("gap"), values.alias("value")),
        none,
        lambda s, x: F.struct(
            end(s, x).alias("at"),
            F.array_append(s["found"], F.struct(begin(s, x).alias("start"), end(s, x).alias("end"), x["value"].alias("value"))).alias("found"),
        ),
        lambda s: s["found"],
    )
    return F.when(F.regexp_like(text, pattern), placed).otherwise(none["found"])


def of_kind(found: Column, kind: str, order: int) -> Column:
    """``found`` as array of (start, order, end, kind, value), which sorts by place and then kind."""
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")))


def joined(found: Column) -> Column:
    """The spans as one string, kind:start:end and commas between them."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
