"""Block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small


LONGEST_HOST = 253  # characters of a host name; names beyond that do not exist


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and closing dot; empty where there is none.

    An address in brackets is a host as a whole. Names over 253 characters count as none.
    """
    place = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1)
    host = F.regexp_replace(F.coalesce(place, F.lit("")), r"\.$", "")
    return F.when(F.length(host) <= LONGEST_HOST, host).otherwise("")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """From dated changes (entry, changed_at, listed) to the intervals (entry, since, until) of each entry.

    An entry is active from a change that lists it to the next one that does not; until is
    null where it is active still. Of changes at the same moment a listing counts. Changes
    with null in any of the three are left out, repeated ones change nothing.
    """
    one = changes.select(F.lower("entry").alias("entry"), "changed_at", "listed").dropna().groupBy("entry", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("entry").orderBy("changed_at")
    turns = one.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return turns.withColumn("until", F.lead("changed_at").over(order)).where("listed").select("entry", F.col("changed_at").alias("since"), "until")


def blocked_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with host, blocked, blocked_by, blocked_since and blocked_until.

    An entry is a host name and covers the hosts below it; of several active ones the
    longest counts. Each distinct host is looked up once, and its intervals are joined to
    the captures, which evaluate them as of their own time. Captures without a host or a
    time are not blocked; repeated rows stay; columns of the new names are replaced.
    """
    added = ["host", "blocked", "blocked_by", "blocked_since", "blocked_until"]
    rows = captures.drop(*added).withColumn("host", host_of(F.col(url_col)))
    labels = F.when(F.startswith("host", F.lit("[")), F.array("host")).otherwise(F.split("host", r"\."))
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    names = rows.select("host").where("host <> ''").distinct().select("host", F.explode(above).alias("entry"))
    interval = F.struct(F.length("entry").alias("size"), "entry", "since", "until")
    listed = names.join(validity_intervals(changes), "entry").groupBy("host").agg(F.collect_list(interval).alias("_intervals"))  # bounded by the changes of a few entries
    at = F.col(time_col)
    active = F.filter("_intervals", lambda i: (i["since"] <= at) & (i["until"].isNull() | (at < i["until"])))
    joined = rows.join(broadcast_if_small(stored(listed, "hosts"), max_rows=200_000), "host", "left").withColumn("_by", F.array_max(active))
    return joined.select(
        *[c for c in captures.columns if c not in added], "host", F.col("_by").isNotNull().alias("blocked"),
        F.col("_by.entry").alias("blocked_by"), F.col("_by.since").alias("blocked_since"), F.col("_by.until").alias("blocked_until"),
    )
