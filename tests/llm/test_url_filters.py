"""Captures against a dated block list, compared with a plain replay of the list."""

import random
from datetime import datetime, timedelta

from marketpulse.llm import url_filters

DAY = datetime(2026, 1, 1)


def test_equal_to_replaying_the_list(spark):
    rng = random.Random(6)
    hosts = ["a.x.org", "b.x.org", "x.org", "org", "deep.a.x.org", "y.net", "ax.org"]
    changes = [(rng.choice(hosts), DAY + timedelta(days=rng.randrange(40)), rng.random() < 0.6) for _ in range(60)]
    captures = [(i, f"HTTP://u:p@{rng.choice(hosts).upper()}:80/p?q=//z", DAY + timedelta(days=rng.randrange(-2, 45))) for i in range(300)]
    captures += [(300, None, DAY), (301, "no url", DAY), (302, "http://x.org", None), (302, "http://x.org", None)]
    frame = spark.createDataFrame([(*c, 1) for c in captures], "page_id long, url string, fetched_at timestamp, blocked int")
    listed = spark.createDataFrame([*changes, (None, DAY, True), ("x.org", None, True), changes[0]], "entry string, changed_at timestamp, listed boolean")
    found = url_filters.blocked_captures(frame, listed).collect()
    assert len(found) == len(captures)
    for r in found:
        active = {}
        for entry, at, on in sorted(changes, key=lambda c: (c[1], c[2])):
            if r.fetched_at and at <= r.fetched_at:
                active[entry] = on
        by = [e for e, on in active.items() if on and f".{r.host}".endswith(f".{e}")]
        assert (r.blocked, r.blocked_by) == (bool(by), max(by, key=len, default=None)), r


def test_intervals_and_empty_tables(spark):
    changes = [("x.org", DAY, True), ("x.org", DAY + timedelta(1), True), ("x.org", DAY + timedelta(2), False), ("x.org", DAY + timedelta(3), True)]
    frame = spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")
    found = url_filters.validity_intervals(frame).orderBy("since").collect()
    assert [(r.since, r.until) for r in found] == [(DAY, DAY + timedelta(2)), (DAY + timedelta(3), None)]
    captures = spark.createDataFrame([(1, "http://x.org", DAY)], "page_id long, url string, fetched_at timestamp")
    assert not url_filters.blocked_captures(captures, frame.limit(0)).first().blocked
    assert url_filters.blocked_captures(captures.limit(0), frame).count() == 0


def test_bracketed_addresses_and_overlong_hosts(spark):
    urls = ["http://[2001:DB8::1]:8080/a", "http://u@[::ffff:1.2.3.4]/", "http://" + "a." * 50_000 + "org/", "http://" + "a." * 124 + "x.org/"]
    captures = spark.createDataFrame([(i, u, DAY) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    changes = [(e, DAY, True) for e in ("[2001:db8::1]", "4]", "org")]
    found = url_filters.blocked_captures(captures, spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean"))
    rows = {r.page_id: (r.host, r.blocked_by) for r in found.collect()}
    assert rows == {0: ("[2001:db8::1]", "[2001:db8::1]"), 1: ("[::ffff:1.2.3.4]", None), 2: ("", None), 3: ("a." * 124 + "x.org", "org")}
