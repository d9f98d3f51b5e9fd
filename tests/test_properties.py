"""Properties: order and partition independence, symbol independence, and a brute-force feature check."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketpulse.operators import analytics, features
from marketpulse.plans.refresh import load_landing
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple("" if v is None else (f"{v:.9e}" if isinstance(v, float) else str(v)) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def bars(spark):
    return load_landing(spark, os.path.join(data_dir(), "sf0.01")).bars


def test_partition_count_and_order_do_not_matter(bars):
    one = features.price_features(features.dedup_bars(bars.coalesce(1)))
    many = features.price_features(features.dedup_bars(bars.repartition(13).orderBy(F.rand(7))))
    assert _rows(one) == _rows(many)


def test_symbols_do_not_affect_each_other(bars):
    everything = features.price_features(features.dedup_bars(bars))
    symbol = bars.select("symbol").orderBy("symbol").first().symbol
    alone = features.price_features(features.dedup_bars(bars.where(F.col("symbol") == symbol)))
    assert _rows(everything.where(F.col("symbol") == symbol)) == _rows(alone)


def test_unique_sentiment_keeps_row_count(spark, bars):
    prices = features.price_features(features.dedup_bars(bars))
    sentiment = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i), i % 101) for i in range(900)],
                                      "date DATE, fear_greed INT")
    assert features.combined_metrics(prices, sentiment).count() == prices.count()


def test_correlation_matrix_is_symmetric(bars):
    prices = features.price_features(features.dedup_bars(bars)).withColumn("fear_greed", F.lit(None).cast("int"))
    scoped = features.market_health(prices)
    m = {(r.metric_x, r.metric_y): r.corr for r in analytics.correlation_matrix(scoped).collect()}
    for (a, b), v in m.items():
        assert m[(b, a)] == v
    assert all(m[(a, a)] in (1.0, None) for a in analytics.CORRELATION_METRICS)


def _brute_force(series):
    """Features of one symbol's bars (sorted by date) computed row by row."""
    out = []
    last_c = last_v = None
    prev_c = prev_v = None
    returns = []
    for i, (close, volume) in enumerate(series):
        last_c = close if close is not None else last_c
        last_v = volume if volume is not None else last_v
        r = None if i == 0 or last_c is None or prev_c in (None, 0) else last_c / prev_c - 1
        vc = None if i == 0 or last_v is None or prev_v in (None, 0) else last_v / prev_v - 1
        returns.append(r)
        window = returns[-7:]
        vol = statistics.stdev(window) if len(window) == 7 and all(x is not None for x in window) else None
        out.append((r, vol, vc))
        prev_c, prev_v = last_c, last_v
    return out


prices = st.one_of(st.none(), st.just(0.0), st.floats(min_value=-5, max_value=1e4, allow_nan=False))
volumes = st.one_of(st.none(), st.just(0), st.integers(min_value=-10, max_value=10**9))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(prices, volumes), min_size=1, max_size=20))
def test_features_match_brute_force(spark, series):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=2 * i), "S", c, v) for i, (c, v) in enumerate(series)]
    df = spark.createDataFrame(rows, "date DATE, symbol STRING, close DOUBLE, volume BIGINT").withColumns(
        {"open": F.col("close"), "high": F.col("close"), "low": F.col("close")}
    )
    got = [(r.returns, r.volatility, r.volume_change) for r in features.price_features(df).orderBy("date").collect()]
    for g, e in zip(got, _brute_force(series)):
        for x, y in zip(g, e):
            if y is None:
                assert x is None
            else:
                assert x is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
