"""Hand-derived fixtures: features, analytics, audit rules, joins, the feed parser and formatting."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.operators import analytics, features, quality, scope
from marketpulse.plans.refresh import EmptyRefreshError, refresh_tables
from marketpulse.sources.landing import keep_configured
from marketpulse.sources.sentiment import parse_sentiment_feed
from marketpulse.sources.tables import append_audit_log, table_path

D = dt.date


def day(n: int) -> dt.date:
    return D(2024, 1, n)


CLEAN_SERIES = [
    # day, close, volume, fear_greed (no score on the 5th)
    (1, 100.0, 1000, 20),
    (2, 110.0, 2000, 25),
    (3, 99.0, 0, 45),
    (4, 99.0, 0, 46),
    (5, 108.9, 500, None),
    (6, 98.01, 1000, 54),
    (7, 98.01, 1000, 55),
    (8, 107.811, None, 75),
    (9, 107.811, 1500, 76),
    (10, 97.0299, 3000, 80),
]
CLEAN_SERIES_EXPECTED = {
    # day: returns, volatility, volume_change, market_health, regime
    1: (None, None, None, 200.0, "Extreme fear"),
    2: (0.1, None, 1.0, 500.0, "Risk-off"),
    3: (-0.1, None, -1.0, 0.0, "Risk-off"),
    4: (0.0, None, None, 0.0, "Neutral"),
    5: (0.1, None, None, 250.0, None),
    6: (-0.1, None, 1.0, 540.0, "Neutral"),
    7: (0.0, None, 0.0, 550.0, "Risk-on"),
    8: (0.1, 0.089974, 0.0, 0.0, "Risk-on"),
    9: (0.0, 0.081650, 0.5, 1046.919390, "Extreme greed"),
    10: (-0.1, 0.081650, 1.0, 2204.040821, "Extreme greed"),
}


def approx(x, tol=1e-6):
    return None if x is None else pytest.approx(x, abs=tol)


@pytest.fixture(scope="module")
def clean_series(spark):
    bars = spark.createDataFrame(
        [(day(d), "AAA", c, c, c, c, v) for d, c, v, _ in CLEAN_SERIES],
        "date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT",
    )
    sentiment = spark.createDataFrame([(day(d), g) for d, _, _, g in CLEAN_SERIES if g is not None], "date DATE, fear_greed INT")
    prices = features.price_features(bars)
    combined = features.combined_metrics(prices, sentiment)
    return prices, sentiment, combined


def test_clean_series_features(clean_series):
    _, _, combined = clean_series
    rows = {r.date.day: r for r in combined.withColumn("regime", F.col("fear_greed")).collect()}
    from marketpulse.functions.regime import sentiment_regime

    regimes = {r.date.day: r.regime for r in combined.select("date", sentiment_regime(F.col("fear_greed")).alias("regime")).collect()}
    assert sorted(rows) == list(range(1, 11))
    for d, (ret, vol, vch, health, regime) in CLEAN_SERIES_EXPECTED.items():
        r = rows[d]
        assert r.returns == approx(ret), d
        assert r.volatility == approx(vol), d
        assert r.volume_change == approx(vch), d
        assert r.market_health == approx(health), d
        assert regimes[d] == regime, d


def test_clean_series_stored_values_keep_nulls(clean_series):
    prices, _, _ = clean_series
    r = prices.where(F.col("date") == day(8)).first()
    assert r.volume is None


def test_clean_series_scope_and_lookback(clean_series):
    _, _, combined = clean_series
    assert scope.filter_symbols(combined, []).count() == 0
    recent = scope.lookback_filter(combined, 7)
    assert recent.count() == 8
    assert recent.agg(F.min("date")).first()[0] == day(3)


def test_clean_series_window_returns_and_trailing_volatility(clean_series):
    _, _, combined = clean_series
    wr = {r.days: r.window_return for r in analytics.window_returns(combined, (7, 30)).collect()}
    assert wr[7] == approx(-1.99)
    assert wr[30] == approx(-2.9701)
    tv = analytics.trailing_volatility(combined).first().avg_volatility
    assert tv == approx(0.084425, 1e-6)


def test_clean_series_daily_series_and_deltas(clean_series):
    _, sentiment, combined = clean_series
    vol = analytics.daily_volume(combined)
    assert vol.where(F.col("date") == day(8)).first().daily_volume == 0
    assert analytics.daily_volatility(combined).count() == 3
    d5 = analytics.pct_delta(vol, "daily_volume", 5).first()
    d6 = analytics.pct_delta(vol, "daily_volume", 6).first()
    assert d5.delta_pct == approx(500.0)
    assert d6.delta_pct is None
    for periods, expected in ((7, 220.0), (8, 300.0), (9, None)):
        got = analytics.pct_delta(sentiment, "fear_greed", periods, ties=["fear_greed"]).first().delta_pct
        assert got == approx(expected), periods
    s = analytics.sentiment_summary(sentiment).first()
    assert (s.latest, s.change_pct) == (80, approx(220.0))
    assert s.mean == approx(52.888889)
    assert s.regime == "Extreme greed"


def test_clean_series_null_profile(clean_series):
    _, _, combined = clean_series
    nulls = {r.column_name: r.nulls for r in quality.null_profile(combined, "combined_metrics").collect()}
    expected = {"volume": 1, "returns": 1, "volatility": 7, "volume_change": 3, "fear_greed": 1}
    for c in schemas.COMBINED_COLUMNS:
        assert nulls[c] == expected.get(c, 0), c


@pytest.fixture(scope="module")
def dirty_tables(spark):
    combined = spark.createDataFrame(
        [("AAA", day(1), 0.01), ("AAA", day(2), 0.01), ("AAA", day(2), 0.01), ("AAA", day(2), 0.01),
         ("AAA", day(5), 0.06), ("BBB", day(1), None), ("BBB", day(2), -0.01)],
        "symbol STRING, date DATE, volatility DOUBLE",
    )
    prices = spark.createDataFrame(
        [(-1.0, 10), (5.0, -10), (-1.0, -10), (0.0, 0), (None, None)], "close DOUBLE, volume BIGINT"
    )
    sentiment = spark.createDataFrame([(day(1), v) for v in (-1, 0, 100, 101)], "date DATE, fear_greed INT")
    return prices, sentiment, combined


AS_OF = "2024-01-08 00:00:00"


def _pair(df):
    r = df.first()
    return (r.record_count, r.issues_found)


def test_dirty_tables_rules(dirty_tables):
    prices, sentiment, combined = dirty_tables
    assert _pair(quality.audit_missing_dates(combined)) == (5, 2)
    assert sorted(r.missing_date for r in quality.missing_dates(combined).collect()) == [day(3), day(4)]
    assert _pair(quality.audit_duplicates(combined)) == (1, 1)
    assert _pair(quality.audit_negative_values(prices)) == (3, 3)
    neg = quality.negative_counts(prices).first()
    assert (neg.negative_closes, neg.negative_volumes) == (2, 2)
    assert _pair(quality.audit_volatility_outliers(combined)) == (1, 1)
    t = quality.volatility_outlier_rows(combined).first().threshold
    assert t == approx(0.016375)
    assert _pair(quality.audit_volatility_outliers(combined, spread="stddev")) == (0, 0)
    assert combined.select(quality.volatility_threshold(combined, "stddev")).first()[0] == approx(0.079226)
    assert _pair(quality.audit_consistency(combined)) == (2, 3)
    assert _pair(quality.audit_freshness(combined, AS_OF)) == (3, 1)
    assert _pair(quality.audit_freshness(combined, "2024-01-07 23:59:59")) == (2, 0)
    assert _pair(quality.audit_value_ranges(sentiment, combined)) == (2, 3)


def test_dirty_tables_rules_on_empty_tables(dirty_tables):
    prices, sentiment, combined = (df.limit(0) for df in dirty_tables)
    run = {r.rule_name: (r.record_count, r.issues_found) for r in quality.run_audit(prices, sentiment, combined, AS_OF).collect()}
    assert run == {
        "Missing Dates": (0, 0),
        "Duplicate Records": (0, 0),
        "Negative Values": (0, 0),
        "Volatility Outliers": (0, 0),
        "Data Consistency": (0, 0),
        "Data Freshness": (0, 1),
        "Value Range Validation": (2, 0),
    }


def test_dirty_tables_audit_log_runs(spark, dirty_tables):
    prices, sentiment, combined = dirty_tables
    log_root = tempfile.mkdtemp(prefix="audit-log-")
    for n in range(3):
        results = quality.run_audit(prices, sentiment, combined, f"2024-01-{8 + n:02d} 00:00:00")
        assert [r.rule_name for r in results.collect()] == quality.RULES
        assert quality.audit_total(results).first().total_issues == 14
        append_audit_log(results, log_root)
    log = spark.read.parquet(table_path(log_root, "audit_log"))
    assert log.count() == 21
    assert isinstance(log.schema["timestamp"].dataType, type(schemas.AUDIT_LOG["timestamp"].dataType))
    recent = quality.recent_audit(log).collect()
    assert len(recent) == 20
    oldest = [r.rule_name for r in recent if r.timestamp == dt.datetime(2024, 1, 8)]
    assert "Volatility Outliers" not in oldest and len(oldest) == 6
    assert quality.outstanding_issues(log).first().outstanding == 41
    totals = {r.timestamp.day: (r.rules, r.total_issues, r.clean) for r in quality.audit_run_totals(log).collect()}
    assert totals == {8: (7, 14, False), 9: (7, 14, False), 10: (7, 14, False)}


def test_duplicates_dedup_join_and_missing_symbols(spark):
    bars = spark.createDataFrame(
        [("AAA", day(1), 10.0, 1), ("AAA", day(1), 99.0, 2), ("AAA", day(2), 11.0, 3), ("AAA", day(2), 11.0, 3)],
        "symbol STRING, date DATE, close DOUBLE, ingest_seq BIGINT",
    )
    kept = features.dedup_bars(bars)
    assert sorted(r.close for r in kept.collect()) == [10.0, 11.0]
    sentiment = spark.createDataFrame([(day(1), 30), (day(1), 40), (day(9), 50)], "date DATE, fear_greed INT")
    joined = features.attach_sentiment(kept, sentiment).collect()
    assert sorted((r.date.day, r.fear_greed) for r in joined if r.fear_greed is not None) == [(1, 30), (1, 40)]
    assert [r.date.day for r in joined if r.fear_greed is None] == [2]
    combined = features.attach_sentiment(kept, sentiment)
    assert _pair(quality.audit_duplicates(combined)) == (1, 1)
    expected = spark.createDataFrame([("AAA",), ("ZZZ",)], "symbol STRING")
    assert [r.symbol for r in scope.missing_symbols(expected, kept).collect()] == ["ZZZ"]


def test_duplicates_empty_inputs_write_nothing(spark):
    landed = spark.createDataFrame([], schemas.LANDED_BARS)
    sentiment = spark.createDataFrame([(day(1), 30)], "date DATE, fear_greed INT")
    out = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "tables")
    with pytest.raises(EmptyRefreshError):
        refresh_tables(spark, landed, sentiment, out)
    assert not os.path.exists(out)
    bars = spark.createDataFrame(
        [(1, "AAA", "s", day(1), 1.0, 1.0, 1.0, 1.0, 5, dt.datetime(2024, 1, 2))], schemas.LANDED_BARS
    )
    with pytest.raises(EmptyRefreshError):
        refresh_tables(spark, bars, sentiment.limit(0), out)
    assert not os.path.exists(out)


def test_duplicates_symbol_match_is_exact(spark):
    bars = spark.createDataFrame([("AAA-USD", 1), ("aaa-usd", 2), ("AAA-USD ", 3)], "symbol STRING, n INT")
    configured = spark.createDataFrame([("AAA-USD",)], "symbol STRING")
    assert [r.n for r in keep_configured(bars, configured).collect()] == [1]


# Made-up feed pages for the parser tests.
FEED_PAGE = '{"data": [{"value": "40", "timestamp": "1704153600", "extra": "x"}, {"value": 25, "timestamp": 1704067200}]}'


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_feed_sentiment_payload(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        pages = spark.createDataFrame([(FEED_PAGE,)], "body STRING")
        got = sorted((r.date, r.fear_greed) for r in parse_sentiment_feed(pages).collect())
        assert got == [(day(1), 25), (day(2), 40)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_feed_padded_values_and_repeats(spark):
    pages = spark.createDataFrame(
        [('{"data": [{"value": " 42 \\n", "timestamp": "\\t1704067200"}, {"value": "42", "timestamp": "1704067200"}]}\n',)],
        "body STRING",
    )
    assert sorted(r.fear_greed for r in parse_sentiment_feed(pages).collect()) == [42, 42]


# Deliberately broken pages, made up for the test.
@pytest.mark.parametrize(
    "body",
    [
        '{"data": [{"value": "x", "timestamp": "1704067200"}]}',
        '{"data": [{"value": "4.5", "timestamp": "1704067200"}]}',
        '{"data": [{"value": "40", "timestamp": "soon"}]}',
        '{"data": [{"value": null, "timestamp": "1704067200"}]}',
        '{"data": [{"value": "40", "timestamp": "1704067200"}',
        '{"meta": {}}',
        FEED_PAGE + " oops",
        FEED_PAGE + "] oops",
        FEED_PAGE + "] " + FEED_PAGE,
        FEED_PAGE + ', {"mark":1}] ' + FEED_PAGE,
        FEED_PAGE + FEED_PAGE,
        FEED_PAGE + "," + FEED_PAGE,
        "",
    ],
)
def test_feed_unreadable_feed_fails(spark, body):
    pages = spark.createDataFrame([(FEED_PAGE,), (body,)], "body STRING")
    with pytest.raises(Exception):
        parse_sentiment_feed(pages).select("date").collect()


def test_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 6.0, 7.0), (4.0, None, 7.0), (None, 9.0, 7.0)],
        "a DOUBLE, b DOUBLE, c DOUBLE",
    )
    m = {(r.metric_x, r.metric_y): r.corr for r in analytics.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "b")] == approx(1.0) and m[("b", "a")] == approx(1.0)
    assert m[("a", "a")] == 1.0
    for pair in [("a", "c"), ("c", "a"), ("b", "c"), ("c", "b"), ("c", "c")]:
        assert m[pair] is None, pair
    empty = analytics.correlation_matrix(df.limit(0), ["a", "b", "c"]).collect()
    assert len(empty) == 9 and all(r.corr is None for r in empty)


def test_snapshot_formatting(spark):
    snap = spark.createDataFrame(
        [("AAA", day(1), -1234.5, 0.0125, 0.03071, 55, 1234567.5), ("BBB", day(1), None, None, None, None, None)],
        "symbol STRING, date DATE, close DOUBLE, returns DOUBLE, volatility DOUBLE, fear_greed INT, market_health DOUBLE",
    )
    rows = {r.symbol: r for r in analytics.snapshot_table(snap).collect()}
    a = rows["AAA"]
    assert (a.close_text, a.returns_text, a.volatility_text, a.fear_greed_text, a.health_text) == (
        "$-1,234.50",
        "+1.25%",
        "3.07%",
        "55",
        "$1,234,568",
    )
    b = rows["BBB"]
    assert (b.close_text, b.returns_text, b.volatility_text, b.fear_greed_text, b.health_text) == (None,) * 5
