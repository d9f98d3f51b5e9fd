"""The stored report of one selection, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpulse.operators import analytics, features, scope
from marketpulse.plans.report import Selection, refresh_report
from marketpulse.sources.tables import read_table

OLD, FIRST, WEEK_AGO, LAST, LATER = (dt.date(2024, *d) for d in ((1, 1), (1, 2), (6, 23), (6, 30), (7, 30)))
BARS = [
    # The report covers AAA and BBB over 180 days up to their last day, so from 2 January on.
    (OLD, "AAA", 1.0, 5),
    (FIRST, "AAA", 80.0, 5),
    (WEEK_AGO, "AAA", 100.0, 10),
    (LAST, "AAA", 150.0, 10),
    (WEEK_AGO, "BBB", 50.0, 20),
    (LAST, "BBB", 40.0, 30),
    (LATER, "CCC", 7.0, 1),
]
SCORES = [(OLD, 90), (WEEK_AGO, 20), (LAST, 60)]


@pytest.fixture(scope="module")
def tables(spark):
    bars = spark.createDataFrame([(d, s, c, c, c, c, v) for d, s, c, v in BARS], "date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT")
    sentiment = spark.createDataFrame(SCORES, "date DATE, fear_greed INT")
    return features.combined_metrics(features.price_features(bars), sentiment), sentiment


def test_stored_report_of_two_symbols(spark, tables, tmp_path):
    written = refresh_report(spark, *tables, None, Selection(["AAA", "BBB"], 180, 7), str(tmp_path))
    rows = {r.artifact: r.rows for r in written.collect()}
    stored = {name: read_table(spark, str(tmp_path), name) for name in rows}
    assert all(stored[name].count() == n for name, n in rows.items())
    assert tuple(stored["scope_counts"].first()) == (2, 5)
    assert [(r.symbol, round(r.window_return, 9)) for r in stored["top_movers"].orderBy("window_return").collect()] == [("BBB", -20.0), ("AAA", 50.0)]
    assert {r.date: r.daily_volume for r in stored["daily_volume"].collect()} == {FIRST: 5, WEEK_AGO: 30, LAST: 40}
    assert {r.symbol: r.close for r in stored["latest_snapshot"].collect()} == {"AAA": 150.0, "BBB": 40.0}
    overlay = {(r.date, r.symbol): (r.close, r.fear_greed_sentiment) for r in stored["sentiment_overlay"].collect()}
    assert overlay == {
        (FIRST, "AAA"): (80.0, None), (WEEK_AGO, "AAA"): (100.0, 20), (LAST, "AAA"): (150.0, 60), (WEEK_AGO, "BBB"): (50.0, 20), (LAST, "BBB"): (40.0, 60),
    }
    # Deviations of close 15, 65, -35, -45 and of the score -20, 20, -20, 20: 800 / sqrt(7700 * 1600).
    assert stored["sentiment_price_corr"].first().corr == pytest.approx(0.2279211529)
    assert "recent_audit" not in rows


def test_driver_series_has_one_row_per_metric(tables):
    last = tables[0].where(f"date = DATE'{LAST}' AND symbol = 'BBB'")
    found = {r.metric: r.value for r in analytics.driver_series(last, ["close", "volume", "returns", "volatility"]).collect()}
    assert found == {"close": 40.0, "volume": 30.0, "returns": pytest.approx(-0.2), "volatility": None}


def test_last_update_and_missing_symbols(spark, tables):
    combined, _ = tables
    assert scope.last_update_date(combined).first().last_date == LATER
    assert scope.last_update_date(combined.limit(0)).first().last_date is None
    expected = spark.createDataFrame([("AAA",), ("aaa",), ("ZZZ",), (None,)], "symbol STRING")
    assert sorted(r.symbol for r in scope.missing_symbols(expected, combined).collect()) == ["ZZZ", "aaa"]
    assert scope.missing_symbols(expected.limit(0), combined).count() == 0
