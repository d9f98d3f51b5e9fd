"""Volatility episodes, the alert log, portfolio losses and the report of a selection, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpulse.operators import risk
from marketpulse.plans.report import Selection, report_values

DAY = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_episodes_end_at_low_or_missing_volatility_but_not_at_missing_days(spark):
    rows = [("A", 0, 0.2), ("A", 3, 0.3), ("A", 4, 0.1), ("A", 5, 0.4), ("A", 6, None), ("A", 7, 0.5), ("B", 0, 0.2), ("B", 1, 0.05)]
    prices = spark.createDataFrame([(s, day(n), v) for s, n, v in rows], "symbol STRING, date DATE, volatility DOUBLE")
    found = {tuple(r) for r in risk.volatility_episodes(prices).collect()}
    assert found == {
        ("A", day(0), day(3), 2, 0.3, False),
        ("A", day(5), day(5), 1, 0.4, False),
        ("A", day(7), day(7), 1, 0.5, True),
        ("B", day(0), day(0), 1, 0.2, False),
    }


def test_alert_log_updates_open_episodes_and_pages_once(spark):
    schema = "symbol STRING, started DATE, last_date DATE, days BIGINT, peak DOUBLE, open BOOLEAN"
    log = spark.createDataFrame([("A", day(0), day(1), 2, 0.2, True), ("C", day(0), day(0), 1, 0.2, False)], schema)
    now = spark.createDataFrame([("A", day(0), day(2), 3, 0.3, False), ("B", day(2), day(2), 1, 0.4, True)], schema)
    assert [r.symbol for r in risk.new_alerts(now, log).collect()] == ["B"]
    assert {(r.symbol, r.days, r.open) for r in risk.updated_alert_log(now, log).collect()} == {("A", 3, False), ("B", 1, True), ("C", 1, False)}


def test_losses_by_weighting(spark):
    rows = [("A", 0, 100, 0.1, -0.10), ("A", 1, 100, 0.1, 0.20), ("B", 0, 300, None, 0.02), ("B", 1, 300, None, -0.04), ("C", 1, 0, 0.2, None)]
    prices = spark.createDataFrame(
        [(s, day(n), v, sd, r) for s, n, v, sd, r in rows], "symbol STRING, date DATE, volume BIGINT, volatility DOUBLE, returns DOUBLE"
    )
    found = {r.weighting: r for r in risk.portfolio_what_if(prices).collect()}
    assert set(found) == {"equal", "volume", "calm"}
    assert found["equal"].days == 2
    assert found["equal"].var_95 == pytest.approx(0.04)  # day 0: (-0.10 + 0.02) / 2
    assert found["equal"].stress_loss == pytest.approx(0.07)  # (0.10 + 0.04) / 2
    assert found["volume"].var_99 == pytest.approx(0.01)  # day 0: (-0.10 * 1 + 0.02 * 3) / 4
    assert found["volume"].stress_loss == pytest.approx(0.055)
    assert found["calm"].shortfall_95 == pytest.approx(0.10)  # A alone has both a volatility and returns


def test_report_of_a_selection(spark):
    schema = (
        "date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, returns DOUBLE, "
        "volatility DOUBLE, volume_change DOUBLE, fear_greed INT, market_health DOUBLE"
    )
    bar = lambda n, s, close, volume, health: (day(n), s, None, None, None, close, volume, None, 0.5, None, 50, health)
    combined = spark.createDataFrame(
        [bar(0, "A", 1.0, 1, 1.0), bar(200, "A", 10.0, 5, 20.0), bar(210, "A", 15.0, 7, 30.0), bar(210, "B", 4.0, 3, 10.0), bar(400, "C", 9.0, 9, 9.0)], schema
    )
    sentiment = spark.createDataFrame([(day(210), 40)], "date DATE, fear_greed INT")
    rows = report_values(combined, sentiment, Selection(["A", "B", "absent"], 180, 7)).collect()
    found = {(r.artifact, r.item, r.metric): r.value for r in rows}
    assert len(found) == len(rows)
    assert found["portfolio_kpis", "health", "value"] == 20.0  # mean of 30 and 10 on the last day
    assert found["portfolio_kpis", "health", "delta_pct"] == 0.0  # one observation back: 20 on day 200
    assert found["portfolio_kpis", "volume", "delta_pct"] is None
    assert found["daily_volume", "2024-07-29", "daily_volume"] == 10.0
    assert found["latest_snapshot", "A", "close"] == 15.0
    assert found["asset_scorecard", "A", "window_return"] == 0.0  # only the last row lies within 7 days
    assert found["correlation_matrix", "close/close", "corr"] == pytest.approx(1.0)
    assert not any("C" == item or item == "2024-01-01" for _, item, _ in found)
    assert report_values(combined, sentiment, Selection(["absent"], 180, 7)).count() == 0
