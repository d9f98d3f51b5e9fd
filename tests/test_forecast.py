"""The volatility forecast: features and fit against numpy, nothing from the future, and its errors."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import forecast
from marketpulse.plans import risk_jobs
from marketpulse.plans.refresh import landing_tables
from marketpulse.session import new_run_dir
from tests.conftest import data_dir

SCHEMA = "symbol string, date date, volatility double"


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(2)
    return {s: [None] * 6 + (level * np.exp(0.4 * rng.standard_normal(n))).tolist() for s, level, n in (("A", 0.02, 150), ("B", 0.1, 60), ("C", 0.05, 3))}


def _rows(series):
    return [(s, dt.date(2024, 1, 1) + dt.timedelta(2 * i), v) for s, values in series.items() for i, v in enumerate(values)]


def _expected(series, to):
    """Features and target of every row with a volatility, and the least-squares fit of those known by ``to``."""
    log = lambda v: np.log(max(v, 0) + forecast.FLOOR)
    features, x, y = {}, [], []
    for s, values in series.items():
        for i, v in enumerate(values):
            if v is None:
                continue
            logs = [log(u) if u is not None else np.nan for u in values[: i + 1]]
            level = np.nanmean(logs)
            row = [1.0, log(v) - level, *[np.nanmean(logs[-n:]) - level for n in forecast.SPANS]]
            features[s, dt.date(2024, 1, 1) + dt.timedelta(2 * i)] = (level, row)
            if i + 7 < len(values) and dt.date(2024, 1, 1) + dt.timedelta(2 * (i + 7)) <= to:
                x.append(row)
                y.append(log(values[i + 7]) - level)
    return features, np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]


def test_fit_and_forecast(spark, series):
    to = dt.date(2024, 8, 1)
    rows = forecast.with_features(spark.createDataFrame(_rows(series), SCHEMA))
    model = forecast.learn_volatility(rows, F.lit(to))
    features, fit = _expected(series, to)
    assert np.allclose(model.coefficients, fit, atol=1e-6) and model.learned_to <= str(to)
    path = f"{new_run_dir(spark, 'model')}/model"
    model.save(spark, path)
    assert forecast.VolatilityModel.load(spark, path) == model
    found = forecast.forecast_volatility(rows, model).collect()
    assert len(found) == len(features)
    for r in found:
        level, row = features[r.symbol, r.date]
        assert r.forecast == pytest.approx(max(np.exp(level + fit @ row) - forecast.FLOOR, 0), rel=1e-6)
        at = (r.date - dt.date(2024, 1, 1)).days // 2 + 7
        assert r.actual == (series[r.symbol][at] if at < len(series[r.symbol]) else None)


def test_forecasts_do_not_use_later_rows(spark, series):
    model = forecast.VolatilityModel((0.1, 0.3, 0.2, 0.1, 0.1), None)
    cut = dt.date(2024, 4, 1)
    made = lambda rows: sorted((r.symbol, r.date, r.forecast) for r in forecast.forecast_volatility(forecast.with_features(spark.createDataFrame(rows, SCHEMA)), model).collect() if r.date <= cut)
    assert made(_rows(series)) == made([(s, d, v if d <= cut else 9.0) for s, d, v in _rows(series)])


def test_nothing_to_learn_from(spark):
    rows = forecast.with_features(spark.createDataFrame([("A", dt.date(2024, 1, 1), 0.5), ("A", dt.date(2024, 1, 2), 0.0)], SCHEMA))
    model = forecast.learn_volatility(rows, F.lit(dt.date(2024, 6, 1)))
    assert [round(r.forecast, 9) for r in forecast.forecast_volatility(rows, model).orderBy("date").collect()] == [0.5, 0.0]


def test_better_than_the_present_volatility(spark):
    prices = landing_tables(spark, os.path.join(data_dir(), "sf0.01"))["price_data"].checkpoint()
    out = new_run_dir(spark, "forecast-errors")
    made = risk_jobs.learn_and_forecast(spark, prices, out)
    cut = prices.agg(F.date_sub(F.max("date"), 90)).first()[0]
    assert made.count() == prices.where((F.col("date") > cut) & F.col("volatility").isNotNull()).count()
    errors = forecast.forecast_errors(made).first()
    assert errors.rows > 1000 and errors.forecast_error < 0.85 * errors.volatility_error
    assert made.where("forecast IS NULL OR forecast < 0").count() == 0
