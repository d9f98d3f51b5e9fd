"""Risk jobs: volatility alerts, the volatility forecast and the what-if analysis of the portfolio.

Every function that takes (spark, root) reads the landed tables under ``root`` and works on
the refreshed prices computed from them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import forecast, risk
from marketpulse.plans.refresh import PRICE_DATA, refreshed_tables
from marketpulse.session import new_run_dir
from marketpulse.sources.tables import read_table, write_tables

ALERT_LOG = "alert_log"
NEW_ALERTS = "new_alerts"
FORECAST_MODEL, FORECASTS, FORECAST_ERRORS = "volatility_model", "forecasts", "forecast_errors"

log = logging.getLogger(__name__)


def record_alerts(spark: SparkSession, prices: DataFrame, log: DataFrame | None, out_root: str) -> DataFrame:
    """Write the alert log after this run and the alerts it adds under ``out_root``; returns the log.

    ``log`` is the alert log of the run before, None for the first run. Each run needs a
    folder of its own, so a run that stops part-way leaves the earlier log whole.
    """
    write_tables({"episodes": risk.volatility_episodes(prices)}, out_root)
    episodes = read_table(spark, out_root, "episodes")
    log = episodes.limit(0) if log is None else log
    write_tables({NEW_ALERTS: risk.new_alerts(episodes, log), ALERT_LOG: risk.updated_alert_log(episodes, log)}, out_root)
    return read_table(spark, out_root, ALERT_LOG)


def volatility_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert log of a first run: every episode of volatility above the threshold."""
    return record_alerts(spark, refreshed_tables(spark, root)[PRICE_DATA], None, new_run_dir(spark, "alerts"))


def portfolio_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Value at risk and stress loss of all symbols over the last year, by weighting."""
    return risk.portfolio_what_if(refreshed_tables(spark, root)[PRICE_DATA])


def learn_and_forecast(spark: SparkSession, prices: DataFrame, out_root: str, holdout_days: int = forecast.HOLDOUT_DAYS) -> DataFrame:
    """Learn from all but the last ``holdout_days`` and forecast these, seven rows ahead.

    Writes the model, the forecasts and both mean errors under ``out_root``, a folder of its own for
    each run. ``VolatilityModel.load`` and ``forecast_volatility`` apply the model to new bars.
    """
    cut = F.date_sub(prices.select(F.max("date")).scalar(), holdout_days)
    rows = forecast.with_features(prices)
    forecast.learn_volatility(rows, cut).save(spark, f"{out_root}/{FORECAST_MODEL}")
    model = forecast.VolatilityModel.load(spark, f"{out_root}/{FORECAST_MODEL}")
    write_tables({FORECASTS: forecast.forecast_volatility(rows.where(F.col("date") > cut), model)}, out_root)
    made = read_table(spark, out_root, FORECASTS)
    write_tables({FORECAST_ERRORS: forecast.forecast_errors(made)}, out_root)
    errors = read_table(spark, out_root, FORECAST_ERRORS).first()
    log.info("mean error over %d rows: %s forecast, %s present volatility", errors.rows, errors.forecast_error, errors.volatility_error)
    return made


def volatility_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the last 90 days by a model that has learned from the days before."""
    return learn_and_forecast(spark, refreshed_tables(spark, root)[PRICE_DATA], new_run_dir(spark, "forecast"))
