"""Volatility seven rows ahead, by a regression on how far it is from the symbol's usual level."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.operators.features import VOLATILITY_ROWS

HOLDOUT_DAYS = 90
FLOOR = 1e-4  # volatility below this counts as no movement; it keeps logarithms finite
SPANS = (14, 28, 90)  # rows over which recent volatility is averaged
FEATURES = ["one", "now", *[f"mean_{n}" for n in SPANS]]


@dataclass(frozen=True)
class VolatilityModel:
    """Coefficients of ``FEATURES``, and the last date the model has learned from."""

    coefficients: tuple[float, ...]
    learned_to: str | None

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(name, float(c), self.learned_to) for name, c in zip(FEATURES, self.coefficients)]
        spark.createDataFrame(rows, "feature string, coefficient double, learned_to string").coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> VolatilityModel:
        rows = {r.feature: r for r in spark.read.parquet(path).collect()}
        return VolatilityModel(tuple(rows[f].coefficient for f in FEATURES), rows["one"].learned_to)


def _log(c: Column) -> Column:
    return F.when(c.isNotNull(), F.log(F.greatest(c, F.lit(0.0)) + FLOOR))


def with_features(prices: DataFrame) -> DataFrame:
    """Rows with a volatility, their features, and ``actual``, the volatility seven rows on.

    Features are logarithms relative to ``level``, the symbol's mean so far, and use rows up to
    their own only. Seven rows on is the first volatility that shares no return with this one.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    so_far = by_symbol.rowsBetween(Window.unboundedPreceding, 0)
    log = _log(F.col("volatility"))
    rows = prices.select("symbol", "date", "volatility").withColumns(
        {
            "actual": F.lead("volatility", VOLATILITY_ROWS).over(by_symbol),
            "actual_date": F.lead("date", VOLATILITY_ROWS).over(by_symbol),
            "level": F.avg(log).over(so_far),
            **{f"_mean_{n}": F.avg(log).over(by_symbol.rowsBetween(1 - n, 0)) for n in SPANS},
        }
    )
    relative = {"one": F.lit(1.0), "now": log - F.col("level"), **{f"mean_{n}": F.col(f"_mean_{n}") - F.col("level") for n in SPANS}}
    return rows.where("volatility IS NOT NULL").withColumns(relative).drop(*[f"_mean_{n}" for n in SPANS])


def learn_volatility(rows: DataFrame, learn_to: Column) -> VolatilityModel:
    """Least squares over the rows of ``with_features`` whose actual volatility is known by ``learn_to``.

    The tasks add up the products of the features, and only these few sums reach the driver. With
    nothing to learn from, the model forecasts the present volatility.
    """
    known = rows.where(F.col("actual").isNotNull() & (F.col("actual_date") <= learn_to)).withColumn("y", _log(F.col("actual")) - F.col("level"))
    names = [*FEATURES, "y"]
    sums = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    *values, last = known.agg(*sums, F.max("actual_date")).first()
    if last is None:
        return VolatilityModel(tuple(float(f == "now") for f in FEATURES), None)
    products = np.zeros((len(names), len(names)))
    products[np.triu_indices(len(names))] = values
    products += np.triu(products, 1).T
    return VolatilityModel(tuple(map(float, np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-10)[0])), str(last))


def forecast_volatility(rows: DataFrame, model: VolatilityModel) -> DataFrame:
    """(symbol, date, volatility, actual, forecast) for rows of ``with_features``."""
    moved = sum((F.lit(float(c)) * F.col(f) for f, c in zip(FEATURES, model.coefficients)), F.lit(0.0))
    forecast = F.greatest(F.exp(F.col("level") + moved) - FLOOR, F.lit(0.0))
    return rows.select("symbol", "date", "volatility", "actual", forecast.alias("forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of the forecast and of taking the present volatility, over rows with an actual one."""
    known = forecasts.where("actual IS NOT NULL")
    return known.agg(F.count("*").alias("rows"), *[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error") for c in ("forecast", "volatility")])
