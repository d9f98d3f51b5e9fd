"""Sentiment regime bands of the 0-100 fear and greed score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names of the score, lowest band first.
REGIMES = ["Extreme fear", "Risk-off", "Neutral", "Risk-on", "Extreme greed"]


def sentiment_regime(score: Column) -> Column:
    """Band of an integer score.

    Under 25 is Extreme fear, 25 to 45 Risk-off, 46 to 54 Neutral, 55 to 75
    Risk-on and over 75 Extreme greed; out-of-range scores fall in the end
    bands and NULL stays NULL.
    """
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < 25, F.lit("Extreme fear"))
        .when(score <= 45, F.lit("Risk-off"))
        .when(score <= 54, F.lit("Neutral"))
        .when(score <= 75, F.lit("Risk-on"))
        .otherwise(F.lit("Extreme greed"))
    )
