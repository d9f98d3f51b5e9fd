"""Guarded arithmetic: ratios and correlations that give NULL, never NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +/-Infinity become NULL).

    Spark orders NaN above every number, so one comparison with +Infinity
    rejects NaN, +Infinity and (through abs) -Infinity.
    """
    return F.when(F.abs(c) < F.lit(_INF), c)


def change_ratio(current: Column, previous: Column) -> Column:
    """current / previous - 1, NULL when either side is NULL or previous is 0."""
    return F.try_divide(current.cast("double"), previous.cast("double")) - F.lit(1.0)


def pct_change(latest: Column, baseline: Column) -> Column:
    """100 * (latest / baseline - 1), NULL for a NULL or zero baseline."""
    return F.lit(100.0) * change_ratio(latest, baseline)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over the rows where both x and y are non-NULL.

    An aggregate expression. NULL with fewer than two complete pairs or when
    either side is constant over them; unlike ``corr`` it never divides by zero.
    """
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def self_correlation(x: Column) -> Column:
    """Correlation of a column with itself: exactly 1 with two or more values that are not all equal."""
    return F.when((F.count(x) >= 2) & (F.var_pop(x) > 0), F.lit(1.0))
