"""Column expressions shared by the operators."""

from marketpulse.functions.numeric import change_ratio, finite_or_null, pearson, pct_change
from marketpulse.functions.regime import sentiment_regime

__all__ = [
    "change_ratio",
    "finite_or_null",
    "pct_change",
    "pearson",
    "sentiment_regime",
]
