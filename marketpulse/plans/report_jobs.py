"""Report jobs: scope, per-symbol scorecards, portfolio series, sentiment and formatting.

Every function takes (spark, root), reads the landed tables under ``root`` and
reports on the refreshed tables computed from them, for the default controls:
all symbols, a 90-day lookback and a 30-day momentum window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import analytics
from marketpulse.operators.scope import (
    available_symbols,
    default_symbols,
    scope_counts as count_scope,
    scoped_metrics as scope,
    scoped_sentiment,
    symbol_universe as universe,
)
from marketpulse.plans.refresh import COMBINED_METRICS, SENTIMENT_INDEX, load_audit_trail, load_landing, refreshed_tables
from marketpulse.plans.report import Selection, refresh_report, report_values
from marketpulse.session import new_run_dir, shared_dir


def _combined(spark: SparkSession, root: str) -> DataFrame:
    return refreshed_tables(spark, root)[COMBINED_METRICS]


def _scoped(spark: SparkSession, root: str) -> DataFrame:
    return scope(_combined(spark, root))


def _scoped_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return scoped_sentiment(refreshed_tables(spark, root)[SENTIMENT_INDEX])


def scoped_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Combined metrics of all symbols within the 90-day lookback window."""
    return _scoped(spark, root)


def scope_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of selected symbols and number of rows in scope."""
    combined = _combined(spark, root)
    return count_scope(scope(combined), available_symbols(combined))


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Sorted symbols with the report's default selection flagged."""
    landing = load_landing(spark, root)
    return universe(refreshed_tables(spark, root)[COMBINED_METRICS], landing.watchlist).orderBy("symbol")


def window_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol return over the 7, 30 and 90 day momentum windows."""
    return analytics.window_returns(_scoped(spark, root))


def trailing_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol mean volatility over its last seven rows in scope."""
    return analytics.trailing_volatility(_scoped(spark, root))


def asset_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Risk and return scorecard per symbol for the 30-day window."""
    return analytics.asset_scorecard(_scoped(spark, root))


def asset_scorecard_presets(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard of all symbols for every lookback preset and momentum window."""
    return analytics.scorecard_presets(_combined(spark, root))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """All scorecard symbols ranked by 30-day return, best first."""
    return analytics.top_movers(analytics.asset_scorecard(_scoped(spark, root)))


def driver_series(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol daily series of close, volume, volatility and market health."""
    return analytics.driver_series(_scoped(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pooled 7 x 7 correlation matrix of the scope's metrics."""
    return analytics.correlation_matrix(_scoped(spark, root))


def symbol_sentiment_corr(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol correlation of returns, volatility and volume change with sentiment."""
    return analytics.symbol_sentiment_corr(_combined(spark, root))


def daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Mean market health across the scoped symbols per day."""
    return analytics.daily_health(_scoped(spark, root))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total traded notional across the scoped symbols per day."""
    return analytics.daily_volume(_scoped(spark, root))


def daily_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Mean rolling volatility across the scoped symbols per day."""
    return analytics.daily_volatility(_scoped(spark, root))


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four headline KPIs of the scope with their deltas."""
    return analytics.portfolio_kpis(_scoped(spark, root), _scoped_sentiment(spark, root))


def kpi_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of the four KPI tiles."""
    return analytics.kpi_tiles(portfolio_kpis(spark, root))


def default_briefing_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four headline KPIs for the default symbol selection."""
    landing = load_landing(spark, root)
    combined = refreshed_tables(spark, root)[COMBINED_METRICS]
    shared_dir(spark)
    # At most five symbols: materialised once so the scope does not re-plan the selection.
    chosen = default_symbols(universe(combined, landing.watchlist)).checkpoint()
    return analytics.portfolio_kpis(scope(combined, chosen), _scoped_sentiment(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of each scoped symbol."""
    return analytics.latest_snapshot(_scoped(spark, root))


def snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest position snapshot with display formatting."""
    return analytics.snapshot_table(analytics.latest_snapshot(_scoped(spark, root)))


def sentiment_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Scoped prices beside the scoped sentiment score by date."""
    return analytics.sentiment_overlay(_scoped(spark, root), _scoped_sentiment(spark, root))


def sentiment_price_corr(spark: SparkSession, root: str) -> DataFrame:
    """Pooled correlation of close with sentiment across the overlay."""
    return analytics.sentiment_price_corr(sentiment_overlay(spark, root))


def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current sentiment, window mean, seven-observation change and regime."""
    return analytics.sentiment_summary(_scoped_sentiment(spark, root))


def sentiment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Scoped sentiment scores with their regime band."""
    return analytics.sentiment_timeline(_scoped_sentiment(spark, root))


def compact_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Daily traded notional with its compact dollar label."""
    return analytics.compact_numbers(analytics.daily_volume(_scoped(spark, root)))


def regime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Returns, volatility and volume change under each sentiment regime."""
    return analytics.regime_stats(_combined(spark, root))


def selection_report(
    spark: SparkSession, root: str, selection: Selection = Selection(["KQRV-USD", "MXLT-USD"], 180, 7)
) -> DataFrame:
    """Every figure of the report for a selection; all its artifacts are stored as well."""
    tables = refreshed_tables(spark, root)
    combined, sentiment = tables[COMBINED_METRICS], tables[SENTIMENT_INDEX]
    refresh_report(spark, combined, sentiment, load_audit_trail(spark, root), selection, new_run_dir(spark, "report"))
    return report_values(combined, sentiment, selection)


def reporting_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute and store every report artifact for the default controls; (artifact, rows)."""
    tables = refreshed_tables(spark, root)
    return refresh_report(
        spark,
        tables[COMBINED_METRICS],
        tables[SENTIMENT_INDEX],
        load_audit_trail(spark, root),
        Selection(),
        new_run_dir(spark, "report"),
    )
