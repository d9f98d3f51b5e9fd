"""The report: every tile, chart series and table of the four report tabs.

The scope and the scoped sentiment are written once to the run folder and read
back, which cuts their lineage; every artifact is then derived from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.operators import analytics, quality
from marketpulse.operators.scope import (
    DEFAULT_LOOKBACK_DAYS,
    available_symbols,
    filter_symbols,
    scope_counts,
    scoped_metrics,
    scoped_sentiment,
)
from marketpulse.session import shared_dir
from marketpulse.sources.tables import read_table, write_tables


# Report artifacts written at the same time.
ARTIFACT_WRITERS = 4


@dataclass
class Selection:
    """The report controls: symbols (None for all), lookback days (None for all) and momentum window."""

    symbols: Sequence[str] | DataFrame | None = None
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS
    performance_days: int = analytics.DEFAULT_PERFORMANCE_DAYS


def report_artifacts(
    combined: DataFrame, sentiment: DataFrame, audit_log: DataFrame | None, selection: Selection
) -> dict[str, DataFrame]:
    """All report outputs for one selection, as lazy DataFrames keyed by artifact name."""
    scoped = scoped_metrics(combined, selection.symbols, selection.lookback_days)
    sent = scoped_sentiment(sentiment, selection.lookback_days)
    selected = filter_symbols(available_symbols(combined), selection.symbols)
    return artifacts_of_scope(scoped, sent, selected, audit_log, selection.performance_days)


def artifacts_of_scope(
    scoped: DataFrame,
    sent: DataFrame,
    selected: DataFrame,
    audit_log: DataFrame | None,
    performance_days: int = analytics.DEFAULT_PERFORMANCE_DAYS,
) -> dict[str, DataFrame]:
    """Report outputs derived from the scope, the scoped sentiment and the selected symbols."""
    health = analytics.daily_health(scoped)
    volume = analytics.daily_volume(scoped)
    kpis = analytics.portfolio_kpis(scoped, sent, performance_days)
    snapshot = analytics.latest_snapshot(scoped)
    scorecard = analytics.asset_scorecard(scoped, performance_days)
    overlay = analytics.sentiment_overlay(scoped, sent)
    out = {
        # Executive briefing
        "scope_counts": scope_counts(scoped, selected),
        "portfolio_kpis": kpis,
        "kpi_tiles": analytics.kpi_tiles(kpis),
        "daily_health": health,
        "asset_scorecard": scorecard,
        "top_movers": analytics.top_movers(scorecard),
        "latest_snapshot": snapshot,
        "snapshot_table": analytics.snapshot_table(snapshot),
        # Market drivers
        "driver_series": analytics.driver_series(scoped),
        "daily_volume": volume,
        "compact_numbers": analytics.compact_numbers(volume),
        "daily_volatility": analytics.daily_volatility(scoped),
        "correlation_matrix": analytics.correlation_matrix(scoped),
        # Sentiment and flow
        "sentiment_timeline": analytics.sentiment_timeline(sent),
        "sentiment_summary": analytics.sentiment_summary(sent),
        "sentiment_overlay": overlay,
        "sentiment_price_corr": analytics.sentiment_price_corr(overlay),
    }
    if audit_log is not None:
        # Data quality
        out["recent_audit"] = quality.recent_audit(audit_log)
        out["outstanding_issues"] = quality.outstanding_issues(audit_log)
    return out


def _numbers(name: str, df: DataFrame, item: Column) -> DataFrame:
    """Each numeric column of each row as (artifact, item, metric, value)."""
    metrics = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    wide = df.select(F.lit(name).alias("artifact"), item.cast("string").alias("item"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["artifact", "item"], metrics, "metric", "value")


def report_values(combined: DataFrame, sentiment: DataFrame, selection: Selection) -> DataFrame:
    """Every figure of the report for one selection in one long table: (artifact, item, metric, value).

    The item is the KPI, symbol, day or pair of metrics that the figure describes. A
    selection without rows has no figures. The scope is checkpointed, so it is read once.
    """
    shared_dir(combined.sparkSession)
    scoped = scoped_metrics(combined, selection.symbols, selection.lookback_days).checkpoint()
    sent = scoped_sentiment(sentiment, selection.lookback_days).checkpoint()
    day, symbol = F.col("date"), F.col("symbol")
    values = _numbers("portfolio_kpis", analytics.portfolio_kpis(scoped, sent, selection.performance_days), F.col("kpi"))
    for name, df, item in (
        ("asset_scorecard", analytics.asset_scorecard(scoped, selection.performance_days), symbol),
        ("latest_snapshot", analytics.latest_snapshot(scoped), symbol),
        ("daily_health", analytics.daily_health(scoped), day),
        ("daily_volume", analytics.daily_volume(scoped), day),
        ("daily_volatility", analytics.daily_volatility(scoped), day),
        ("correlation_matrix", analytics.correlation_matrix(scoped), F.concat_ws("/", "metric_x", "metric_y")),
    ):
        values = values.unionByName(_numbers(name, df, item))
    return values.where(scoped.select(F.count(F.lit(1))).scalar() > 0)


def refresh_report(
    spark: SparkSession,
    combined: DataFrame,
    sentiment: DataFrame,
    audit_log: DataFrame | None,
    selection: Selection,
    out_root: str,
) -> DataFrame:
    """Write every artifact of the report under ``out_root``; returns (artifact, rows).

    The scope, the scoped sentiment and the selected symbols are written once
    and read back, so each artifact scans them instead of recomputing the scope.
    """
    base = f"{out_root.rstrip('/')}/scope"
    write_tables(
        {
            "scoped_metrics": scoped_metrics(combined, selection.symbols, selection.lookback_days),
            "scoped_sentiment": scoped_sentiment(sentiment, selection.lookback_days),
            "selected_symbols": filter_symbols(available_symbols(combined), selection.symbols),
        },
        base,
    )
    artifacts = artifacts_of_scope(
        read_table(spark, base, "scoped_metrics"),
        read_table(spark, base, "scoped_sentiment"),
        read_table(spark, base, "selected_symbols"),
        audit_log,
        selection.performance_days,
    )

    def store(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        write_tables({name: df}, out_root)
        return name, read_table(spark, out_root, name).count()

    # The artifacts are independent jobs; Spark runs jobs submitted from several threads side by side.
    with ThreadPoolExecutor(max_workers=ARTIFACT_WRITERS) as pool:
        rows = list(pool.map(store, artifacts.items()))
    return spark.createDataFrame(rows, "artifact STRING, rows BIGINT")
