"""Physical plan checks: no Python UDFs, broadcast sentiment, shuffles where they belong."""

from __future__ import annotations

import os

import pytest

from marketpulse import session
from marketpulse.operators import analytics, features, quality
from marketpulse.plans import audit_jobs, incremental, refresh_jobs, report_jobs
from marketpulse.plans.refresh import load_landing, refreshed_tables
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_feature_plan_has_two_shuffles(spark, root):
    plan = plan_of(refresh_jobs.price_features(spark, root))
    assert plan.count("Exchange hashpartitioning(symbol") == 2
    assert "hashpartitioning(symbol#" in plan and "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_bars_are_divided_before_they_are_sorted(spark, root, monkeypatch):
    plan = plan_of(features.dedup_bars(load_landing(spark, root).bars))
    assert "Sort [" in plan[: plan.index("Exchange hashpartitioning(symbol")]
    assert "Sort [" not in plan[plan.index("Exchange hashpartitioning(symbol") :]
    monkeypatch.setattr(session, "SORTED_ROWS", 10)
    assert session.spread(spark.range(995), 995, "id").rdd.getNumPartitions() == 100


def test_pushed_filters_and_pruned_columns(spark, root):
    landing = load_landing(spark, root)
    df = landing.bars.select("symbol", "close")
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "ingest_seq" not in line]
    bar_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "close" in line]
    assert bar_scan and all("source" not in line and "landed_at" not in line for line in bar_scan), bar_scan
    assert scans


def test_sentiment_join_is_broadcast(spark, root):
    landing = load_landing(spark, root)
    prices = features.price_features(features.dedup_bars(landing.bars))
    plan = plan_of(features.combined_metrics(prices, landing.sentiment))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        refresh_jobs.refresh_market_tables,
        report_jobs.asset_scorecard,
        report_jobs.top_movers,
        report_jobs.portfolio_kpis,
        report_jobs.correlation_matrix,
        report_jobs.sentiment_summary,
        report_jobs.default_briefing_kpis,
        report_jobs.asset_scorecard_presets,
        audit_jobs.late_bar_impact,
    ],
)
def test_no_python_udfs_or_cross_joins(spark, root, job):
    plan = plan_of(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_per_symbol_windows_are_partitioned(spark, root):
    scoped = report_jobs.scoped_metrics(spark, root)
    plan = plan_of(analytics.asset_scorecard(scoped))
    assert "Exchange hashpartitioning(symbol" in plan


def test_preset_scorecards_shuffle_once(spark, root):
    plan = plan_of(report_jobs.asset_scorecard_presets(spark, root))
    assert plan.count("Exchange hashpartitioning(symbol") == 1


def test_warmup_lookup_limits_rows_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    values = {c: F.lit(1.0) for c in incremental.PRICE_STATE_COLUMNS if c not in ("date", "symbol")}
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 100).cast("int"))
    prices = spark.range(1000).select(
        day.alias("date"), (F.col("id") % 7).cast("string").alias("symbol"), *[v.alias(k) for k, v in values.items()]
    )
    affected = spark.range(3).select(F.col("id").cast("string").alias("symbol"), F.lit("2024-03-01").cast("date").alias("_from"))
    lines = plan_of(incremental._last_rows(prices, F.broadcast(affected))).splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(symbol" in line]
    # The plan prints top-down, so the partial limit below the exchange comes after it.
    assert limits and exchange and min(exchange) < min(limits)


def test_audit_and_kpis_scan_the_combined_table_few_times(spark, root):
    combined = refreshed_tables(spark, root)["combined_metrics"]
    scans = lambda df: sum("FileScan parquet" in line and "volatility" in line for line in plan_of(df).splitlines())
    prices, sentiment = (refreshed_tables(spark, root)[t] for t in ("price_data", "sentiment_index"))
    assert scans(quality.run_audit(prices, sentiment, combined, "2027-01-03 12:00:00")) == 2
    assert scans(analytics.portfolio_kpis(combined, sentiment)) == 1
