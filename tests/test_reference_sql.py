"""Every job against its reference SQL in DuckDB, over the sf0.01 tables and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from marketpulse.plans import audit_jobs, audit_sql, refresh_jobs, refresh_sql, report_jobs, report_sql, risk_jobs, risk_sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck_over

CASES = {
    "refresh_market_tables": (refresh_jobs.refresh_market_tables, refresh_sql.COMBINED_METRICS),
    "ingest_price_bars": (refresh_jobs.ingest_price_bars, refresh_sql.INGEST_PRICE_BARS),
    "parse_sentiment_feed": (refresh_jobs.parse_sentiment_feed, refresh_sql.PARSE_SENTIMENT_FEED),
    "dedup_bars": (refresh_jobs.dedup_bars, refresh_sql.DEDUP_BARS),
    "price_features": (refresh_jobs.price_features, refresh_sql.PRICE_FEATURES),
    "missing_symbols": (refresh_jobs.missing_symbols, refresh_sql.MISSING_SYMBOLS),
    "last_update_date": (refresh_jobs.last_update_date, refresh_sql.LAST_UPDATE_DATE),
    "run_audit": (audit_jobs.run_audit, audit_sql.RUN_AUDIT),
    "audit_missing_dates": (audit_jobs.audit_missing_dates, audit_sql.AUDIT_MISSING_DATES),
    "missing_dates": (audit_jobs.missing_dates, audit_sql.MISSING_DATES),
    "audit_duplicates": (audit_jobs.audit_duplicates, audit_sql.AUDIT_DUPLICATES),
    "duplicate_keys": (audit_jobs.duplicate_keys, audit_sql.DUPLICATE_KEYS),
    "audit_negative_values": (audit_jobs.audit_negative_values, audit_sql.AUDIT_NEGATIVE_VALUES),
    "negative_counts": (audit_jobs.negative_counts, audit_sql.NEGATIVE_COUNTS),
    "audit_volatility_outliers": (audit_jobs.audit_volatility_outliers, audit_sql.AUDIT_VOLATILITY_OUTLIERS),
    "volatility_outlier_rows": (audit_jobs.volatility_outlier_rows, audit_sql.VOLATILITY_OUTLIER_ROWS),
    "audit_consistency": (audit_jobs.audit_consistency, audit_sql.AUDIT_CONSISTENCY),
    "audit_freshness": (audit_jobs.audit_freshness, audit_sql.AUDIT_FRESHNESS),
    "audit_value_ranges": (audit_jobs.audit_value_ranges, audit_sql.AUDIT_VALUE_RANGES),
    "null_profile": (audit_jobs.null_profile, audit_sql.NULL_PROFILE),
    "symbol_gaps": (audit_jobs.symbol_gaps, audit_sql.SYMBOL_GAPS),
    "symbol_freshness": (audit_jobs.symbol_freshness, audit_sql.SYMBOL_FRESHNESS),
    "sentiment_missing_dates": (audit_jobs.sentiment_missing_dates, audit_sql.SENTIMENT_MISSING_DATES),
    "sentiment_repeated_dates": (audit_jobs.sentiment_repeated_dates, audit_sql.SENTIMENT_REPEATED_DATES),
    "recent_audit": (audit_jobs.recent_audit, audit_sql.RECENT_AUDIT),
    "outstanding_issues": (audit_jobs.outstanding_issues, audit_sql.OUTSTANDING_ISSUES),
    "audit_alerts": (audit_jobs.audit_alerts, audit_sql.AUDIT_ALERTS),
    "audit_run_totals": (audit_jobs.audit_run_totals, audit_sql.AUDIT_RUN_TOTALS),
    "source_disagreement": (audit_jobs.source_disagreement, audit_sql.SOURCE_DISAGREEMENT),
    "late_bars": (audit_jobs.late_bars, audit_sql.LATE_BARS),
    "rule_history": (audit_jobs.rule_history, audit_sql.RULE_HISTORY),
    "late_bar_impact": (audit_jobs.late_bar_impact, audit_sql.LATE_BAR_IMPACT),
    "scoped_metrics": (report_jobs.scoped_metrics, report_sql.SCOPED_METRICS),
    "scope_counts": (report_jobs.scope_counts, report_sql.SCOPE_COUNTS),
    "symbol_universe": (report_jobs.symbol_universe, report_sql.SYMBOL_UNIVERSE),
    "window_returns": (report_jobs.window_returns, report_sql.WINDOW_RETURNS),
    "trailing_volatility": (report_jobs.trailing_volatility, report_sql.TRAILING_VOLATILITY),
    "asset_scorecard": (report_jobs.asset_scorecard, report_sql.ASSET_SCORECARD),
    "asset_scorecard_presets": (report_jobs.asset_scorecard_presets, report_sql.ASSET_SCORECARD_PRESETS),
    "top_movers": (report_jobs.top_movers, report_sql.TOP_MOVERS),
    "driver_series": (report_jobs.driver_series, report_sql.DRIVER_SERIES),
    "correlation_matrix": (report_jobs.correlation_matrix, report_sql.CORRELATION_MATRIX),
    "symbol_sentiment_corr": (report_jobs.symbol_sentiment_corr, report_sql.SYMBOL_SENTIMENT_CORR),
    "daily_health": (report_jobs.daily_health, report_sql.DAILY_HEALTH),
    "daily_volume": (report_jobs.daily_volume, report_sql.DAILY_VOLUME),
    "daily_volatility": (report_jobs.daily_volatility, report_sql.DAILY_VOLATILITY),
    "portfolio_kpis": (report_jobs.portfolio_kpis, report_sql.PORTFOLIO_KPIS),
    "kpi_tiles": (report_jobs.kpi_tiles, report_sql.KPI_TILES),
    "default_briefing_kpis": (report_jobs.default_briefing_kpis, report_sql.DEFAULT_BRIEFING_KPIS),
    "latest_snapshot": (report_jobs.latest_snapshot, report_sql.LATEST_SNAPSHOT),
    "snapshot_table": (report_jobs.snapshot_table, report_sql.SNAPSHOT_TABLE),
    "sentiment_overlay": (report_jobs.sentiment_overlay, report_sql.SENTIMENT_OVERLAY),
    "sentiment_price_corr": (report_jobs.sentiment_price_corr, report_sql.SENTIMENT_PRICE_CORR),
    "sentiment_summary": (report_jobs.sentiment_summary, report_sql.SENTIMENT_SUMMARY),
    "sentiment_timeline": (report_jobs.sentiment_timeline, report_sql.SENTIMENT_TIMELINE),
    "compact_numbers": (report_jobs.compact_numbers, report_sql.COMPACT_NUMBERS),
    "volatility_alerts": (risk_jobs.volatility_alerts, risk_sql.VOLATILITY_ALERTS),
    "portfolio_what_if": (risk_jobs.portfolio_what_if, risk_sql.PORTFOLIO_WHAT_IF),
    "regime_stats": (report_jobs.regime_stats, report_sql.REGIME_STATS),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), f))]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    root = os.path.join(data_dir(), request.param)
    return root, duck_over(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    root, con = tables
    job, sql = CASES[name]
    result = job(spark, root)
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    expected = [dict(zip(columns, r)) for r in cur.fetchall()]
    assert columns == result.columns, name
    assert_same(result.collect(), expected, result.columns, name)
