"""Operators not covered by the fixtures: schema application, bar normalisation, selection and ranking."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpulse import schemas
from marketpulse.operators import analytics, scope
from marketpulse.sources.landing import normalize_bars, union_feeds


def test_conform_fails_on_missing_column_and_keeps_extras(spark):
    df = spark.createDataFrame([(1, "A", "extra")], "page_id BIGINT, body STRING, note STRING")
    with pytest.raises(schemas.MissingColumnsError, match="fetched_at"):
        schemas.conform(df, schemas.SENTIMENT_PAGES, "sentiment_pages")
    ok = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "{}", "x")], "page_id INT, fetched_at TIMESTAMP, body STRING, note STRING")
    out = schemas.conform(ok, schemas.SENTIMENT_PAGES)
    assert out.columns == ["page_id", "fetched_at", "body", "note"]
    assert out.schema["page_id"].dataType == schemas.SENTIMENT_PAGES["page_id"].dataType


def test_normalize_single_symbol_frame(spark):
    raw = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1.0, 2.0, 0.5, 1.5, 10)], "Date DATE, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume BIGINT"
    )
    out = normalize_bars(raw, "BTC-USD")
    assert out.columns == ["date", "symbol", "open", "high", "low", "close", "volume"]
    assert out.first().symbol == "BTC-USD"
    with pytest.raises(ValueError):
        normalize_bars(raw)


def test_normalize_ticker_qualified_frame(spark):
    raw = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1.5, 10, 2.5, 20)], "Date DATE, `Close|AAA` DOUBLE, `Volume|AAA` BIGINT, `Close|BBB` DOUBLE, `Volume|BBB` BIGINT"
    )
    rows = sorted((r.symbol, r.close, r.volume, r.open) for r in normalize_bars(raw).collect())
    assert rows == [("AAA", 1.5, 10, None), ("BBB", 2.5, 20, None)]
    assert [r.symbol for r in normalize_bars(raw, "BBB").collect()] == ["BBB"]


def test_union_feeds_aligns_by_name(spark):
    a = spark.createDataFrame([("A", 1.0)], "symbol STRING, close DOUBLE")
    b = spark.createDataFrame([(2.0, "B", "s")], "close DOUBLE, symbol STRING, source STRING")
    rows = sorted((r.symbol, r.close, r.source) for r in union_feeds(a, b).collect())
    assert rows == [("A", 1.0, None), ("B", 2.0, "s")]


def test_filter_symbols_with_a_frame(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "symbol STRING, n INT")
    chosen = spark.createDataFrame([("A",), ("C",), (None,)], "symbol STRING")
    assert sorted(r.n for r in scope.filter_symbols(df, chosen).collect()) == [1, 3]
    assert scope.filter_symbols(df, None).count() == 3


def test_universe_defaults(spark):
    combined = spark.createDataFrame([(s,) for s in ["D", "B", "C", "A", "E"]], "symbol STRING")
    watch = spark.createDataFrame(
        [("E", 1), ("Z", 2), ("C", 3), ("A", 4), ("B", 5)], "symbol STRING, preferred_rank INT"
    )
    flags = {r.symbol: r.is_default for r in scope.symbol_universe(combined, watch).collect()}
    assert flags == {"A": True, "B": False, "C": True, "D": False, "E": True}
    unranked = spark.createDataFrame([("E", None)], "symbol STRING, preferred_rank INT")
    flags = {r.symbol: r.is_default for r in scope.symbol_universe(combined, unranked).collect()}
    assert [s for s, d in sorted(flags.items()) if d] == ["A", "B"]


def test_positions_run_across_partitions(spark):
    rows = [(f"S{i:03d}", float(i % 17)) for i in range(300)]
    df = spark.createDataFrame(rows, "symbol STRING, window_return DOUBLE").repartition(7)
    got = analytics.top_movers(df).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r.position for r in got] == list(range(1, 301))
    assert [(r.symbol, r.window_return) for r in got] == expected


def test_grouped_pct_delta(spark):
    series = spark.createDataFrame(
        [("a", dt.date(2024, 1, d), None if v is None else float(v)) for d, v in enumerate([10, 20, None, 40], start=1)]
        + [("b", dt.date(2024, 1, 1), 5.0)],
        "k STRING, date DATE, v DOUBLE",
    )
    got = {r.k: (r.latest, r.delta_pct) for r in analytics.pct_delta(series, "v", 2, by=["k"]).collect()}
    assert got["a"] == (40.0, pytest.approx(300.0))
    assert got["b"] == (5.0, None)


def test_kpis_omitted_for_empty_scope(spark):
    scoped = spark.createDataFrame([], "date DATE, symbol STRING, volume BIGINT, volatility DOUBLE, market_health DOUBLE")
    sent = spark.createDataFrame([(dt.date(2024, 1, 1), 50)], "date DATE, fear_greed INT")
    assert analytics.portfolio_kpis(scoped, sent).count() == 0
    assert analytics.sentiment_summary(sent.limit(0)).count() == 0
    assert analytics.kpi_tiles(analytics.portfolio_kpis(scoped, sent)).count() == 0
    one = spark.createDataFrame([(dt.date(2024, 1, 1), "A", None, None, 0.0)], scoped.schema)
    kpis = {r.kpi: r for r in analytics.portfolio_kpis(one, sent).collect()}
    assert set(kpis) == {"health", "volume", "sentiment"}
    assert kpis["volume"].value == 0.0 and kpis["volume"].delta_pct is None
    assert analytics.daily_volume(one).select(F.col("daily_volume")).first()[0] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorecard_presets_equal_one_scorecard_per_preset(spark, folder):
    import os

    from marketpulse.plans.refresh import landing_tables
    from tests.conftest import data_dir

    root = os.path.join(data_dir(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    combined = landing_tables(spark, root)["combined_metrics"].cache()
    got = analytics.scorecard_presets(combined)

    def key(r):
        return tuple("" if v is None else (round(v, 9) if isinstance(v, float) else str(v)) for v in r)

    expected = []
    for lookback in scope.LOOKBACK_PRESETS:
        scoped = scope.scoped_metrics(combined, None, lookback)
        for days in analytics.MOMENTUM_DAYS:
            card = analytics.asset_scorecard(scoped, days)
            tagged = card.select(
                F.lit(lookback).cast("int").alias("lookback_days"),
                F.lit(days).alias("momentum_days"),
                *card.columns,
            )
            expected += [key(r) for r in tagged.collect()]
    assert got.columns == ["lookback_days", "momentum_days"] + card.columns
    assert sorted(key(r) for r in got.collect()) == sorted(expected)
    assert len(expected) > 0
    combined.unpersist()


def test_late_bar_impact_reports_only_changed_rows(spark):
    from marketpulse.operators import quality

    landed = dt.datetime(2024, 3, 1, 12, 0)
    late = dt.datetime(2024, 3, 10, 12, 0)

    def bar(seq, symbol, day, close, at=landed):
        return (seq, symbol, "s1", dt.date(2024, 2, day), close, close, close, close, 100, at)

    rows = [bar(i, "AAA", d, 10.0 + d) for i, d in enumerate([1, 2, 3, 5, 6])]
    rows += [bar(10 + i, "BBB", d, 20.0 + d) for i, d in enumerate([1, 2, 3])]
    rows += [
        bar(100, "AAA", 4, 14.5, late),  # fills a gap: changes 4 and the returns of 5
        bar(101, "BBB", 2, 99.0, late),  # a later copy with a higher ingest_seq: dropped by dedup
        bar(-1, "BBB", 3, 23.5, late),  # a lower ingest_seq replaces the stored bar of the 3rd
    ]
    bars = spark.createDataFrame(rows, schemas.LANDED_BARS)
    got = {(r.symbol, r.date.day): r for r in quality.late_bar_impact(bars).collect()}
    assert sorted(got) == [("AAA", 4), ("AAA", 5), ("BBB", 3)]
    assert got[("AAA", 4)].change == "added" and got[("AAA", 4)].close_after == 14.5
    assert got[("AAA", 5)].change == "changed"
    assert got[("AAA", 5)].returns_before == pytest.approx(15.0 / 13.0 - 1)
    assert got[("AAA", 5)].returns_after == pytest.approx(15.0 / 14.5 - 1)
    assert got[("BBB", 3)].close_before == 23.0 and got[("BBB", 3)].close_after == 23.5
