"""The month-split store: a merge rewrites only the months it changes and ends where a full refresh ends."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpulse import schemas
from marketpulse.operators.analytics import daily_rollup
from marketpulse.operators.scope import scoped_metrics
from marketpulse.plans import incremental, refresh
from marketpulse.plans.refresh import build_tables
from marketpulse.session import new_run_dir

LANDED = dt.datetime(2024, 5, 1, 12, 0)


def _bar(seq, symbol, day, close, volume=100, source="s1"):
    return (seq, symbol, source, day, close, close, close, close, volume, LANDED)


def _days(start, n):
    return [start + dt.timedelta(days=i) for i in range(n)]


def _first_batch():
    rows = []
    seq = 0
    for symbol, base in [("AAA", 10.0), ("BBB", 50.0)]:
        for i, day in enumerate(_days(dt.date(2024, 1, 20), 60)):
            if symbol == "AAA" and day == dt.date(2024, 2, 10):
                continue  # lands late, in the second batch
            seq += 1
            close = None if (symbol == "BBB" and i == 30) else base + (i % 5) - 2
            rows.append(_bar(seq, symbol, day, close, 100 + i))
    # A second source repeats one key with a later ingest_seq; the first copy is kept.
    rows.append(_bar(10_000, "AAA", dt.date(2024, 1, 25), 99.0, source="s2"))
    return rows


def _second_batch():
    return [
        _bar(20_000, "AAA", dt.date(2024, 2, 10), 12.5),
        # A lower ingest_seq than the stored bar replaces it.
        _bar(-1, "BBB", dt.date(2024, 3, 5), 47.0, source="s2"),
        _bar(20_001, "BBB", dt.date(2024, 4, 2), 51.0),
    ]


def _sentiment(spark, changed=False):
    rows = [(d, 40 + d.day % 20) for d in _days(dt.date(2024, 1, 20), 75)]
    if changed:
        rows[0] = (rows[0][0], 5)
    rows.append((dt.date(2024, 2, 1), 77))  # a second score for one day
    return spark.createDataFrame(rows, schemas.SENTIMENT_INDEX)


def _rows(df):
    return sorted(tuple("" if v is None else (round(v, 9) if isinstance(v, float) else str(v)) for v in r) for r in df.collect())


def test_merge_rewrites_only_changed_months(spark):
    store = incremental.TableStore(spark, new_run_dir(spark, "month-store"))
    first = spark.createDataFrame(_first_batch(), schemas.LANDED_BARS)
    v1 = incremental.merge_bars(store, first, _sentiment(spark), 1, None)
    assert [m for m, _ in v1.prices] == [202401, 202402, 202403]

    second = spark.createDataFrame(_second_batch(), schemas.LANDED_BARS)
    v2 = incremental.merge_bars(store, second, _sentiment(spark, changed=True), 2, None)
    old, new = dict(v1.prices), dict(v2.prices)
    assert sorted(new) == [202401, 202402, 202403, 202404]
    assert new[202401] == old[202401]
    assert all(new[m] != old[m] for m in (202402, 202403))
    assert dict(v2.bars)[202401] == dict(v1.bars)[202401]
    # Only the price rows hold the values of the bars, also in months that a merge wrote.
    assert all(set(spark.read.parquet(path).columns) == {"ingest_seq", "symbol", "date"} for v in (v1, v2) for _, path in v.bars)
    # The changed score of 2024-01-20 rewrites January's combined rows only for that reason.
    assert dict(v2.combined)[202401] != dict(v1.combined)[202401]

    bars = first.unionByName(second)
    full = build_tables(bars, _sentiment(spark, changed=True))
    tables = store.tables()
    assert _rows(tables["price_data"]) == _rows(full["price_data"])
    assert _rows(tables["combined_metrics"]) == _rows(full["combined_metrics"])
    assert store.current() == v2


def test_merge_of_nothing_new_commits_nothing(spark):
    store = incremental.TableStore(spark, new_run_dir(spark, "month-store-idle"))
    first = spark.createDataFrame(_first_batch(), schemas.LANDED_BARS)
    v1 = incremental.merge_bars(store, first, _sentiment(spark), 1, None)
    # Replaying bars already stored, with the same scores, changes no row.
    assert incremental.merge_bars(store, first, _sentiment(spark), 2, None) is None
    assert store.current() == v1


def test_warmup_reaches_back_past_a_gap(spark):
    # A symbol with months of silence before its late bar takes its warm-up from older months.
    rows = [_bar(i + 1, "CCC", d, 20.0 + i) for i, d in enumerate(_days(dt.date(2023, 6, 1), 10))]
    rows += [_bar(100, "CCC", dt.date(2024, 3, 1), 30.0)]
    store = incremental.TableStore(spark, new_run_dir(spark, "month-store-gap"))
    first = spark.createDataFrame(rows, schemas.LANDED_BARS)
    incremental.merge_bars(store, first, _sentiment(spark), 1, None)
    late = spark.createDataFrame([_bar(200, "CCC", dt.date(2024, 3, 4), 33.0)], schemas.LANDED_BARS)
    incremental.merge_bars(store, late, _sentiment(spark), 2, None)
    full = build_tables(first.unionByName(late), _sentiment(spark))
    assert _rows(store.tables()["price_data"]) == _rows(full["price_data"])
    newest = [r for r in store.tables()["price_data"].collect() if r.date == dt.date(2024, 3, 4)][0]
    assert newest.volatility is not None

    # With nothing stored in the months before the new bar, the warm-up comes from the old months alone.
    old_only = spark.createDataFrame(rows[:-1], schemas.LANDED_BARS)
    store = incremental.TableStore(spark, new_run_dir(spark, "month-store-far"))
    incremental.merge_bars(store, old_only, _sentiment(spark), 1, None)
    incremental.merge_bars(store, late, _sentiment(spark), 2, None)
    full = build_tables(old_only.unionByName(late), _sentiment(spark))
    assert _rows(store.tables()["price_data"]) == _rows(full["price_data"])


def test_warmup_across_a_year_boundary(spark):
    # New bars in January take their warm-up from the December before.
    rows = [_bar(i + 1, "DDD", d, 40.0 + (i % 3)) for i, d in enumerate(_days(dt.date(2023, 11, 20), 42))]
    store = incremental.TableStore(spark, new_run_dir(spark, "month-store-year"))
    first = spark.createDataFrame(rows, schemas.LANDED_BARS)
    v1 = incremental.merge_bars(store, first, _sentiment(spark), 1, None)
    assert [m for m, _ in v1.prices] == [202311, 202312]
    new = [_bar(500, "DDD", dt.date(2024, 1, 2), 41.5), _bar(501, "DDD", dt.date(2024, 1, 3), 42.5)]
    second = spark.createDataFrame(new, schemas.LANDED_BARS)
    v2 = incremental.merge_bars(store, second, _sentiment(spark), 2, None)
    assert dict(v2.prices)[202312] == dict(v1.prices)[202312]
    full = build_tables(first.unionByName(second), _sentiment(spark))
    assert _rows(store.tables()["price_data"]) == _rows(full["price_data"])
    assert _rows(store.tables()["combined_metrics"]) == _rows(full["combined_metrics"])


def test_added_symbol_brings_its_history_and_an_empty_feed_changes_nothing(spark):
    root = new_run_dir(spark, "watchlist-store")
    bars = spark.createDataFrame(_first_batch(), schemas.LANDED_BARS)
    configured = lambda *names: spark.createDataFrame([(n, None, None) for n in names], schemas.WATCHLIST)
    feed = _sentiment(spark)
    incremental.incremental_refresh(spark, bars, configured("AAA"), feed, root)
    tables = incremental.incremental_refresh(spark, bars, configured("AAA", "BBB"), feed, root)
    expected = build_tables(bars, feed)["combined_metrics"]
    assert _rows(tables["combined_metrics"].select(*expected.columns)) == _rows(expected)
    with pytest.raises(refresh.EmptyRefreshError):
        incremental.incremental_refresh(spark, bars, configured("AAA", "BBB"), feed.limit(0), root)
    kept = incremental.TableStore(spark, root).tables()["combined_metrics"]
    assert _rows(kept.select(*expected.columns)) == _rows(expected)


def _land(spark, root, rows):
    # Made-up landing folder; the feed page holds one score.
    page = '{"data": [{"value": "40", "timestamp": "1705708800"}]}'
    tables = {
        "price_bars": spark.createDataFrame(rows, schemas.LANDED_BARS),
        "watchlist": spark.createDataFrame([("AAA", None, 1), ("BBB", None, None)], schemas.WATCHLIST),
        "sentiment_pages": spark.createDataFrame([(1, LANDED, page)], schemas.SENTIMENT_PAGES),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_reports_read_the_tables_of_their_own_landing(spark, tmp_path):
    one, two, out = (f"{tmp_path}/{n}" for n in ("one", "two", "out"))
    _land(spark, one, _first_batch()[:10])
    _land(spark, two, _first_batch()[:30])
    refresh.refresh_from_landing(spark, one, out)
    refresh.refresh_from_landing(spark, two, out)
    assert refresh.refreshed_tables(spark, one)["price_data"].count() == 10
    _land(spark, one, _first_batch()[1:11])
    first = refresh.refreshed_tables(spark, one)["price_data"].agg({"date": "min"}).first()[0]
    assert first == dt.date(2024, 1, 21)
    _land(spark, one, [])
    assert {n: t.count() for n, t in refresh.refreshed_tables(spark, one).items()} == dict.fromkeys(
        ("price_data", "sentiment_index", "combined_metrics"), 0
    )


def test_a_late_bar_rewrites_only_the_rows_that_depend_on_it(spark):
    # Made-up bars from January to June; closes and volumes are missing from 15 February to 10 March.
    days = _days(dt.date(2024, 1, 1), 180)
    gap = (dt.date(2024, 2, 15), dt.date(2024, 3, 10))
    rows = [_bar(i + 1, s, d, None if gap[0] <= d <= gap[1] else 10.0 + i % 7, None if gap[0] <= d <= gap[1] else 100 + i % 5) for s in ("AAA", "BBB") for i, d in enumerate(days) if d != dt.date(2024, 2, 20)]
    store = incremental.TableStore(spark, new_run_dir(spark, "bounded-store"))
    first = spark.createDataFrame(rows, schemas.LANDED_BARS)
    v1 = incremental.merge_bars(store, first, _sentiment(spark))
    late = spark.createDataFrame([_bar(900, "AAA", dt.date(2024, 2, 20), 55.0), _bar(901, "AAA", dt.date(2024, 7, 1), 12.0)], schemas.LANDED_BARS)
    v2 = incremental.merge_bars(store, late, _sentiment(spark))
    changed = {m for m, path in v2.prices if dict(v1.prices).get(m) != path}
    assert changed == {202402, 202403, 202407}
    full = build_tables(first.unionByName(late), _sentiment(spark))
    assert all(_rows(store.tables()[name]) == _rows(full[name]) for name in full)
    assert _rows(store.daily()) == _rows(daily_rollup(full["combined_metrics"]))
    for symbols, months in ((None, {"202406", "202407"}), (["BBB"], {"202405", "202406"})):
        scope = store.recent_metrics(symbols, 30)
        assert {path.split("_month=")[1][:6] for path in scope.inputFiles()} == months
        assert _rows(scope) == _rows(scoped_metrics(full["combined_metrics"], symbols, 30))
    assert store.recent_metrics(["none"], 30).count() == 0


def test_dropped_symbols_disappear_and_old_months_are_removed(spark):
    root = new_run_dir(spark, "dropping-store")
    bars = spark.createDataFrame(_first_batch(), schemas.LANDED_BARS)
    configured = lambda *names: spark.createDataFrame([(n, None, None) for n in names], schemas.WATCHLIST)
    feed = _sentiment(spark)
    incremental.incremental_refresh(spark, bars, configured("AAA", "BBB", "never delivered"), feed, root)
    store = incremental.TableStore(spark, root)
    first = store.current()
    assert store.symbols(first).count() == 3
    tables = incremental.incremental_refresh(spark, bars, configured("BBB", "never delivered"), feed, root)
    expected = build_tables(bars.where("symbol = 'BBB'"), feed)
    assert all(_rows(tables[name]) == _rows(expected[name]) for name in expected)
    assert _rows(store.daily()) == _rows(daily_rollup(expected["combined_metrics"]))
    with pytest.raises(refresh.EmptyRefreshError):
        incremental.incremental_refresh(spark, bars, configured("never delivered"), feed, root)
    second = store.current()
    assert store.remove_outdated(1) == []  # written by another object, so not for this one to delete
    late = spark.createDataFrame([_bar(900, "BBB", dt.date(2024, 3, 20), 3.0)], schemas.LANDED_BARS)
    v3 = incremental.merge_bars(store, late, feed)
    again = spark.createDataFrame([_bar(901, "BBB", dt.date(2024, 3, 21), 4.0)], schemas.LANDED_BARS)
    v4 = incremental.merge_bars(store, again, feed)
    assert store.remove_outdated(2) == []
    removed = store.remove_outdated(1)
    assert set(removed) == {dict(parts)[202403] for parts in (v3.bars, v3.prices, v3.combined)}
    assert second.prices[0] in v4.prices and store.tables()["price_data"].count() == 62


def test_journal_of_applied_and_failed_runs(spark):
    root = new_run_dir(spark, "journal-store")
    bars = spark.createDataFrame(_first_batch(), schemas.LANDED_BARS)
    watchlist = spark.createDataFrame([("AAA", None, None)], schemas.WATCHLIST)
    # Made-up feed pages: a whole one, one cut off, one without entries, and one with another score.
    entry = '{"data": [{"value": "%d", "timestamp": "1706140800"}]}'
    bodies = [entry % 40, (entry % 50)[:-3], '{"data": []}', entry % 60]
    applied = []
    for i, body in enumerate(bodies + bodies[-1:]):
        pages = spark.createDataFrame([(i, LANDED, body)], schemas.SENTIMENT_PAGES)
        applied.append(incremental.recorded_refresh(spark, bars, watchlist, pages, root, 1000 * min(i, 3)))
    assert applied == [True, False, False, True, True]
    runs = incremental.TableStore(spark, root).runs()
    assert [r.run_at_micros for r in runs] == [0, 1000, 2000, 3000] and runs[1].reason.startswith("sentiment feed")
    history = incremental.daily_history(spark, root).where("date = '2024-01-25'").orderBy("run_at").collect()
    assert [(r.applied, r.fear_greed) for r in history] == [(True, 40.0), (False, 40.0), (False, 40.0), (True, 60.0)]


@pytest.mark.parametrize("limits", [{}, {"MONTH_FILES": 0}, {"BROADCAST_MAX_ROWS": 0}])
def test_a_merge_shuffles_only_the_bars_it_adds(spark, monkeypatch, limits):
    """Stored bars are written where they were read, but for months of many files or many replaced rows."""
    for name, value in limits.items():
        monkeypatch.setattr(incremental, name, value)
    store = incremental.TableStore(spark, new_run_dir(spark, "store"))
    first, second = (spark.createDataFrame(rows, schemas.LANDED_BARS) for rows in (_first_batch(), _second_batch()))
    incremental.merge_bars(store, first, _sentiment(spark))
    shuffled, write = {}, store.write_months

    def counted(df, version, table, in_place=None):
        shuffled[table] = df.count() if df is not None else 0
        return write(df, version, table, in_place)

    monkeypatch.setattr(store, "write_months", counted)
    commit = incremental.merge_bars(store, second, _sentiment(spark))
    assert shuffled["combined_metrics"] == 0
    assert (shuffled["bars"] == len(_second_batch())) == (not limits)
    expected = build_tables(first.unionByName(second), _sentiment(spark))
    for name, df in store.tables(commit).items():
        assert _rows(df) == _rows(expected[name])


def test_a_large_merge_keeps_its_broadcast_sides_small(spark, monkeypatch):
    """Symbols and replaced bars count by themselves, so that many new bars do not make stored rows move for a join."""
    store = incremental.TableStore(spark, new_run_dir(spark, "large-merge"))
    first = spark.createDataFrame(_first_batch(), schemas.LANDED_BARS)
    incremental.merge_bars(store, first, _sentiment(spark))
    # Made-up bars: 60 new days of two symbols and one that replaces a stored bar.
    rows = [_bar(30_000 + 2 * i + k, s, day, 20.0 + i % 6) for i, day in enumerate(_days(dt.date(2024, 3, 20), 60)) for k, s in enumerate(("AAA", "BBB"))]
    second = spark.createDataFrame(rows + [_bar(-1, "BBB", dt.date(2024, 3, 5), 47.0)], schemas.LANDED_BARS)
    sizes, broadcast = [], incremental.broadcast_if_small

    def sized(df, rows=None):
        sizes.append(df.count() if rows is None else rows)
        return broadcast(df, rows=rows)

    monkeypatch.setattr(incremental, "broadcast_if_small", sized)
    commit = incremental.merge_bars(store, second, _sentiment(spark))
    assert [n for n in sizes if n > 20] == [121]  # the keys that are looked up in the stored months
    expected = build_tables(first.unionByName(second), _sentiment(spark))
    for name, df in store.tables(commit).items():
        assert _rows(df) == _rows(expected[name])


def test_filled_values_are_stored_only_where_a_row_has_none(spark):
    store = incremental.TableStore(spark, new_run_dir(spark, "filled"))
    for rows in (_first_batch(), _second_batch()):
        commit = incremental.merge_bars(store, spark.createDataFrame(rows, schemas.LANDED_BARS), _sentiment(spark))
    stored = spark.read.parquet(*[path for _, path in commit.prices])
    assert stored.where("close IS NULL AND _close_ff IS NOT NULL").count() == 1
    assert stored.where("close IS NOT NULL AND _close_ff IS NOT NULL OR volume IS NOT NULL AND _volume_ff IS NOT NULL").isEmpty()


def test_daily_rollup_counts_symbols_by_price_rows(spark):
    bars = spark.createDataFrame(_first_batch(), schemas.LANDED_BARS)
    tables = build_tables(bars, _sentiment(spark))  # one day has two scores, so two rows per symbol
    days = daily_rollup(tables["combined_metrics"], tables["price_data"])
    assert _rows(days) == _rows(daily_rollup(tables["combined_metrics"]))
    assert days.where("rows = 4 AND symbols = 2").count() == 1
