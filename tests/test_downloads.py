"""Downloaded frames: headers of one and two levels, damaged frames, and the refresh from them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketpulse import schemas
from marketpulse.plans.refresh import EmptyRefreshError, build_tables, refresh_from_downloads

# Made-up frames; the prices mean nothing.
FRAMES = {
    "AAA": "Date,Close,High,Low,Open,Volume\n,AAA,AAA,AAA,AAA,AAA\n2024-01-01,10.5,11,9,10,100\n2024-01-02,,12,10,,\n2024-01-01,99,99,99,99,99\n",
    "aaa ": '\ufeffVolume,Note,Open,Low,High,Close,Date\r\n7.0,"a, ""b""",1,1,1,NaN,2024-01-03 00:00:00\r\n\r\n',
    "007": "Date,Close,High,Low,Open,Volume\n2019-12-31,1,1,1,1,1\n2024-01-01,2,2,2,2,2\n",
    "file": 'Date,Close,High,Low,Open,Volume\n,"B,""1""",x,x,x,x\n2024-01-01,3,3,3,3,3\n',
    "only-header": "Date,Close,High,Low,Open,Volume\n,E,E,E,E,E\n",
    "nothing": "",
    "no-header": "2024-01-01,1,1,1,1,1\n",
    "no-close": "Date,High,Low,Open,Volume\n2024-01-01,1,1,1,1\n",
    "bad-date": "Date,Close,High,Low,Open,Volume\n2024-01-01,1,1,1,1,1\n2024-13-01,1,1,1,1,1\n",
    "bad-number": "Date,Close,High,Low,Open,Volume\n2024-01-01,1,1,1,1,many\n",
}


def _write(folder, frames):
    for symbol, text in frames.items():
        os.makedirs(f"{folder}/symbol={symbol}")
        with open(f"{folder}/symbol={symbol}/bars.csv", "w", newline="") as f:
            f.write(text)
    return str(folder)


def test_refresh_keeps_the_first_row_of_a_date(spark, tmp_path):
    one, two = _write(tmp_path / "one", FRAMES), _write(tmp_path / "two", {"AAA": FRAMES["AAA"].replace("10.5", "77").replace("2024-01-02", "2024-01-04")})
    feed = spark.createDataFrame([(dt.date(2024, 1, 1), 40)], schemas.SENTIMENT_INDEX)
    result = refresh_from_downloads(spark, [one, two], feed, str(tmp_path / "out"))
    bars = [
        (dt.date(2024, 1, 1), "007", 2.0, 2.0, 2.0, 2.0, 2), (dt.date(2024, 1, 1), "AAA", 10.0, 11.0, 9.0, 10.5, 100), (dt.date(2024, 1, 2), "AAA", None, 12.0, 10.0, None, None),
        (dt.date(2024, 1, 4), "AAA", None, 12.0, 10.0, None, None), (dt.date(2024, 1, 1), 'B,"1"', 3.0, 3.0, 3.0, 3.0, 3), (dt.date(2024, 1, 3), "aaa ", 1.0, 1.0, 1.0, None, 7),
    ]
    schema = "date date, symbol string, open double, high double, low double, close double, volume long"
    expected = build_tables(spark.createDataFrame(bars, schema).selectExpr("*", "0 AS ingest_seq"), feed)
    for name, table in result.refresh.tables.items():
        assert sorted(map(str, table.collect())) == sorted(map(str, expected[name].collect()))
    assert result.frames.count() == len(FRAMES) + 1


def test_without_a_usable_row_nothing_is_written(spark, tmp_path):
    folder = _write(tmp_path / "in", {s: FRAMES[s] for s in ("nothing", "only-header", "bad-date")})
    feed = spark.createDataFrame([(dt.date(2024, 1, 1), 40)], schemas.SENTIMENT_INDEX)
    with pytest.raises(EmptyRefreshError):
        refresh_from_downloads(spark, [folder], feed, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
