"""Archives written, normalised and read back, against plain computation on the rows."""

import gzip

import pytest
import pyarrow as pa

from marketpulse.llm import warc

PAGES = [
    (1, "http://a.example/1", "<p>one</p>"), (5, "http://a.example/5", "<p>one</p>"), (3, None, "<p>one</p>"),
    (4, "http://b.example/", None), (2, "x\r\ny", ""), (6, "http://ü.example/", "ä\r\n\r\nWARC/1.1\r\n" * 9000), (None, "u", "<p>one</p>"), (7, "http://c.example/", "seven"),
]


@pytest.mark.parametrize("least", [0, 5])
def test_records_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, digest int")
    archives = warc.write_archives(pages, f"{tmp_path}/streams", least)
    found = warc.read_archives(warc.normalise_archives(archives, f"{tmp_path}/members")).collect()
    expected = []
    for page, _, html in PAGES:
        body = (html or "").encode()
        last = max(p for p, _, h in PAGES if p is not None and (h or "").encode() == body)
        revisits = page is not None and page != last and len(body) >= least
        expected.append((page, len(body), warc.digest(body), "revisit" if revisits else "response", last if revisits else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_members_are_found_by_index(tmp_path):
    records = [({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:x:{i}>"}, b"block %d" % i * i) for i in range(50)]
    with gzip.open(tmp_path / "one.gz", "wb") as f:
        f.write(b"".join(warc.record_bytes(*r) for r in records))
    assert warc.normalise_archive(f"{tmp_path}/one.gz", f"{tmp_path}/many.gz") == 50
    assert list(warc.indexed_records(f"{tmp_path}/many.gz")) == records
    with pa.ipc.open_file(tmp_path / "many.gz.index") as index:
        row = index.read_all().slice(7, 1).to_pylist()[0]
    member = (tmp_path / "many.gz").read_bytes()[row["offset"] :][: row["length"]]
    assert gzip.decompress(member) == warc.record_bytes(*records[7])


def test_damaged_and_empty_input(spark, tmp_path):
    (tmp_path / "bad.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"))
    with pytest.raises(ValueError, match="ends inside"):
        warc.normalise_archive(f"{tmp_path}/bad.gz", f"{tmp_path}/out.gz")
    none = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert warc.read_archives(warc.normalise_archives(none, f"{tmp_path}/none2")).count() == 0
