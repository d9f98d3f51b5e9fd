"""WARC archives: writing, normalising to one gzip member per record, and reading by index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm import files
from marketpulse.llm.text import slices
from marketpulse.llm.work import stored
from marketpulse.session import broadcast_if_small, new_run_dir

Record = tuple[dict[str, str], bytes]
_LEVEL = 1  # of compression: archives are written often and read seldom
_INDEX = pa.schema({"record_id": pa.string(), "type": pa.string(), "url": pa.string(), "offset": pa.int64(), "length": pa.int64()})


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> Record | None:
    """The next record of an inflated archive, or None at its end."""
    version = stream.readline()
    while version == b"\r\n":
        version = stream.readline()
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    length = int(headers.pop("Content-Length"))
    block = stream.read(length)
    if len(block) != length:
        raise ValueError("the archive ends inside a record")
    return headers, block


def _page_record(page_id: int, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    payload = (html or "").encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record_bytes(headers, http + (payload if refers_to is None else b""))


def _archived(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    uri, file, pack = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(_LEVEL, wbits=31)
    for batch in batches:
        for part in slices(batch, 2):
            file = file or files.create(uri)
            for row in zip(*(c.to_pylist() for c in part.columns)):
                file.write(pack.compress(_page_record(*row)))
    if file:
        file.write(pack.flush())
        file.close()
        yield pa.RecordBatch.from_pydict({"uri": [uri]})


def write_archives(pages: DataFrame, folder: str, revisit_min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives that are one gzip stream each; returns their uris.

    Of pages with equal payloads of ``revisit_min_bytes`` or more, the one with the largest
    page_id is written as a response and the others as revisits that refer to it. Null html
    is an empty payload; pages without an id are responses; repeated rows are all written.
    """
    payload = F.coalesce("html", F.lit(""))
    known = stored(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "digests")
    known = known.where(F.col("size") >= revisit_min_bytes)
    kept = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    revisits = broadcast_if_small(stored(revisits, "revisits"))
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    return stored(rows.mapInArrow(lambda it: _archived(it, folder), "uri string"), "archives")


def normalise_archive(source: str, target: str) -> int:
    """Rewrite every record of a gzipped archive as its own gzip member, with an index beside it.

    The source is inflated once, as a stream. ``target``.index is an Arrow file with the id,
    type, url, offset and length of each member. Returns the number of records.
    """
    rows, at = [], 0
    with files.random_access(source) as f, files.create(target) as out:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=f), 1 << 20)
        while record := read_record(stream):
            headers, block = record
            member = gzip.compress(record_bytes(headers, block), _LEVEL, mtime=0)
            out.write(member)
            rows.append((headers["WARC-Record-ID"], headers["WARC-Type"], headers.get("WARC-Target-URI"), at, len(member)))
            at += len(member)
    columns = zip(*rows) if rows else [()] * 5
    with files.create(f"{target}.index") as f, pa.ipc.new_file(f, _INDEX) as writer:
        writer.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, _INDEX.types)], schema=_INDEX), max_chunksize=10_000)
    return len(rows)


def _normalised(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column(0).to_pylist():
            target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            n = normalise_archive(source, target)
            yield pa.RecordBatch.from_pydict({"uri": [target], "n_records": [n]})


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive named in the column uri; returns uri and n_records of the new ones."""
    spread = archives.select("uri").repartition(max(1, archives.count()))
    return stored(spread.mapInArrow(lambda it: _normalised(it, folder), "uri string, n_records long"), "normalised")


def indexed_records(uri: str) -> Iterator[Record]:
    """The records of a normalised archive, each read at the place its index gives."""
    with files.random_access(uri) as f, files.random_access(f"{uri}.index") as g:
        index = pa.ipc.open_file(g)
        for k in range(index.num_record_batches):
            for row in index.get_batch(k).to_pylist():
                f.seek(row["offset"])
                yield read_record(io.BytesIO(gzip.decompress(f.read(row["length"]))))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:None>" else None
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            rows = []
            for headers, block in indexed_records(uri):
                http, _, payload = block.partition(b"\r\n\r\n")
                size, kind = int(http.rpartition(b":")[2]), headers["WARC-Type"]
                named = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and (len(payload), digest(payload)) != (size, named):
                    raise ValueError(f"{uri}: the payload of {headers['WARC-Record-ID']} is damaged")
                rows.append((number(headers["WARC-Record-ID"]), size, named, kind, number(headers.get("WARC-Refers-To"))))
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives: its page, size and digest of the full payload, type and original."""
    spread = archives.select("uri").repartition(max(1, archives.count()))
    return spread.mapInArrow(_described, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table, normalise the archives and read every record back by index."""
    folder = new_run_dir(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{folder}/streams")
    return read_archives(normalise_archives(archives, f"{folder}/members"))
