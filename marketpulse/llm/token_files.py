"""Token ids of documents as Arrow files of equal-length sequences.

Each file holds record batches with two fixed-size-list columns: ``ids`` and ``mask``
(false behind the last token). Any sequence is reached without reading or copying the
others. A second file beside it lists the documents with their place in the first.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketpulse.llm import files
from marketpulse.llm.chunk_table import ChunkTable
from marketpulse.llm.text import slices
from marketpulse.llm.work import stored
from marketpulse.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
LENGTH = 2048
BATCH_SEQUENCES = 512
# Letters that lower-casing and composition change one by one, and signs behind them other than the apostrophe.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def _word_encoder(spec: dict) -> Callable[[list[str]], Iterator[bytes]]:
    """Packed ids of words, for a tokenizer that drops white space and marks word ends.

    Most words are letters with signs behind them. The letters are encoded together,
    without the general normaliser, and told apart by the marked ends.
    """
    whole = Tokenizer.from_str(json.dumps(spec))
    split = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
    letters = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "added_tokens": [], "pre_tokenizer": split}))
    suffix = spec["model"]["end_of_word_suffix"]
    is_end = np.zeros(whole.get_vocab_size(), bool)
    is_end[[i for piece, i in whole.get_vocab().items() if piece.endswith(suffix)]] = True

    def by_letters(words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 1000):
            ids = np.array(letters.encode(" ".join(words[at : at + 1000]), add_special_tokens=False).ids, np.uint32)
            begin = 0
            for end in np.flatnonzero(is_end[ids]) + 1:
                yield ids[begin:end].tobytes()
                begin = end

    def encode(new: list[str]) -> Iterator[bytes]:
        parts = [(m[1].lower(), m[2]) if (m := _PLAIN.fullmatch(word)) else ("", word) for word in new]
        plain = list({a for a, _ in parts if a})
        rest = list({b for _, b in parts})
        ids = dict(zip(plain, by_letters(plain), strict=True))
        others = {w: np.array(e.ids, np.uint32).tobytes() for w, e in zip(rest, whole.encode_batch_fast(rest, add_special_tokens=False))}
        return (ids.get(a, b"") + others[b] for a, b in parts)

    return encode


@lru_cache(maxsize=1)  # the tasks of a worker process share its table
def text_encoder(path: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to packed 32-bit ids, as the tokenizer file gives them without special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"].get("end_of_word_suffix"):
        table = ChunkTable(_word_encoder(spec))
        return lambda texts: table.join([(t or "").replace("\n", " ").split(" ") for t in texts])
    whole = Tokenizer.from_str(json.dumps(spec))
    return lambda texts: [np.array(e.ids, np.uint32).tobytes() for e in whole.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]


class _Sequences:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, uri: str, length: int, kind: np.dtype):
        self.length, self.kind, self.rest = length, kind, np.zeros(0, kind)
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.file = files.create(uri)
        self.writer = pa.ipc.new_file(self.file, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids.astype(self.kind)])
        size = self.length * BATCH_SEQUENCES
        whole = len(self.rest) // size * size
        for at in range(0, whole, size):
            self._write(self.rest[at : at + size], size)
        self.rest = self.rest[whole:].copy()

    def _write(self, ids: np.ndarray, n: int) -> None:
        padded = np.zeros(-(-n // self.length) * self.length, self.kind)
        padded[:n] = ids
        columns = [pa.array(padded), pa.array(np.arange(len(padded)) < n)]
        self.writer.write_batch(pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest, len(self.rest))
        self.writer.close()
        self.file.close()


def _written(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    encode, size = text_encoder(tokenizer), Tokenizer.from_file(tokenizer).get_vocab_size()
    shard = TaskContext.get().partitionId()
    uri = f"{folder}/{shard:06d}-{uuid.uuid4().hex}"  # a repeated task writes other files; the manifest names those that count
    out, ends, ids_of = None, 0, []
    for batch in batches:
        for part in slices(batch, 1):
            out = out or _Sequences(f"{uri}.arrow", length, np.dtype(np.uint16 if size <= 2**16 else np.uint32))
            packed = [ids + np.uint32(end_id).tobytes() for ids in encode(part.column(1).to_pylist())]
            out.add(np.frombuffer(b"".join(packed), np.uint32))
            counts = np.array([len(p) // 4 for p in packed])
            begin = ends + np.cumsum(counts) - counts
            ids_of.append(pa.table({"id": part.column(0), "begin": begin, "n": counts}))
            ends += int(counts.sum())
    if out:
        out.close()
        with files.create(f"{uri}-documents.arrow") as f, pa.ipc.new_file(f, ids_of[0].schema) as writer:
            for table in ids_of:
                writer.write_table(table)
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "uri": [uri], "n_tokens": [ends]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, in ascending order of ``id_col``.

    Returns the manifest, one row per file: shard (order of the files), uri (without its
    ending), n_tokens and start (tokens in all files before it). Null texts count as
    empty, null ids come first, repeated rows stay, and an empty table gives no file.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    manifest = ordered.mapInArrow(lambda it: _written(it, folder, tokenizer, end_id, length), "shard int, uri string, n_tokens long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return stored(manifest, "manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def documents_in(uri: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """(id, place in the file, token ids) of each document of a file, batch by batch."""
    with files.random_access(f"{uri}.arrow") as f, files.random_access(f"{uri}-documents.arrow") as g:
        tokens, listed = pa.ipc.open_file(f), pa.ipc.open_file(g)
        batches, held, first = iter(range(tokens.num_record_batches)), [], 0
        for k in range(listed.num_record_batches):
            for row in listed.get_batch(k).to_pylist():
                begin, end = row["begin"], row["begin"] + row["n"]
                while first + sum(map(len, held)) < end:
                    held.append(tokens.get_batch(next(batches)).column("ids").flatten().to_numpy())
                while first + len(held[0]) <= begin:
                    first += len(held.pop(0))
                ids = held[0] if len(held) == 1 else np.concatenate(held)
                yield row["id"], begin, ids[begin - first : end - first]


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            rows = [(name, shard["start"] + begin, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for name, begin, ids in documents_in(shard["uri"])]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token files, read them back and describe each document's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    manifest = write_token_files(docs, new_run_dir(spark, "tokens"), tokenizer, end_id=1)
    shards = manifest.select("uri", "start").repartition(max(1, manifest.count()))
    return shards.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
