"""SentencePiece encoding and decoding of whole documents.

In the models accepted here no piece holds a white space marker behind another
character. A text therefore falls into chunks, each a run of markers and the word behind
it, that are segmented independently: each worker segments a distinct chunk once and
joins the ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.llm.chunk_table import ChunkTable
from marketpulse.llm.text import slices

MODEL = "piece_bpe_32k.model"
_CHUNK = re.compile(" +[^ ]*")


def _load(model: str) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    crossing = [p for p in pieces if re.search("[^▁]▁", p)]
    if crossing or processor.encode("a  b ") == processor.encode("a b"):
        raise ValueError(f"{model}: pieces cross white space, or white space is dropped: {crossing[:3]}")
    return processor


def chunks(text: str | None) -> list[str]:
    """The chunks of a text behind the marker that SentencePiece puts before it; none for an empty text."""
    return _CHUNK.findall(" " + text.replace("▁", " ")) if text else []


@lru_cache(maxsize=1)  # the tasks of a worker process share its table
def _table(model: str) -> ChunkTable:
    processor = _load(model)
    lead = len(processor.encode("a"))

    def encode(new: list[str]) -> Iterator[bytes]:
        for ids in processor.encode(["a" + chunk for chunk in new], num_threads=1):
            yield np.array(ids[lead:], np.int32).tobytes()

    return ChunkTable(encode, most_chars=1_000_000)


def _encoded(batches: Iterator[pa.RecordBatch], model: str, at: int) -> Iterator[pa.RecordBatch]:
    table = _table(model)
    for batch in batches:
        for part in slices(batch, at):
            ids = table.join([chunks(t) for t in part.column(at).to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], model: str, at: int) -> Iterator[pa.RecordBatch]:
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    for batch in batches:
        for row in range(0, len(batch), 100):
            part = batch.slice(row, 100)
            texts = [processor.decode(ids or []) for ids in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


def encode(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ids: the token ids of the whole text, as the library gives them.

    Begin and end ids are not added. Null and empty texts have no ids; repeated rows
    stay. A column ``ids`` of the input is replaced.
    """
    docs = docs.drop("ids")
    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    at = docs.columns.index(text_col)
    return docs.mapInArrow(lambda it: _encoded(it, model, at), schema)


def decode(encoded: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column decoded, the text of ``ids_col``; null ids give an empty text."""
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])
    at = encoded.columns.index(ids_col)
    return encoded.mapInArrow(lambda it: _decoded(it, model, at), schema)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, model).drop("text"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
