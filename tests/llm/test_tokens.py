"""Token ids from the chunk tables against the tokenizer libraries on whole texts."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketpulse.llm import chunk_table, sentencepiece_codec, token_files

TEXTS = [
    "Plain words, and more words.", None, "", " ", "   ", "a", "  two  spaces   between ", "tab\tand\nlines\r\n\x0b\x0c end\n",
    "It's what they'll say: 'tis DON'T 'S", "12345 6 a1b2c3 x_y-z", "ÄÖÜ ß éè Ñandú ÿ µ ª × ÷", "é ́x ñ İstanbul ΣΑΣ ǅ",
    "marker ▁ inside▁word ▁▁", "emoji 😀👩‍👩‍👧 日本語 テキスト  nbsp em　", "<|endoftext|> a<|startoftext|>b <s> </s> <unk>",
    "\x00\x01\x1c\x1d \x85   ﻿", "x" * 3000, "word " * 3000, "...!!! ,,, ''' \"\"\"", "(a) [b] {c} a.b.c a,b",
] + ["Plain words, and more words."] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, ids string")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_sentencepiece_equals_library(docs):
    model = path(sentencepiece_codec.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        ids = library.encode(TEXTS[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids)), TEXTS[row.doc_id]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(docs, tmp_path, name):
    library = Tokenizer.from_file(path(name))
    manifest = token_files.write_token_files(docs, str(tmp_path), path(name), end_id=1, length=64).collect()
    start = 0
    found = []
    for shard in sorted(manifest, key=lambda r: r.shard):
        for doc_id, begin, ids in token_files.documents_in(shard.uri):
            assert shard.start + begin == start
            assert ids.tolist() == [*library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 1], TEXTS[doc_id]
            start += len(ids)
            found.append(doc_id)
    assert found == list(range(len(TEXTS)))


def test_document_tokens_of_tables(spark, tmp_path):
    spark.createDataFrame([(3, "b"), (1, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = token_files.document_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert (one.doc_id, one.start, one.n_tokens, one.ids_crc32) == (1, 0, 1, zlib.crc32(np.uint32(1).tobytes()))
    assert (two.doc_id, two.start) == (3, 1)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_files.document_tokens(spark, f"{tmp_path}/none").count() == 0


def test_chunk_table_starts_anew():
    table = chunk_table.ChunkTable(lambda new: [w.encode() for w in new], most_chars=3)
    assert [table.join([["ab", "cd"], []]), table.join([["cd", "e"]])] == [[b"abcd", b""], [b"cde"]]
