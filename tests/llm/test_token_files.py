from zlib import crc32

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from salesfloor.llm import bpe, token_files
from salesfloor.session import work_dir


@pytest.mark.parametrize("top", [1, 2, 300, 49_152, 2**31, 2**60 - 1, 2**60 + 5, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 59, 4096, 4097, 20_000])
def test_packing_round_trip(top, size):
    rng = np.random.default_rng(size)
    ids = (rng.random(size) ** 6 * top).astype(np.uint64)
    if size:
        ids[rng.integers(0, size, 3)] = top
        ids[size // 2 : size // 2 + 200] = 0
    words, offsets, escapes = token_files.pack(ids)
    assert np.array_equal(token_files.unpack(words, offsets, escapes, size), ids)
    assert len(escapes) == (ids >= 2**60 - 64).sum() or top < 2**59 and not len(escapes)
    if size == 20_000:  # a block in the middle, without the others
        some = token_files.unpack(words[offsets[2] : offsets[3]], offsets[2:3] - offsets[2], escapes, 4096)
        assert np.array_equal(some, ids[8192:12_288])


def test_small_ids_take_few_words():
    words, _, _ = token_files.pack(np.full(4096, 1000))
    assert len(words) == -(-4096 // 6)


@pytest.mark.parametrize("row_ids", [500, 1 << 20])
def test_files_hold_the_tokens_in_order(spark, docs, texts, monkeypatch, row_ids):
    monkeypatch.setattr(token_files, "ROW_IDS", row_ids)
    monkeypatch.setattr(token_files, "pieces", lambda texts: bpe.pieces(texts, 3000))
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    folder = work_dir(spark, "test-tokens")
    token_files.write_tokens(docs, bpe.vocabulary_path(), folder)
    read = {r["doc_id"]: r for r in token_files.read_tokens(spark, folder).collect()}
    sums = {r["doc_id"]: r for r in token_files.read_checksums(spark, folder).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (read[i]["start"], read[i]["n_tokens"], read[i]["token_ids"]) == (start, len(ids), ids)
        assert sums[i]["ids_crc32"] == crc32(np.array(ids, "<u4").tobytes()) and sums[i]["start"] == start
        start += len(ids)
    assert len(read) == len(texts)


def test_odd_tables(spark, no_docs):
    folder = work_dir(spark, "test-tokens")
    token_files.write_tokens(no_docs, bpe.vocabulary_path(), folder)
    assert token_files.read_tokens(spark, folder).count() == 0
    rows = [(None, "b"), ("x", "a"), ("x", None), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("words", F.lit(1)).coalesce(1)
    folder = work_dir(spark, "test-tokens")
    token_files.write_tokens(docs, bpe.vocabulary_path(), folder)
    read = token_files.read_tokens(spark, folder).orderBy("start").collect()
    assert [(r["doc_id"], r["n_tokens"]) for r in read] == [(None, 2), (None, 3), ("x", 2), ("x", 1)]
