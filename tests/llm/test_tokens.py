import cProfile
import random
import tracemalloc

import pyarrow as pa
import pytest
import tokenizers

from salesfloor.llm import bpe, token_counts
from salesfloor.llm.common import pieces
from salesfloor.session import work_dir


@pytest.fixture(scope="module")
def library():
    found = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    found.no_truncation()
    found.no_padding()
    return found


def test_encoding_equals_the_library(docs, texts, library):
    path = bpe.vocabulary_path()
    encoded = docs.select("doc_id", bpe.encode(docs["text"], path).alias("ids"))
    rows = encoded.select("*", bpe.decode(encoded["ids"], path).alias("text")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_words_are_forgotten_in_time(texts, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 20_000)
    encoder = bpe.Encoder(bpe.vocabulary_path())
    for text in filter(None, texts):
        assert encoder.encode([text]).to_pylist() == [library.encode(text, add_special_tokens=False).ids]


def test_two_million_different_words_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 20 << 20)
    encoder = bpe.Encoder(bpe.vocabulary_path())
    tracemalloc.start()
    for start in range(0, 2_000_000, 20_000):
        encoder.count([" ".join(f"w{i}" for i in range(start, start + 20_000))])
        assert encoder.chunks.size + encoder.words.size < (20 << 20) + 20_000 * 2 * 300
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 60 << 20


def test_new_words_are_encoded_in_arrays(library):
    """Texts in which every other word is new take few Python calls, not some for each word."""
    rng = random.Random(11)
    new_word = lambda: "".join(rng.choices(["th", "er", "on", "an", "re", "he", "in", "ed"], k=8))
    texts = [" ".join(f"the {new_word()}, of {new_word()}" for _ in range(500)) for _ in range(50)]
    encoder = bpe.Encoder(bpe.vocabulary_path())
    profile = cProfile.Profile()
    found = profile.runcall(encoder.encode, texts)
    assert found.to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert sum(entry.callcount for entry in profile.getstats()) < 10_000


def test_decoding_of_nulls_and_empty_rows(spark):
    rows = spark.createDataFrame([(None,), ([],), ([5],), (None,)], "ids array<int>").coalesce(1)
    token = bpe.token_strings(bpe.vocabulary_path())[5].as_py()
    decoded = rows.select(bpe.decode(rows["ids"], bpe.vocabulary_path())).collect()
    assert [r[0] for r in decoded] == ["", "", token, ""]


def test_texts_are_cut_into_pieces_of_limited_size(texts):
    for limit in (1, 1000, 1 << 20):
        found = list(pieces(pa.array(texts), limit))
        assert [t for piece in found for t in piece] == [t or "" for t in texts]
        assert all(len("".join(piece[:-1]).encode()) <= limit for piece in found)


def test_neighbour_check_equals_merging(library):
    encoder = bpe.Encoder(bpe.vocabulary_path())
    tokens = encoder.tokens.to_pylist()
    left = [i for i, t in enumerate(tokens[:3000]) if t.isascii() and t.isalpha() and t.islower()][:600]
    right = [i for i, t in enumerate(tokens[:5000]) if t.isascii() and t.removesuffix("</w>").isalpha() and t.islower() and "<" in t][:600]
    pairs = [(a, b) for k, a in enumerate(left) for b in right[k % 7 :: 7]]
    fits = encoder.fits(*(pa.array(x).to_numpy() for x in zip(*pairs)))
    words = [tokens[a] + tokens[b].removesuffix("</w>") for a, b in pairs]
    whole = [e.ids == [a, b] for e, (a, b) in zip(library.encode_batch(words, add_special_tokens=False), pairs)]
    assert fits.tolist() == whole


def test_cached_counts_equal_the_library(spark, docs, texts, library, no_docs):
    cache = work_dir(spark, "test-cache")
    sizes = []
    for _ in range(2):
        counted = token_counts.count_tokens(docs, bpe.vocabulary_path(), cache)
        rows = {r["doc_id"]: r[-1] for r in counted.collect()}
        assert rows == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
        sizes.append(spark.read.parquet(cache).count())
    assert sizes[0] == sizes[1] < len(texts)
    assert token_counts.count_tokens(no_docs, bpe.vocabulary_path(), cache).count() == 0
