import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesfloor.llm import lattice_lm


def test_recursion_equals_the_sum_over_all_segmentations():
    path = lattice_lm.vocabulary_path()
    trie, lengths, logs = lattice_lm.subwords(path)
    words = ["the", "hello", "x", "aé漢", "▁a", "thereon"]

    def total(rest):
        if not rest:
            return 1.0
        found = sum(
            math.exp(logs[trie.get(rest[:n])]) * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in trie
        )
        if rest[0] not in trie:
            found += (math.exp(logs[-1]) / 256) ** len(rest[0].encode()) * total(rest[1:])
        return found

    expected = [math.log(total("▁" + w)) for w in words]
    lattice = lattice_lm.Lattice(words, path)
    assert np.allclose(lattice.likelihood(logs), expected)
    # Units of all segmentations cover each word's letters, whatever their weights.
    uses = lattice.expected(logs, np.ones(len(words)))
    spelled = sum(len(c.encode()) - 1 for w in words for c in w if c not in trie)
    assert np.isclose((uses * lengths).sum(), sum(len(w) + 1 for w in words) + spelled)


@pytest.mark.parametrize("common", [5, 1000])
def test_base_score_equals_a_direct_count(docs, texts, common):
    train = F.col("doc_id") % 3 != 0
    scored = lattice_lm.score_texts(docs, train, lattice_lm.vocabulary_path(), common)
    rows = {r["doc_id"]: r[-1] for r in scored.collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    count = Counter(w for i, row in enumerate(tokens) if i % 3 for w in row)
    total = sum(count.values())
    for i, row in enumerate(tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in row)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (
            len(row),
            sum(count[w] > 0 for w in row),
            total,
        )
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
        assert rows[i]["score"] < 0


def test_empty_table(no_docs):
    assert lattice_lm.score_texts(no_docs, F.lit(True), lattice_lm.vocabulary_path()).count() == 0


def test_most_common_words(spark):
    words = spark.createDataFrame([(f"w{i}", n) for i, n in enumerate([1] * 50 + [0] * 9 + [7, 9, 9, 1000])], "word string, n long")
    for limit, counts in ((0, []), (3, [9, 9, 1000]), (40, [7, 9, 9, 1000]), (60, [1] * 50 + [7, 9, 9, 1000]), (99, None)):
        got = sorted(r["n"] for r in lattice_lm.most_common(words, limit).collect())
        assert got == (counts if counts is not None else sorted(r["n"] for r in words.collect()))


def test_clashing_column_names(spark):
    docs = spark.createDataFrame([(1, "a b a", 5, 6, 7)], "doc_id long, text string, _sums2 long, _row long, _more long")
    scored = lattice_lm.score_texts(docs, F.lit(True), lattice_lm.vocabulary_path(), 1)
    assert scored.columns[:-1] == ["doc_id", "_sums2", "_row", "_more"]
    assert scored.first()[:4] == (1, 5, 6, 7) and scored.first()[-1]["n_tokens"] == 4
