import re
from collections import Counter

from pyspark.sql import functions as F

from salesfloor.llm import quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_a_brute_force_count(docs, texts):
    judged = quality.judge(docs, [0.0] * quality.BUCKETS)
    rows = {r["doc_id"]: r[judged.columns[-1]] for r in judged.collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[:6] == brute_force(text), i
        assert rows[i]["kept"] == (not rows[i]["base_failed"])


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    # Made-up vocabularies: 'a..' words in good texts, 'z..' words in bad ones.
    text = lambda i, c: " ".join(f"{c}{(i * 7 + k * k) % 50}" for k in range(60))
    rows = [(i, text(i, "z" if i % 4 == 0 else "a")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0), 0) for i in range(0, 200, 3)] + [(None, 1, 0), (5, None, None)],
        "doc_id long, quality int, toxic int",
    )
    judged = quality.assess(docs, labels)
    verdict = F.col(judged.columns[-1])
    wrong = judged.where(~verdict["base_failed"] & (verdict["kept"] != (F.col("doc_id") % 4 > 0)))
    assert wrong.count() == 0


def test_empty_tables(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.assess(no_docs, labels).count() == 0
    assert quality.assess(docs, labels).count() == docs.count()
