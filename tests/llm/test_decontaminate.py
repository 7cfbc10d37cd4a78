import re
import tracemalloc

import numpy as np

from salesfloor.llm import decontaminate


def fold(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, window=13):
    words, hit, ids = fold(text), set(), set()
    for item_id, item in items:
        row = fold(item)
        n = min(window, len(row))
        for at in range(len(row) - n + 1) if n else []:
            for start in range(len(words) - n + 1):
                if words[start : start + n] == row[at : at + n]:
                    hit.update(range(start, start + n))
                    ids.add(item_id)
    return len(words), len(hit), sorted(map(str, ids - {None}))


def test_matches_equal_a_brute_force_search(spark, docs, texts):
    long = [t for t in texts if t and 40 < len(t.split()) < 400]
    items = [
        (1, " ".join(long[0].split()[5:30])),
        (2, long[1].upper()),
        (10, " ".join(long[2].split()[:13])),
        (3, "one"),
        (4, " ".join(long[3].split()[3:8])),
        (5, None),
        (6, " ... "),
        (7, "one"),
        (None, " ".join(long[4].split()[:20])),
        (2, long[1]),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1, 1 << 20):
        found = decontaminate.find_matches(docs, benchmark, block=block)
        rows = {r["doc_id"]: r[found.columns[-1]] for r in found.collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["item_ids"]) == brute_force(text, items), i


def test_longest_match_is_one_span(spark):
    words = [f"w{i}" for i in range(50)]
    benchmark = spark.createDataFrame([(1, " ".join(words[10:40]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = decontaminate.find_matches(docs, benchmark).first()[-1]
    assert [(m["start"], m["length"], m["items"]) for m in found["matches"]] == [(10, 30, ["1"])]


def test_empty_tables(spark, docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = decontaminate.find_matches(docs, nothing)
    assert found.where(found[found.columns[-1]]["n_hit"] > 0).count() == 0
    assert decontaminate.find_matches(no_docs, nothing).count() == 0


def test_repeated_words_take_little_memory():
    item = (b"word",) * 400
    windows = decontaminate.Windows({item: ["1"], (b"a", b"b") * 20: ["2"]}, 13)
    a, b, word = (windows.numbers[w] for w in (b"a", b"b", b"word"))
    shard = np.array([word] * 80_000 + [0] + [b, a] * 30 + [0])
    tracemalloc.start()
    found = [tuple(m.tolist()) for match in windows.find(shard) for m in match]
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
    assert found == [(0, 1), (0, 80_001), (80_000, 60)]


def test_clashing_column_names(spark):
    words = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, words, 5, 6)], "doc_id long, text string, _part long, _matches long")
    found = decontaminate.find_matches(docs, spark.createDataFrame([(1, words)], "item_id long, text string"))
    assert found.columns[:4] == docs.columns and found.first()[-1]["n_hit"] == 20 and found.first()[:4] == (1, words, 5, 6)
