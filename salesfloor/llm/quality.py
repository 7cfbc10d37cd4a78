"""Quality rules: plain text measures, and how much a text reads like trusted ones.

Two multinomials over hashed words and word pairs are estimated, one from a
trusted set of documents and one from the whole corpus.  A document's score is
its log-likelihood ratio under the two, divided by its number of features.
Documents that fail a base rule, or score below a fixed threshold, are rejected.

Everything runs in DataFrame expressions.  Only the two histograms, whose size
is fixed, meet on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.common import let, unused_name, words

#: Number of hash buckets of the two multinomials.
BUCKETS = 1 << 16
#: Mean log-likelihood ratio below which a document is rejected.
THRESHOLD = -0.2
#: At most this many trusted documents are used, the first by hash of their id.
TRUSTED = 20_000
#: Words of a window for repeated passages.
WINDOW = 8


def _features(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours."""
    pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    both = F.concat(hashes, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))
    return F.transform(both, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED) -> DataFrame:
    """Ids of documents labelled good and not toxic: a sample of bounded size."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def feature_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of trusted to corpus frequency for every hash bucket."""
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("_trusted"))), "doc_id", "left"
    )
    found = marked.select("_trusted", F.explode(let(_word_hashes(F.col("text")), _features)).alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count("*").alias("all"), F.count("_trusted").alias("trusted")).collect()
    every, good = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        every[row["bucket"]] += row["all"]
        good[row["bucket"]] += row["trusted"]
    shift = math.log(sum(every)) - math.log(sum(good))
    return [math.log(g / e) + shift for g, e in zip(good, every)]


def _repeated_words(hashes: Column, window: int) -> Column:
    """Words inside windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash.  Sorting brings equal ones together;
    it is needed only where the number of different windows is too small.
    """
    count = F.size(hashes) - F.lit(window - 1)

    def repeated(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(
            placed,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, i: F.when(
                        (F.get(s, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])),
                        x["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return let(
            F.array_sort(twins),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(window)), F.lit(window))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    windows = F.when(
        count > 1, F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(hashes, i, window)))
    )
    return let(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeated(found)).otherwise(0),
    )


def judge(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Add one struct column with the measures and verdict, and return its name too.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score and kept.  A null text has no words and is rejected, as
    is every text of under 20 words.
    """
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))

    def measures(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return let(
            F.transform(w, lambda x: F.xxhash64(x)),
            lambda h: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]+", "")))
                .cast("long")
                .alias("n_symbols"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                _repeated_words(h, WINDOW).cast("long").alias("n_repeat_words"),
                let(
                    _features(h),
                    lambda f: F.aggregate(f, F.lit(0.0), lambda total, b: total + F.get(table, b))
                    / F.greatest(F.size(f), F.lit(1)),
                ).alias("score"),
            ),
        )

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        return F.struct(
            *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            failed.alias("base_failed"),
            m["score"].alias("score"),
            (~failed & (m["score"] >= threshold)).alias("kept"),
        )

    return docs.withColumn(unused_name(docs, "_quality"), let(let(words(F.col("text")), measures), verdict))


def assess(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure and judge every document, with weights from the same corpus.

    Returns ``docs`` with one more column, the last, as :func:`judge` does.
    """
    return judge(docs, feature_weights(docs, trusted_ids(labels)))
