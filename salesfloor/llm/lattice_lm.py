"""Language-model scores that sum over all ways to cut words into subwords.

The subwords are those of a public vocabulary.  Its scores give first weights;
counting each subword's expected use over all training words then makes them
fit the corpus.  A word's probability is the sum over all its segmentations,
by a forward recursion over its letters, and a text's is the product over its
words and one end mark.  It depends on a word only, so the recursion runs once
for each different word of the corpus.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.common import pieces, unused_name
from salesfloor.session import written

VOCABULARY = "piece_bpe_32k.model"
#: The most frequent words, which every task holds; others are looked up in a join.
COMMON_WORDS = 400_000
ROUNDS = 2
START, BREAK = "▁", "\n"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.cache
def subwords(path: str) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
    """A matcher for the vocabulary's subwords, their lengths and first weights.

    The last unit stands for single bytes, which spell letters that no subword
    has.  The vocabulary's scores are ranks, so first weights fall with rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    trie, lengths, scores = ahocorasick.Automaton(), [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or piece in trie):
            trie.add_word(piece, len(lengths))
            lengths.append(len(piece))
            scores.append(model.get_score(i))
    trie.make_automaton()
    weights = 1 / (10 + max(scores) - np.array([*scores, min(scores)]))
    return trie, np.array([*lengths, 1]), np.log(weights / weights.sum())


class Lattice:
    """All segmentations of some words: an edge for each place of each subword."""

    def __init__(self, words: list[str], path: str) -> None:
        trie, lengths, _ = subwords(path)
        text = "".join(START + w + BREAK for w in words)
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        self.ends = np.flatnonzero(codes == 10)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        flat = np.fromiter((x for pair in trie.iter(text) for x in pair), np.int64).reshape(-1, 2)
        stop, unit = flat[:, 0] + 1, flat[:, 1]
        start = stop - lengths[unit]
        alone = np.ones(len(codes), bool)
        alone[start[stop - start == 1]] = alone[self.ends] = False
        spelled = np.flatnonzero(alone)
        start, stop = np.concatenate([start, spelled]), np.concatenate([stop, spelled + 1])
        unit = np.concatenate([unit, np.full(len(spelled), len(lengths) - 1)])
        size = 1 + (codes[start] > 0x7F) + (codes[start] > 0x7FF) + (codes[start] > 0xFFFF)
        self.bytes = np.where(unit == len(lengths) - 1, size, 1)
        self.word = np.searchsorted(self.ends, start)
        self.start, self.stop, self.unit, self.nodes = start, stop, unit, len(codes) + 1

    def weights(self, logs: np.ndarray) -> np.ndarray:
        spelled = self.unit == len(logs) - 1
        return np.where(spelled, self.bytes * (logs[-1] - np.log(256)), logs[self.unit])

    def _sweep(self, logs: np.ndarray, source: np.ndarray, target: np.ndarray, first: np.ndarray, level: np.ndarray):
        """Log-space sums over all paths from ``first``, one letter at a time."""
        sums = np.full(self.nodes, -np.inf)
        sums[first] = 0
        order = np.lexsort([target, level])
        bounds = np.flatnonzero(np.diff(level[order], prepend=-1))
        for a, b in zip(bounds, np.append(bounds[1:], len(order))):
            some = order[a:b]
            heads = np.flatnonzero(np.diff(target[some], prepend=-1))
            sums[target[some[heads]]] = np.logaddexp.reduceat(sums[source[some]] + logs[some], heads)
        return sums

    def forward(self, logs: np.ndarray) -> np.ndarray:
        return self._sweep(self.weights(logs), self.start, self.stop, self.starts, self.stop - self.starts[self.word])

    def likelihood(self, logs: np.ndarray) -> np.ndarray:
        """Natural log probability of each word."""
        return self.forward(logs)[self.ends]

    def expected(self, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each unit is used in words with these counts, on average."""
        before = self.forward(logs)
        weights = self.weights(logs)
        after = self._sweep(weights, self.stop, self.start, self.ends, self.ends[self.word] - self.start)
        share = np.exp(before[self.start] + weights + after[self.stop] - before[self.ends][self.word])
        return np.bincount(self.unit, share * counts[self.word] * self.bytes, len(logs))


def count_words(docs: DataFrame) -> DataFrame:
    """Every lower-cased word, with its count in rows where ``train`` is true."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for train in (True, False):
                texts = batch.filter(batch["train"]) if train else batch.filter(pa.compute.invert(batch["train"]))
                seen: Counter = Counter()
                for text in texts["text"].to_pylist():
                    seen.update((text or "").encode().lower().split())
                sizes = pa.array(seen.values() if train else [0] * len(seen), pa.int64())
                yield pa.record_batch([pa.array(seen, pa.binary()).cast(pa.string()), sizes], ["word", "n"])

    rows = docs.select("text", "train").mapInArrow(counted, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _parts(column: pa.Array, size: int = 50_000) -> Iterator[pa.Array]:
    for at in range(0, len(column), size):
        yield column.slice(at, size)


def learn_units(words: DataFrame, ends: int, path: str, rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of all units and, last, of the end of a text."""
    logs = subwords(path)[2]
    total = ends
    for _ in range(rounds):

        def expected(batches: Iterator[pa.RecordBatch], logs: np.ndarray = logs) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(logs))
            for batch in batches:
                for at in range(0, batch.num_rows, 50_000):
                    some = batch.slice(at, 50_000)
                    counts = some["n"].to_numpy(zero_copy_only=False).astype(float)
                    sums += Lattice(some["word"].to_pylist(), path).expected(logs, counts)
            used = np.flatnonzero(sums)
            yield pa.record_batch([pa.array(used), pa.array(sums[used])], ["unit", "uses"])

        rows = words.where("n > 0").select("word", "n").mapInArrow(expected, "unit long, uses double")
        uses = np.full(len(logs), 0.1)
        for row in rows.groupBy("unit").agg(F.sum("uses").alias("uses")).collect():
            uses[row["unit"]] += row["uses"]
        total = uses.sum() + ends + 0.1
        logs = np.log(uses / total)
    return np.append(logs, np.log((ends + 0.1) / total))


def _word_scores(word: Column, logs: np.ndarray, path: str) -> Column:
    @F.arrow_udf("double")
    def score(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in words:
            found = [Lattice(p.to_pylist(), path).likelihood(logs[:-1]) / np.log(10) for p in _parts(batch)]
            yield pa.array(np.concatenate(found) if found else np.array([], float))

    return score(word)


def _common_sums(text: Column, common: pa.Table) -> Column:
    """Sums over a text's common words, and hashes of its other words."""
    number: dict[bytes, int] = {}
    kind = pa.struct(
        [("n_words", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())]
        + [("others", pa.list_(pa.int64()))]
    )

    @F.arrow_udf("struct<n_words:long,known:long,base:double,score:double,others:array<long>>")
    def sums(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not number:
            number.update((w.encode(), i) for i, w in enumerate(common["word"].to_pylist()))
        columns = [common[c].to_numpy() for c in ("known", "base", "score")]
        for batch in texts:
            out = []
            for text in (t for some in pieces(batch) for t in some):
                words = text.encode().lower().split()
                at = np.fromiter((number.get(w, -1) for w in words), np.int64, len(words))
                rest = [xxhash.xxh64_intdigest(words[i], 42) for i in np.flatnonzero(at < 0)]
                at = at[at >= 0]
                known, base, score = (c[at].sum() for c in columns)
                others = np.array(rest, np.uint64).view(np.int64)
                out.append((len(words), int(known), float(base), float(score), others))
            names = [f.name for f in kind]
            yield pa.array([dict(zip(names, row)) for row in out], kind)

    return sums(text)


def most_common(words: DataFrame, limit: int) -> DataFrame:
    """The words with the highest counts ``n``, ``limit`` at most.

    Words are taken by classes of like counts, as many whole classes as fit.  So
    words are only counted by class, never sorted or gathered.
    """
    size = F.floor(F.log2(F.col("n") + 1) * 32)
    taken, lowest = 0, None
    for row in words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        taken += row["count"]
        if taken > limit:
            break
        lowest = row["size"]
    return words.where(F.lit(False) if lowest is None else size >= lowest)


def score_texts(docs: DataFrame, train: Column, path: str, common: int = COMMON_WORDS) -> DataFrame:
    """``docs`` without its text and with a last struct column of scores.

    Its fields are n_tokens, n_known, train_tokens, base_score and score.  The
    models learn from rows where ``train`` is true.  A null text is one end
    mark.  Words other than the most common are joined by a 64-bit hash.
    """
    marked = docs.select("text", F.coalesce(train, F.lit(True)).alias("train"))
    words = written(count_words(marked), "lm-words")
    ends = marked.where("train").count()
    totals = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    tokens, kinds = (totals["n"] or 0) + ends, totals["v"] + (ends > 0)
    logs = learn_units(words, ends, path)
    lexicon = written(
        words.select(
            "word",
            "n",
            (F.col("n") > 0).cast("long").alias("known"),
            F.log10(F.col("n") + 1).alias("base"),
            _word_scores(F.col("word"), logs, path).alias("score"),
        ),
        "lm-lexicon",
    )
    top = most_common(lexicon, common).select("word", "known", "base", "score").toArrow()

    row, found = unused_name(docs, "_row"), unused_name(docs, "_sums")
    kept = [c for c in docs.columns if c.lower() != "text"]
    first = docs.withColumn(row, F.monotonically_increasing_id())
    first = written(first.select(*kept, row, _common_sums(F.col("text"), top).alias(found)), "lm-sums")
    extra = unused_name(first, "_more")
    others = first.select(F.col(row).alias("row"), F.explode(f"{found}.others").alias("word"))
    rare = lexicon.select(F.xxhash64("word").alias("word"), "known", "base", "score")
    more = others.join(rare, "word").groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "base", "score")))
    more = more.select(F.col("row").alias(row), F.struct("known", "base", "score").alias(extra))
    both = lambda c: F.col(found)[c] + F.coalesce(F.col(extra)[c], F.lit(0))
    n_tokens = F.col(found)["n_words"] + 1
    floor = float(np.log10(tokens + kinds + 1))
    result = F.struct(
        n_tokens.alias("n_tokens"),
        (both("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base") + float(np.log10(ends + 1)) - n_tokens * floor).alias("base_score"),
        (both("score") + float(logs[-1] / np.log(10))).alias("score"),
    )
    joined = first.join(more, row, "left")
    return joined.select(*kept, result.alias(found))
