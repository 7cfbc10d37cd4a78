"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the word suffixes of a shard of training documents and finds
every window of every benchmark item in it by binary search.  Matches of
neighbouring windows are joined, which gives the longest verbatim matches and
where they lie.  A window that an item repeats is looked up once, so a match may
go round such a repetition more often than the item does.  No document leaves its
row, so nothing is shuffled.

The benchmark is what all documents are asked about.  It travels to the tasks
in blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.common import pieces, unused_name

#: Words of a window; shorter items are one window.
WINDOW = 13
#: Characters of benchmark text that one pass looks for.
BLOCK = 16 << 20

UNKNOWN = (b"",)
MATCHES = "array<struct<start:int,length:int,items:array<string>>>"

#: Word bytes are digits, letters and all of non-ASCII; A-Z become a-z.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def fold_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return (text or "").encode().translate(FOLD).split()


class Windows:
    """The different windows of some benchmark items as rows of word numbers.

    Beside each stand its item, its first place there, and the first place of the
    window after it.
    """

    def __init__(self, items: dict[tuple[bytes, ...], list[str]], window: int) -> None:
        self.names = list(items.values())
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(itertools.chain.from_iterable(items)), 1)}
        sizes: dict[int, list[tuple[int, int, int, tuple[int, ...]]]] = {}
        for item, words in enumerate(items):
            row = [self.numbers[w] for w in words]
            n = min(window, len(row))
            first: dict[tuple[int, ...], int] = {}
            places = [first.setdefault(tuple(row[at : at + n]), at) for at in range(len(row) - n + 1)]
            places.append(-1)
            sizes.setdefault(n, []).extend((item, at, places[at + 1], w) for w, at in first.items())
        self.by_size = {n: tuple(map(np.array, zip(*rows))) for n, rows in sizes.items()}

    def prefix(self, columns: list[np.ndarray]) -> np.ndarray:
        """Up to the first two words as one number: a suffix's bucket."""
        return columns[0] if len(columns) == 1 else columns[0] * (len(self.numbers) + 1) + columns[1]

    def find(self, shard: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, start and length of all longest matches in a shard.

        ``shard`` holds word numbers, with 0 for words that no item has and
        between documents.
        """
        for n, (item, offset, after, rows) in self.by_size.items():
            padded = np.concatenate([shard, np.zeros(n, shard.dtype)])
            # Only buckets that some window falls in need to be sorted.
            at = np.flatnonzero(shard)
            if n > 1:
                at = at[padded[at + 1] > 0]
            wanted = np.unique(self.prefix([rows[:, d] for d in range(min(n, 2))]))
            bucket = self.prefix([padded[at + d] for d in range(min(n, 2))])
            near = np.minimum(np.searchsorted(wanted, bucket), len(wanted) - 1)
            at = at[wanted[near] == bucket]
            suffixes = at[np.lexsort([padded[at + d] for d in reversed(range(n))])]
            low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(suffixes))
            for d in range(n):
                column = padded[suffixes + d]
                low, high = (self._bound(column, rows[:, d], low, high, right) for right in (False, True))
                open_ = high > low
                low, high, item, offset, after, rows = (x[open_] for x in (low, high, item, offset, after, rows))
            counts = high - low
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
            start, item, offset, after = suffixes[place], *(np.repeat(x, counts) for x in (item, offset, after))
            # Windows that follow each other in the item and in the text are one match.
            order = np.lexsort([start, item])
            start, item, offset, after = (x[order] for x in (start, item, offset, after))
            breaks = (np.diff(start) != 1) | (np.diff(item) != 0) | (after[:-1] != offset[1:])
            first = np.flatnonzero(np.concatenate([[True], breaks])) if len(start) else np.array([], np.int64)
            yield item[first], start[first], np.diff(np.append(first, len(start))) + n - 1

    @staticmethod
    def _bound(column: np.ndarray, value: np.ndarray, low: np.ndarray, high: np.ndarray, right: bool) -> np.ndarray:
        """Binary search of each value in its own sorted part of the column."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            seen = column[np.minimum(middle, len(column) - 1)]
            less = open_ & ((seen <= value) if right else (seen < value))
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low


def _matcher(items: dict[tuple[bytes, ...], list[str]], window: int):
    cell: list[Windows] = []

    @F.arrow_udf(f"struct<n_words:int,matches:{MATCHES}>")
    def matches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not cell:
            cell.append(Windows(items, window))
        windows = cell[0]
        for batch in texts:
            out = []
            for some in pieces(batch):
                found = [fold_words(t) for t in some]
                counts = np.fromiter(map(len, found), np.int64, len(found))
                # One unknown word after each document keeps matches inside it.
                ends = np.cumsum(counts + 1)
                every = itertools.chain.from_iterable(itertools.chain(f, UNKNOWN) for f in found)
                shard = np.fromiter(map(windows.numbers.get, every, itertools.repeat(0)), np.int64, ends[-1])
                results: list[list[dict]] = [[] for _ in found]
                for item, start, length in windows.find(shard):
                    doc = np.searchsorted(ends, start, "right")
                    begin = start - (ends - counts - 1)[doc]
                    for d, i, s, n in zip(doc.tolist(), item.tolist(), begin.tolist(), length.tolist()):
                        results[d].append({"start": s, "length": n, "items": windows.names[i]})
                out += [{"n_words": int(n), "matches": r} for n, r in zip(counts, results)]
            yield pa.array(out, MATCH_TYPE)

    return matches


MATCH_TYPE = pa.struct(
    [
        ("n_words", pa.int32()),
        (
            "matches",
            pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("items", pa.list_(pa.string()))])),
        ),
    ]
)


def _blocks(items: DataFrame, limit: int) -> Iterator[dict[tuple[bytes, ...], list[str]]]:
    """The items in blocks of bounded size; equal ones once, with all their ids."""
    block, size = {}, 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := tuple(fold_words(row["text"])):
            ids = block.setdefault(words, [])
            if row["item_id"] is not None and row["item_id"] not in ids:
                ids.append(row["item_id"])
            size += len(row["text"])
        if size >= limit:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _covered(matches: Column) -> Column:
    """Number of words inside any match."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def step(s: Column, m: Column) -> Column:
        stop = m["start"] + m["length"]
        fresh = F.greatest(stop - F.greatest(s["end"], m["start"]), F.lit(0))
        return F.struct(F.greatest(s["end"], stop).alias("end"), (s["hit"] + fresh).alias("hit"))

    return F.aggregate(F.array_sort(matches), state, step, lambda s: s["hit"])


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """``docs`` with a last column about the benchmark text in each document.

    Its fields are n_words; matches (start and length in words, and the ids of
    the items); n_hit, the words inside any match; and item_ids, as sorted
    strings.  Null texts have no words, and items without words match nothing.
    An item with a null id counts for n_hit but has no id to list.
    """
    parts = []
    out = docs
    blocks = _blocks(items, block)
    # One block at a time is in memory here; Spark keeps large ones on disk for the tasks.
    for some in itertools.chain([next(blocks, {})], blocks):
        parts.append(unused_name(out, "_part"))
        out = out.withColumn(parts[-1], _matcher(some, window)(F.col("text")))
    name = unused_name(out, "_matches")
    all_matches = F.concat(*(F.col(p)["matches"] for p in parts))
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform(all_matches, lambda m: m["items"]))))
    result = F.struct(
        F.col(parts[0])["n_words"].alias("n_words"),
        _covered(all_matches).alias("n_hit"),
        ids.alias("item_ids"),
        all_matches.alias("matches"),
    )
    return out.withColumn(name, result).drop(*parts)


def contaminated(found: Column) -> Column:
    """Whether a twentieth of the words, and one at least, is benchmark text."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
