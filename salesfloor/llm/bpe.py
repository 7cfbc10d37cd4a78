"""Byte-pair encoding with a public vocabulary file, and decoding.

The vocabulary is one of the ``tokenizers`` library's files with byte-level
pieces and a word-end mark.  A merge loop over every word would be slow, so
words are encoded by guess and check:

* the longest piece that fits is taken from the left until the word is used up;
* a row of pieces is what merging gives exactly when merging each two
  neighbours' bytes gives these two back, so all neighbours of all new words
  are tested together, in arrays;
* only words with a failing pair are merged step by step.

Each different word of some megabytes of text is looked up once.  Results per word are
kept in tables of bounded size in each worker.  Decoding needs the strings of the tokens
only.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesfloor.llm import common
from salesfloor.llm.common import runs

VOCABULARY = "word_bpe_49k.json"

#: About how many bytes of encoded words a worker remembers before it starts again.
REMEMBERED_BYTES = 32 << 20

#: Bytes of text that are encoded at once.  Words that they share are looked up once.
TEXT_BYTES = 8 << 20

#: The same for a column, where the results of a whole batch are in memory too.
COLUMN_BYTES = 4 << 20

#: Token ids that are decoded at once.
PIECE_IDS = 1 << 18

#: Characters other than those that every Unicode version of the last decade
#: classes alike.  Texts with such are cut up by the tokenizer library itself.
UNUSUAL = regex.compile(
    "[^\\x00-\\x1b\\x20-\\u0557\\u2010-\\u205e\\u20a0-\\u20bf\\u3000-\\u3029\\u3041-\\u3096\\u309b-\\u30ff\\u4e00-\\u9fcc\\uac00-\\ud7a3]"
)

NEVER = np.iinfo(np.int64).max

#: Size of a hash table of token pairs, and an odd number that spreads these over it.
HASH_BITS = 20
HASH_FACTOR = 0x9E3779B97F4A7C15


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pieces(texts: pa.Array, limit: int = TEXT_BYTES) -> Iterator[list[str]]:
    """Runs of texts to encode together, nulls as empty texts."""
    return common.pieces(texts, limit)


@functools.cache
def token_strings(path: str) -> pa.Array:
    """The string of each token id of a vocabulary file; empty for unused ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)])


def slot(keys: np.ndarray, factor: int) -> np.ndarray:
    """The place of each key in a hash table."""
    return (keys.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - HASH_BITS)


class Table:
    """Remembers words, with a row of token ids for each."""

    def __init__(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    @property
    def size(self) -> int:
        return self.known.nbytes + self.ids.nbytes

    def rows(self, words: pa.StringArray, learn: Callable[[pa.StringArray], pa.ListArray]) -> pa.ListArray:
        """The row of each word; ``learn`` makes those of words that are new, once each."""
        coded = words.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.known)
        missing = at.is_null()
        if at.null_count:
            new = coded.dictionary.filter(missing)
            places = pa.array(np.arange(len(self.known), len(self.known) + len(new), dtype=np.int32))
            ids = learn(new)
            self.known, self.ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.ids, ids])
            at = pc.replace_with_mask(at, missing, places)
        return self.ids.take(at.take(coded.indices))


def stops(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def rows_of(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Rows of token ids, each from one bound to the next."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))


def joined(words: pa.StringArray) -> str:
    """All words in one string, with a space after each."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py() + " "


class Encoder:
    """Encodes texts as the ``tokenizers`` library does with the same file,
    without added special tokens, truncation or padding."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.library = tokenizers.Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Finds words, and an empty string at each space.
        self.find_words = regex.compile(f"({spec['pre_tokenizer']['pretokenizers'][0]['pattern']['Regex']})| ").findall
        self.tokens = token_strings(path)

        # Byte-level vocabularies show printable Latin-1 bytes as themselves and the rest, in order, from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        to_byte = {b: b for b in shown} | {256 + i: b for i, b in enumerate(hidden)}
        # In the trie a token is its bytes as Latin-1, with a space where a word ends.
        self.trie = ahocorasick.Automaton()
        self.inner, self.last = np.full(256, -1), np.full(256, -1)
        self.lengths, self.closes = np.zeros(len(self.tokens), np.int64), np.zeros(len(self.tokens), bool)
        plain = []
        for token, i in vocabulary.items():
            if token in self.special:
                continue
            closed = token.endswith(end) and token != end
            body = (token.removesuffix(end) if closed else token).translate(to_byte)
            if " " not in body:  # words never hold a space, which marks their end here
                self.trie.add_word(body + " " * closed, i)
            self.lengths[i], self.closes[i] = len(body) + closed, closed
            if len(body) == 1:
                (self.last if closed else self.inner)[ord(body)] = i
            plain.append((i, body, closed))
        self.trie.make_automaton()
        self._merges(spec["model"]["merges"], vocabulary)
        # A token that merging its own bytes does not give can be in no result.
        parts = [[*self.inner[list(b[:-1].encode("latin-1"))], (self.last if c else self.inner)[ord(b[-1])]] for _, b, c in plain]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.sound = np.zeros(len(self.tokens), bool)
        self.sound[[i for i, _, _ in plain]] = self.merge(np.concatenate(parts).astype(np.int64), sizes)[1] == 1
        self.forget()

    def _merges(self, merges: list, vocabulary: dict[str, int]) -> None:
        n = len(self.tokens)
        self.made = np.full(n, -1, np.int64)  # rank of the merge that makes a token; -1 for single bytes
        self.left, self.right = np.arange(n), np.arange(n)
        self.pairs, self.merged = np.empty(len(merges), np.int64), np.empty(len(merges), np.int64)
        for rank, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            i, j, k = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.pairs[rank], self.merged[rank] = i * n + j, k
            self.made[k], self.left[k], self.right[k] = rank, i, j
        # Hash tables of ranks; pairs that lose their slot to another go to the next table.
        self.slots, left = [], np.arange(len(merges))
        while len(left):
            factor, table = HASH_FACTOR + 2 * len(self.slots), np.zeros(1 << HASH_BITS, np.int32)
            at = slot(self.pairs[left], factor)
            table[at] = left
            self.slots.append((factor, table))
            left = left[table[at] != left]

    def forget(self) -> None:
        self.words, self.chunks = Table(), Table()

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge; NEVER if they do not."""
        keys = a * len(self.tokens) + b
        found = np.full(len(keys), NEVER)
        for factor, table in self.slots:
            rank = table[slot(keys, factor)]
            np.copyto(found, rank, where=self.pairs[rank] == keys)
        return found

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's tokens by rank, the lowest first and from the left.

        ``ids`` holds the words one after the other.  Each turn merges, in
        every word that still has a pair to merge, all places of its lowest
        rank; where these overlap, every second one from the left.
        """
        done, done_word = [], []
        word = np.repeat(np.arange(len(sizes)), sizes)
        while len(ids):
            rank = np.full(len(ids), NEVER)
            rank[:-1] = np.where(word[:-1] == word[1:], self.ranks(ids[:-1], ids[1:]), NEVER)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            over = lowest == NEVER
            if over.any():
                done.append(ids[over])
                done_word.append(word[over])
                ids, word, rank, lowest = ids[~over], word[~over], rank[~over], lowest[~over]
            here = rank == lowest
            at = np.flatnonzero(here)
            if len(at):
                new_run = np.concatenate([[True], np.diff(at) > 1])
                step = np.arange(len(at))
                nth = step - np.maximum.accumulate(np.where(new_run, step, 0))
                at = at[nth % 2 == 0]
                ids = ids.copy()
                ids[at] = self.merged[rank[at]]
                keep = np.ones(len(ids), bool)
                keep[at + 1] = False
                ids, word = ids[keep], word[keep]
        if not done:
            return ids, sizes
        ids, word = np.concatenate(done), np.concatenate(done_word)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of a then b gives these two tokens.

        Merges are undone from the latest to the earliest, which shows each two
        tokens that once met at the border.  The pair fails if these two would
        have merged before one of them was merged into its own side.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            rank = self.ranks(x, y)
            fails = (rank < until_a[live]) & (rank <= until_b[live]) & (rank != NEVER)
            good[live[fails]] = False
            on = ~fails & ((self.made[x] >= 0) | (self.made[y] >= 0))
            live, x, y = live[on], x[on], y[on]
            back = self.made[x] > self.made[y]
            la, lb = live[back], live[~back]
            until_a[la], a[la] = self.made[x[back]], self.right[x[back]]
            until_b[lb], b[lb] = self.made[y[~back]], self.left[y[~back]]
        return good

    def guess(self, text: str, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest tokens that fit, from the left: ids, words, and whether
        each word is used up exactly.  A space ends each word of ``text``."""
        found = np.fromiter(itertools.chain.from_iterable(self.trie.iter_long(text)), np.int64).reshape(-1, 2)
        at, ids = found[:, 0], found[:, 1]
        word = np.searchsorted(ends, at)
        covered = np.bincount(word, self.lengths[ids], len(ends))
        return ids, word, covered == np.diff(ends, prepend=-1)

    def learn_words(self, new: pa.StringArray) -> pa.ListArray:
        """The token ids of different words."""
        raw = joined(new).encode()
        data = np.frombuffer(raw, np.uint8)
        ends = np.flatnonzero(data == 32)
        ids, word, good = self.guess(raw.decode("latin-1"), ends)
        good[word[~self.sound[ids]]] = False
        inner = np.flatnonzero(word[:-1] == word[1:])
        pairs, which = np.unique(ids[inner] * len(self.tokens) + ids[inner + 1], return_inverse=True)
        fits = self.fits(pairs // len(self.tokens), pairs % len(self.tokens))
        good[word[inner[~fits[which]]]] = False
        sizes = np.bincount(word[good[word]], minlength=len(new))
        if not good.all():
            lengths = np.diff(ends, prepend=-1) - 1
            parts = self.inner[data]
            parts[ends - 1] = self.last[data[ends - 1]]
            merged, counts = self.merge(parts[np.repeat(~good, lengths + 1) & (data != 32)], lengths[~good])
            sizes[~good] = counts
            right = np.empty(sizes.sum(), np.int64)
            place = np.repeat(good, sizes)
            right[place], right[~place] = ids[good[word]], merged
            ids = right
        return rows_of(ids, stops(sizes))

    def learn_chunks(self, new: pa.StringArray) -> pa.ListArray:
        """The token ids of different chunks between white space, each of some words."""
        words = pa.array(self.find_words(joined(new)), pa.string())
        ids = self.words.rows(words, self.learn_words)
        ends = np.flatnonzero(pc.equal(words, "").to_numpy(zero_copy_only=False))
        return rows_of(ids.flatten().to_numpy(), ids.offsets.to_numpy()[np.append(0, ends + 1)])

    def _unusual(self, text: str) -> bool:
        return bool(UNUSUAL.search(text) or self.specials and "<|" in text and self.specials.search(text))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        if self.chunks.size + self.words.size > REMEMBERED_BYTES:
            self.forget()
        odd = [i for i, t in enumerate(texts) if self._unusual(t)]
        plain = [t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ") for t in texts]
        plain = [t.lower() for t in plain]
        for i in odd:
            plain[i] = ""
        chunks = pc.utf8_split_whitespace(pa.array(plain, pa.string()))
        ids = self.chunks.rows(chunks.flatten(), self.learn_chunks)
        rows = pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.flatten())
        if odd:
            order = np.arange(len(texts))
            order[odd] = len(texts) + np.arange(len(odd))
            rows = pa.concat_arrays([rows, self._odd([texts[i] for i in odd])]).take(pa.array(order))
        return rows

    def _odd(self, texts: list[str]) -> pa.ListArray:
        """The token ids of texts with special tokens' strings or with rare characters."""
        words, special, places, word_ends, special_ends = [], [], [], [0], [0]
        for text in texts:
            for part in self.specials.split(text) if self.specials else [text]:
                if part in self.special:
                    special.append(self.special[part])
                    places.append(len(words))
                elif part:
                    plain = self.library.normalizer.normalize_str(part)
                    words += [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)]
            word_ends.append(len(words))
            special_ends.append(len(special))
        ids = self.words.rows(pa.array(words, pa.string()), self.learn_words)
        starts = ids.offsets.to_numpy()
        found = np.insert(ids.flatten().to_numpy(), starts[np.array(places, np.int64)], special)
        return rows_of(found, starts[word_ends] + special_ends)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        return self.encode(texts).value_lengths().to_numpy().astype(np.int64)


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, made once in each worker."""
    return Encoder(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text as ``array<int>``; an empty array for null or empty."""

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [encoder(path).encode(p) for p in pieces(batch, COLUMN_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of token ids; empty for null or no ids."""

    @F.arrow_udf("string")
    def text(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rows:
            parts = [pa.array([], pa.string())]
            for start, end in runs(pc.list_value_length(batch), PIECE_IDS):
                some = batch.slice(start, end - start)
                lengths = pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)
                tokens = token_strings(path).take(some.flatten())
                parts.append(pc.binary_join(pa.ListArray.from_arrays(stops(lengths).astype(np.int32), tokens), " "))
            yield pa.concat_arrays(parts)

    return text(ids)


def count(text: Column, path: str) -> Column:
    """Number of tokens of a text; 0 for null or empty."""

    @F.arrow_udf("long")
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [encoder(path).count(p) for p in pieces(batch, COLUMN_BYTES)]
            yield pa.array(np.concatenate(parts) if parts else np.array([], np.int64))

    return tokens(text)
