"""Token ids of a corpus in compact files, in document order.

A file is Parquet, so that Spark writes it safely and reads it from any store.
Each row is a run of whole documents, with their ids packed by Simple-8b:

* a 64-bit word holds a 4-bit selector and as many ids as fit, all in the same
  number of bits: 60 of one bit, or 30 of two, up to one of 60;
* selector 0 is an escape: the word holds the place, in a list of its own, of an
  id that needs more than 60 bits;
* every block of ``BLOCK`` ids starts a new word, and the row lists where.  Blocks
  are therefore packed and unpacked side by side in arrays, and any of them can be
  read without those before it.

Columns of a row: ``shard`` (number of its file, in document order), ``start`` (ids
in the shard before it), ``n_ids``, ``doc_ids``, ``sizes`` (ids of each document),
``offsets`` (first word of each block), ``words`` and ``escapes`` (little-endian
64-bit words).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from salesfloor.llm import bpe
from salesfloor.llm.bpe import pieces

BLOCK = 4096

#: Ids in a row of a file, unless a single document has more.
ROW_IDS = 1 << 20

#: How many ids a word holds, by selector, and in how many bits each.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, *60 // COUNTS[1:]])

#: Room for a block and for the ids that its last word could hold beyond it.
WIDTH = BLOCK + 60


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned ids, the first word of each block, and escaped ids."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros((blocks, WIDTH), np.uint64)
    grid[:, :BLOCK].flat = np.pad(ids.astype(np.uint64), (0, blocks * BLOCK - len(ids)))
    ends = np.minimum(len(ids) - np.arange(blocks) * BLOCK, BLOCK)
    needs = np.frexp(grid.astype(np.float64))[1].astype(np.int8)  # bits; never too few

    # For a word at each place: the selector with the most ids that all fit.  Where a
    # selector fits, so do all later ones, which ask for fewer ids and have more bits.
    most, n, fitting = needs, 1, np.zeros((blocks, BLOCK), np.int8)  # most: of n ids from each place
    for count, bits in zip(COUNTS[:0:-1].tolist(), BITS[:0:-1].tolist()):
        most, n = np.maximum(most[:, : n - count or None], most[:, count - n :]), count
        fitting += most[:, :BLOCK] <= bits
    selectors = (len(COUNTS) - fitting) % len(COUNTS)

    # Follow the words of all blocks at once, the nth word of each in the nth turn.
    at, going, places = np.zeros(blocks, np.int64), np.arange(blocks), [np.array([], np.int64)]
    while len(going):
        places.append(going * WIDTH + at[going])
        at[going] += COUNTS[selectors[going, at[going]]]
        going = going[at[going] < ends[going]]
    place = np.sort(np.concatenate(places))
    chosen = selectors[place // WIDTH, place % WIDTH]
    words, ids_at = chosen.astype(np.uint64) << np.uint64(60), grid.ravel()
    for selector in range(1, len(COUNTS)):
        here = np.flatnonzero(chosen == selector)
        for i in range(COUNTS[selector]):
            words[here] |= ids_at[place[here] + i] << np.uint64(i * BITS[selector])
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(place, np.arange(blocks) * WIDTH), ids_at[place[escaped]]


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids of some neighbouring blocks.

    ``words`` are those of these blocks, and ``offsets`` their first ones.
    """
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    place = block * WIDTH + before - before[offsets[block]]
    grid = np.zeros((len(offsets), WIDTH), np.uint64)
    for selector in range(1, len(COUNTS)):
        here = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for i in range(COUNTS[selector]):
            grid.flat[place[here] + i] = words[here] >> np.uint64(i * BITS[selector]) & mask
    escaped = selectors == 0
    grid.flat[place[escaped]] = escapes[words[escaped].astype(np.int64)]
    return grid[:, :BLOCK].reshape(-1)[:n_ids]


def write_tokens(docs: DataFrame, path: str, folder: str, end_id: int = 2) -> None:
    """Encode all texts and write their ids to token files in a new ``folder``.

    ``path`` is the vocabulary file; ``end_id`` follows each document.  Documents
    are in order of ``doc_id``, nulls first, and rows that repeat an id in table
    order.  Null and empty texts have the end id only; a very long text has a row
    of its own.  Other columns are left out.  An empty table gives files without
    rows.
    """
    row = T.StructType(
        [
            T.StructField("shard", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("n_ids", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("offsets", T.ArrayType(T.LongType())),
            T.StructField("words", T.BinaryType()),
            T.StructField("escapes", T.BinaryType()),
        ]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held, names, n_held = 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ids, doc_ids = np.concatenate(held), pa.concat_arrays(names)
            ends = np.flatnonzero(ids < 0)  # the end of each document
            ids[ends] = end_id
            words, offsets, escapes = pack(ids)
            values = [TaskContext.get().partitionId(), start, len(ids), doc_ids.to_pylist(), np.diff(ends, prepend=-1)]
            values += [offsets, words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(doc_ids.type), *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 2]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], row.names)

        for batch in batches:
            at = 0
            for texts in pieces(batch.column("text")):
                found = bpe.encoder(path).encode(texts)
                held.append(np.insert(found.values.to_numpy().astype(np.int64), found.offsets.to_numpy()[1:], -1))
                names.append(batch.column("doc_id").slice(at, len(texts)))
                at, n_held = at + len(texts), n_held + len(held[-1])
                if n_held >= ROW_IDS:
                    yield packed()
                    start, held, names, n_held = start + n_held, [], [], 0
        if held:
            yield packed()

    order = ["doc_id", "_place"]
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_place"))
    texts = texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    texts.mapInArrow(rows, row).write.parquet(folder)


def _read(
    spark: SparkSession, folder: str, name: str, kind: T.DataType, value: Callable[[np.ndarray], object]
) -> DataFrame:
    """Each document's id, ``start``, ``n_tokens`` and a value made from its token ids."""
    files = spark.read.parquet(folder)
    # One row for each file, so there are no more than there were tasks.
    sizes, starts, before = files.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect(), [], 0
    for shard, n in sizes:
        starts.append((shard, before))
        before += n
    starts = spark.createDataFrame(starts, "shard int, before long")
    placed = files.join(F.broadcast(starts), "shard").withColumn("start", F.col("start") + F.col("before"))
    out = T.StructType([T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType)])
    out = out.add("start", "long").add("n_tokens", "long").add(name, kind)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, n_ids = batch.column("start")[i].as_py(), batch.column("n_ids")[i].as_py()
                words, escapes = (np.frombuffer(batch.column(c)[i].as_buffer(), "<u8") for c in ("words", "escapes"))
                ids = unpack(words, batch.column("offsets")[i].values.to_numpy(), escapes, n_ids)
                sizes = batch.column("sizes")[i].values.to_numpy()
                ends = np.cumsum(sizes)
                values = [value(ids[a:b]) for a, b in zip(ends - sizes, ends)]
                columns = [batch.column("doc_ids")[i].values, start + ends - sizes, sizes]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(values, to_arrow_type(kind))], out.names)

    wanted = placed.select("start", "n_ids", "doc_ids", "sizes", "offsets", "words", "escapes")
    return wanted.mapInArrow(documents, out)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of each document, with how many ids all documents before it have."""
    return _read(spark, folder, "token_ids", T.ArrayType(T.LongType()), lambda ids: ids.astype(np.int64))


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_tokens``, with a CRC-32 of the ids as little-endian 32-bit integers
    in place of the ids, to check files after a copy."""
    return _read(spark, folder, "ids_crc32", T.LongType(), lambda ids: crc32(ids.astype("<u4").tobytes()))
