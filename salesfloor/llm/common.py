"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesfloor.session import written
from salesfloor.sources.tables import table_path

#: Bytes of text that a task works on at once, so that one Arrow batch of long
#: texts does not multiply in memory.
PIECE_BYTES = 1 << 20

#: Java pattern of the white space that separates words.
SPACES = r"[\x20\x09-\x0D]+"


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the text tables of a folder.

    On a local master, Python workers also find this package where the calling
    process does; a cluster gets it with ``--py-files`` or as an installation.
    """
    if spark.sparkContext.master.startswith("local"):
        root = str(Path(__file__).resolve().parents[2])
        spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    return spark.read.parquet(table_path(folder, name))


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, or a longer name where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a last column ``name``: a number for each row, in table order.

    The numbers are the same in every read, however the input is split.  Rows of
    Parquet files are numbered by file and place; other rows are written first.
    """
    plan = df._jdf.queryExecution().analyzed()
    unchanged = plan.deterministic()
    while unchanged and plan.children().size():
        # A join or an explode can return a row of a file several times.
        unchanged = plan.nodeName() in ("Project", "Filter", "SubqueryAlias")
        plan = plan.children().head()
    if unchanged:
        file, place = unused_name(df, "_file"), unused_name(df, "_place")
        try:
            placed = df.withColumns({file: F.col("_metadata.file_path"), place: F.col("_metadata.row_index")})
            files = placed.select(file).distinct()
        except AnalysisException:
            pass
        else:
            number = F.row_number().over(Window.orderBy(file)).cast("long")
            files = written(files.withColumn(name, number), "file-numbers")
            numbered = placed.join(F.broadcast(files), file)
            return numbered.select(*df.columns, (F.shiftleft(name, 33) + F.col(place)).alias(name))
    return written(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    An expression that a lambda function refers to is otherwise evaluated
    again for each element the lambda sees.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def runs(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows that add up to about ``limit``; nulls have no size."""
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[list[str]]:
    """Runs of texts of about ``limit`` bytes, nulls as empty texts.

    Only one run at a time is turned into Python objects.
    """
    for start, end in runs(pc.binary_length(texts), limit):
        yield [text or "" for text in texts.slice(start, end - start).to_pylist()]
