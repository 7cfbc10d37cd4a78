"""Once-per-key reads and duplicate marking that hold up under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.session import checkpoint_root


def once_per_key(df: DataFrame, key_cols: Sequence[str], keep_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key, for tables where rows with equal keys are copies.

    Since copies are identical, one row per key is the same as one row per
    distinct (key, kept columns): a hash aggregate with an empty buffer,
    partial before the shuffle, so replayed copies collapse on the map side
    and only the kept columns are read.  ``keep_cols=None`` keeps every column.
    """
    if keep_cols is None:
        return df.distinct()
    cols = list(dict.fromkeys([*key_cols, *keep_cols]))
    return df.select(*cols).distinct()


def add_row_tag(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Give every row a tag that is unique and stable under recomputation.

    For a table read from Parquet the tag is the file path and the row's
    index in that file, taken from the scan's hidden metadata: it costs
    nothing and is the same however often a lost partition is recomputed.
    Call this before any join, while the scan's metadata is still in reach.
    Other inputs get a position tag and are checkpointed, which pins the tags.
    """
    try:
        tagged = df.withColumns({"_tag_file": F.col("_metadata.file_path"), "_tag_row": F.col("_metadata.row_index")})
        tagged.schema
        return tagged, ["_tag_file", "_tag_row"]
    except AnalysisException:
        checkpoint_root(df.sparkSession)
        return df.withColumn("_tag_row", F.monotonically_increasing_id()).checkpoint(), ["_tag_row"]


def mark_first_in_group(
    df: DataFrame, group_cols: Sequence[str], eligible: Column, flag_col: str, tag_cols: Sequence[str]
) -> DataFrame:
    """Flag one eligible row per group as the first; other eligible rows are not.

    The smallest row tag (see ``add_row_tag``) of each group is found with a
    grouped aggregate, partial before the shuffle, so a hot group is cheap;
    rows are then matched back on the tag alone.  Tags are unique, so that join
    is never skewed, unlike a join back on the group key.  Ineligible rows get
    NULL.
    """
    tags = list(tag_cols)
    first = F.min(tags[0]) if len(tags) == 1 else F.min(F.struct(*tags))
    firsts = df.where(eligible).groupBy(*[F.col(c) for c in group_cols]).agg(first.alias("_first"))
    if len(tags) == 1:
        firsts = firsts.select(F.col("_first").alias(f"_f{tags[0]}"))
    else:
        firsts = firsts.select(*[F.col(f"_first.{t}").alias(f"_f{t}") for t in tags])
    cond = None
    for t in tags:
        e = df[t] == firsts[f"_f{t}"]
        cond = e if cond is None else cond & e
    out = df.join(firsts, cond, "left")
    flag = F.when(eligible, F.col(f"_f{tags[0]}").isNotNull())
    return out.withColumn(flag_col, flag).drop(*[f"_f{t}" for t in tags])
