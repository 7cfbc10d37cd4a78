"""Prepare a text corpus for training: filter, remove copies, clean and encode.

Each stage takes what the one before it kept and returns the columns of the
documents table, the last one token ids too.  Stages are written between each
other, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.llm import bpe, decontaminate, quality, secrets, simhash
from salesfloor.llm.common import number_rows, read_texts, unused_name
from salesfloor.session import work_dir, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    judged = quality.assess(docs, read_texts(spark, folder, "labels"))
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of the smallest id.

    Of rows that share this id, the first stays.
    """
    row = unused_name(docs, "_row")
    numbered = number_rows(docs, row)
    groups = simhash.near_duplicates(numbered.select("doc_id", "text", row))
    # The smallest id leads a group; a group of null ids is led by its first row.
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row))
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    kept = groups.groupBy(*group).agg(F.min(place).alias("first")).select(F.col("first")[row].alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark text."""
    found = decontaminate.find_matches(docs, read_texts(spark, folder, "benchmark"))
    return found.where(~decontaminate.contaminated(F.col(found.columns[-1]))).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    found = secrets.scan(docs, work_dir(spark, "secret-ledger"))
    spans = F.col(found.columns[-1])
    hidden = found.withColumn("text", secrets.redact(F.col("text"), spans))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        hidden = hidden.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars")))
    return hidden.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, in a column ``token_ids``."""
    others = [c for c in docs.columns if c.lower() != "token_ids"]
    return docs.select(*others, bpe.encode(F.col("text"), bpe.vocabulary_path()).alias("token_ids"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_texts(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
