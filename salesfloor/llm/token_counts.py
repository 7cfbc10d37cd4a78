"""Token counts of texts, kept in a cache by digest.

The cache is a folder of (tokenizer version, content digest, count).  A run
joins the digests of its texts to it, encodes each missing content once, appends
the new counts and joins again.
"""

from __future__ import annotations

import hashlib

import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.llm import bpe
from salesfloor.llm.common import SPACES, unused_name
from salesfloor.session import written
from salesfloor.sources.files import exists


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file and the version of its library."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()


def count_tokens(docs: DataFrame, path: str, cache: str) -> DataFrame:
    """``docs`` with one more column, the last: the number of tokens of ``text``.

    Null texts count as empty.  Runs of white space do not matter to the
    tokenizer, so texts that differ in these only share a cache entry.
    """
    spark = docs.sparkSession
    version = tokenizer_version(path)
    digest = unused_name(docs, "_digest")
    content = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    keyed = docs.withColumn(digest, F.sha2(content, 256))

    def stored() -> DataFrame:
        rows = spark.read.schema("tokenizer string, digest string, n_tokens long").parquet(cache)
        return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # Copies go before the shuffle already: each task sends a content once.
    misses = keyed.select(F.col(digest).alias("digest"), "text").dropDuplicates(["digest"])
    if exists(spark, cache):
        misses = misses.join(stored(), "digest", "left_anti")
    new = misses.select(F.lit(version).alias("tokenizer"), "digest", bpe.count(F.col("text"), path).alias("n_tokens"))
    new.write.mode("append").parquet(cache)

    name = unused_name(keyed, "_n_tokens")
    counts = stored().select(F.col("digest").alias(digest), F.col("n_tokens").alias(name))
    # Written first, so that Spark can split the rows of a very common text.
    counts = written(counts, "token-counts")
    return keyed.join(counts, digest, "left").drop(digest)
