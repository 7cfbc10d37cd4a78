"""The text jobs over a folder of tables, with the settings they run with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.llm import (
    bpe,
    decontaminate,
    html_text,
    lattice_lm,
    manifest,
    quality,
    resampling,
    secrets,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
)
from salesfloor.llm.common import read_texts
from salesfloor.session import work_dir, written

#: Tokens that fit a training example.
TOKEN_LIMIT = 2048


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontaminate.find_matches(
        read_texts(spark, folder, "documents").select("doc_id", "text"), read_texts(spark, folder, "benchmark")
    )
    m = F.col(found.columns[-1])
    return found.select(
        "doc_id",
        m["n_words"].cast("long").alias("n_words"),
        m["n_hit"].cast("long").alias("n_hit"),
        F.size(m["item_ids"]).cast("long").alias("n_items"),
        _digest(F.array_join(m["item_ids"], ",")).alias("items_sha256"),
        decontaminate.contaminated(m).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether it is good enough to keep."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    judged = quality.assess(docs, read_texts(spark, folder, "labels"))
    return judged.select("doc_id", f"{judged.columns[-1]}.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, with a cache that this run starts."""
    docs = read_texts(spark, folder, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    )
    counted = token_counts.count_tokens(docs, bpe.vocabulary_path(), work_dir(spark, "token-cache"))
    n = F.col(counted.columns[-1])
    return counted.select("doc_id", "n_bytes", n.alias("n_tokens"), (n > TOKEN_LIMIT).alias("over_limit"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    The ids are written before they are decoded, so that a task has one Python
    worker at a time.
    """
    path = bpe.vocabulary_path()
    docs = read_texts(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return written(docs, "token-ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join("ids", " ")).alias("ids_sha256"),
        _digest(bpe.decode(F.col("ids"), path)).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_texts(spark, folder, "pages")
    weights = html_text.learn_weights(pages)
    texts = pages.select("page_id", "url", html_text.extract(F.col("html"), weights).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of each document under word and subword models.

    A seventh of the documents is held out of training, by a checksum of its id.
    """
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = lattice_lm.score_texts(docs, ~held_out, lattice_lm.vocabulary_path())
    return scored.select("doc_id", held_out.alias("held_out"), f"{scored.columns[-1]}.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, with a ledger that this run starts."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan(docs, work_dir(spark, "secret-ledger"))
    spans = F.col(found.columns[-1])
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        _digest(secrets.describe(spans, 3)).alias("base_sha256"),
        secrets.describe(spans).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    left = substring_dedup.remove_repeats(docs)
    c = F.col(left.columns[-1])
    return left.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        c["n_removed"].alias("n_removed"),
        c["n_spans"].alias("n_spans"),
        _digest(c["kept"]).alias("kept_sha256"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of a quarter of the documents, in favour of those that resemble the benchmark."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, read_texts(spark, folder, "benchmark"))
    m = F.col(drawn.columns[-1])
    return drawn.select("doc_id", *[m[c].alias(c) for c in ("n_features", "weight", "score", "rank")])


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's way to the root digest of the corpus, for a copy with faults.

    The copy stands for one that lost the line breaks of about half of its texts,
    picked by a checksum of the id.
    """
    docs = read_texts(spark, folder, "documents")
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    received = manifest.row_digest([text if f == "text" else F.col(f) for f in manifest.FIELDS])
    return manifest.verify(docs, received).withColumnRenamed("proof", "proof_sha256")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written and read back: sizes and checksums."""
    files = work_dir(spark, "token-files")
    token_files.write_tokens(read_texts(spark, folder, "documents"), bpe.vocabulary_path(), files)
    return token_files.read_checksums(spark, files)
