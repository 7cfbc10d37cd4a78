"""Half of all rows share one text: joins on the text split them over several tasks."""

import pytest
from pyspark.sql import functions as F

from salesfloor.llm import bpe, secrets, simhash, token_counts
from salesfloor.session import work_dir


@pytest.fixture
def small_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("operator", ["token counts", "secrets", "near duplicates"])
def test_a_very_common_text_is_split(spark, small_partitions, operator):
    # A made-up credential, so that the common text has a finding.
    common, own = F.lit("password=hunter2hunter2 and some words"), F.sha2(F.col("id").cast("string"), 256)
    docs = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, common).otherwise(own).alias("text"), own.alias("note")
    )
    if operator == "token counts":
        out = token_counts.count_tokens(docs, bpe.vocabulary_path(), work_dir(spark, "test-cache"))
    elif operator == "secrets":
        out = secrets.scan(docs, work_dir(spark, "test-ledger"))
    else:
        out = simhash.near_duplicates(docs)
    assert len(out.collect()) == 40_000
    assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
