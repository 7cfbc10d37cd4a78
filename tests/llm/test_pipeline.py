import corpus_pipeline
from salesfloor.llm import simhash
from salesfloor.llm.common import number_rows
from tests.llm.conftest import resplit


def test_survivors_when_the_input_is_split_anew_between_steps(spark, tmp_path, monkeypatch):
    # Made-up texts: each is there three times.
    rows = [(i, " ".join(f"w{i // 3}x{k}" for k in range(60))) for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(9).write.parquet(str(tmp_path / "docs"))
    with resplit(spark, monkeypatch, simhash):
        docs = spark.read.parquet(str(tmp_path / "docs"))
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(0, 90, 3))


def test_row_numbers_are_unique_after_an_explode_too(spark, tmp_path):
    spark.range(40).repartition(3).write.parquet(str(tmp_path / "ids"))
    ids = spark.read.parquet(str(tmp_path / "ids"))
    for rows in (ids, ids.where("id > 3"), ids.selectExpr("id", "explode(array(1, 2)) as x"), ids.union(ids)):
        numbered = number_rows(rows, "n")
        assert numbered.columns == [*rows.columns, "n"]
        assert numbered.select("n").distinct().count() == numbered.count() == rows.count()
