"""Segments are nearest-centroid clusters; the call model beats a constant guess on held-out calls."""

import math

from pyspark.sql import functions as F

from salesfloor.plans import jobs


def test_segments_cover_rows_and_order_by_sales(spark, sf001):
    seg = jobs.performer_segments(spark, sf001)
    rows = seg.collect()
    view = jobs._view(spark, sf001)
    complete = view.where(
        "sales_amount IS NOT NULL AND calls_made IS NOT NULL AND calls_made != 0 AND calls_successful IS NOT NULL"
    )
    assert len(rows) == view.count()
    assert sum(r["segment"] is not None for r in rows) == complete.count()
    means = seg.where("segment is not null").groupBy("segment").agg(F.avg("sales_amount").alias("m")).orderBy("segment").collect()
    assert [r["segment"] for r in means] == list(range(len(means)))
    assert all(a["m"] <= b["m"] for a, b in zip(means, means[1:]))
    again = sorted((str(r["id"]), str(r["segment"])) for r in jobs.performer_segments(spark, sf001).collect())
    assert again == sorted((str(r["id"]), str(r["segment"])) for r in rows)


def _log_loss(rows, p_of):
    eps = 1e-12
    return -sum(
        r["label"] * math.log(max(p_of(r), eps)) + (1 - r["label"]) * math.log(max(1 - p_of(r), eps)) for r in rows
    ) / len(rows)


def test_call_model_beats_base_rate_on_held_out(spark, sf001):
    scored = jobs.call_success_model(spark, sf001)
    train = scored.where(~F.col("held_out"))
    test = scored.where(F.col("held_out")).select("label", "p_sale").collect()
    base = train.agg(F.avg("label")).first()[0]
    assert len(test) > 100
    assert _log_loss(test, lambda r: r["p_sale"]) < _log_loss(test, lambda r: base)
    assert scored.count() == scored.select("call_id").distinct().count()
