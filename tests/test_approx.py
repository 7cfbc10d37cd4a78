"""Approximate jobs stay within their error bounds; the sample and components are exact."""

import math

from pyspark.sql import functions as F

from salesfloor.operators.components import bipartite_components
from salesfloor.plans import approx, jobs
from salesfloor.plans.deals import sales_once
from salesfloor.sources.tables import read_table


def _within(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_companies(spark, sf001):
    deals = read_table(spark, sf001, "deals")
    est = dict(map(tuple, jobs.approx_distinct_companies_per_country(spark, sf001).collect()))
    exact = dict(map(tuple, deals.groupBy("country").agg(F.count_distinct("company")).collect()))
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_sketch_merge_law(spark, sf001):
    deals = read_table(spark, sf001, "deals")
    a = approx.distinct_sketches(deals.where(F.col("id") % 2 == 0), "country", "company")
    b = approx.distinct_sketches(deals.where(F.col("id") % 2 == 1), "country", "company")
    merged = approx.estimate(approx.merge_sketches(a.unionByName(b), "country"), "country", "e")
    whole = approx.estimate(approx.distinct_sketches(deals, "country", "company"), "country", "e")
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_distinct_recipients(spark, sf001):
    deals = read_table(spark, sf001, "deals")
    est = dict(map(tuple, jobs.approx_distinct_recipients_per_caller(spark, sf001).collect()))
    exact = dict(
        map(tuple, deals.where("caller_id IS NOT NULL").groupBy("caller_id").agg(F.count_distinct("recipient")).collect())
    )
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def _rank_ok(values, v, target):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_median_duration(spark, sf001):
    got = {r["area"]: r for r in jobs.approx_median_call_duration_per_department(spark, sf001).collect()}
    log = read_table(spark, sf001, "call_log").dropDuplicates(["call_id"]).where("duration_s > 0")
    depts = read_table(spark, sf001, "employee_calls").groupBy("id").agg(F.min("area").alias("area"))
    rows = log.join(depts, log.caller_id == depts.id, "left").select("area", "duration_s").collect()
    by_area = {}
    for r in rows:
        by_area.setdefault(r["area"], []).append(r["duration_s"])
    assert got.keys() == by_area.keys()
    for area, vals in by_area.items():
        assert got[area]["calls"] == len(vals)
        assert _rank_ok(vals, got[area]["median_s"], len(vals) / 2)


def test_quartiles(spark, odd):
    got = {r["area"]: r for r in jobs.approx_sales_amount_quartiles_per_department(spark, odd).collect()}
    exact = {r["area"]: r for r in jobs.sales_amount_percentiles_per_department(spark, odd).collect()}
    view = jobs._view(spark, odd).where("sales_amount IS NOT NULL").select("area", "sales_amount").collect()
    by_area = {}
    for r in view:
        by_area.setdefault(r["area"], []).append(r["sales_amount"])
    assert got.keys() == exact.keys() == by_area.keys()
    for area, vals in by_area.items():
        n = len(vals)
        assert got[area]["employees"] == n
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(vals, got[area][col], p * n)


def test_top_products(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_products_per_country(spark, sf001).collect()}
    deals = sales_once(read_table(spark, sf001, "deals")).where("quantity > 0 AND product_sold IS NOT NULL")
    per = deals.groupBy("country", "product_sold").agg(F.sum("quantity").alias("u")).collect()
    totals = {}
    for r in per:
        totals[r[0]] = totals.get(r[0], 0) + r[2]
    for r in per:
        share = r[2] / totals[r[0]]
        if share >= 0.05:
            assert got[(r[0], r[1])] == r[2] or abs(got[(r[0], r[1])] - r[2]) <= 0.01 * totals[r[0]]
        if share < 0.04:
            assert (r[0], r[1]) not in got


def test_sample(spark, sf001):
    s1 = jobs.sample_deals_per_country(spark, sf001)
    s2 = jobs.sample_deals_per_country(spark, sf001)
    rows = s1.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, s2.collect()), key=str)
    assert len({r["id"] for r in rows}) == len(rows)
    counts = dict(map(tuple, sales_once(read_table(spark, sf001, "deals")).groupBy("country").count().collect()))
    kept = {}
    for r in rows:
        kept[r["country"]] = kept.get(r["country"], 0) + 1
    for c, n in counts.items():
        assert abs(kept.get(c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for n, g in pairs:
        by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {n: (comp[n], size[comp[n]]) for n in nodes}


def test_components_small_graph(spark):
    # Made-up edges: a chain 1-2-3 through two groups, a pair 7-9, a loner 5.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (7, "c"), (9, "c"), (9, "c")]
    nodes = spark.createDataFrame([(n,) for n in [1, 2, 3, 5, 7, 9]], "node long")
    e = spark.createDataFrame(edges, "node long, group string")
    got = {r[0]: (r[1], r[2]) for r in bipartite_components(nodes, e).collect()}
    assert got == _brute_components(edges, [1, 2, 3, 5, 7, 9])


def test_components_on_sales(spark, sf001):
    deals = read_table(spark, sf001, "deals").where("caller_id IS NOT NULL")
    rows = deals.select("caller_id", "company").collect()
    nodes = {r[0] for r in rows}
    pairs = [(r[0], r[1]) for r in rows if r[1] is not None]
    got = {r[0]: (r[1], r[2]) for r in jobs.company_caller_components(spark, sf001).collect()}
    assert got == _brute_components(pairs, nodes)


def test_components_long_chain_and_random_graph(spark):
    import random

    # Made-up graph: a chain of 300 callers through consecutive shared companies,
    # shuffled ids, plus a random sparse part.
    rng = random.Random(5)
    ids = list(range(1, 301))
    rng.shuffle(ids)
    pairs = []
    for i in range(len(ids) - 1):
        pairs += [(ids[i], f"c{i}"), (ids[i + 1], f"c{i}")]
    for _ in range(400):
        pairs.append((rng.randint(1000, 1600), f"r{rng.randint(0, 250)}"))
    nodes = sorted({n for n, _ in pairs} | {5000, 5001})
    got = {
        r[0]: (r[1], r[2])
        for r in bipartite_components(
            spark.createDataFrame([(n,) for n in nodes], "node long"),
            spark.createDataFrame(pairs, "node long, group string"),
        ).collect()
    }
    assert got == _brute_components(pairs, nodes)


def test_sketch_of_only_nulls_is_zero(spark):
    # Made-up rows: one country whose sales all lack a company, and a null country.
    df = spark.createDataFrame([("NL", None), ("NL", None), ("BE", "x"), (None, "y")], "country string, company string")
    got = dict(map(tuple, approx.estimate(approx.distinct_sketches(df, "country", "company"), "country", "e").collect()))
    assert got == {"NL": 0, "BE": 1, None: 1}
