"""Offers to customer companies."""

import datetime as dt
from collections import defaultdict

from salesfloor.plans import companies, jobs
from salesfloor.session import work_dir
from salesfloor.sources.tables import read_table


def _deals(spark, rows):
    """Made-up sales: company, product, quantity and day."""
    day = dt.datetime(2026, 1, 1)
    rows = [(i, c, p, q, day + dt.timedelta(d)) for i, (c, p, q, d) in enumerate(rows)]
    return spark.createDataFrame(rows, "id long, company string, product_sold string, quantity int, sold_at timestamp")


def test_offers_follow_what_similar_companies_buy(spark):
    rows = [(f"office {i}", p, 1, i) for i in range(20) for p in ("Desk", "Chair", "Lamp")]
    rows += [(f"cafe {i}", p, 1, i) for i in range(30) for p in ("Beans", "Cups", "Milk")]
    rows += [(" New Office", "desk ", 2, 5), ("new cafe", "BEANS", 1, 5), ("new cafe", "Lamp", -1, 5), (None, "Desk", 1, 5)]
    offers = companies.company_next_products(_deals(spark, rows), work_dir(spark, "quality")).collect()
    by_company = {}
    for r in sorted(offers, key=lambda r: r["offer_rank"]):
        by_company.setdefault(r["company"], []).append(r["product"])
    assert set(by_company["new office"][:2]) == {"chair", "lamp"} and set(by_company["new cafe"][:2]) == {"cups", "milk"}
    assert len(by_company["new office"]) == 3


def test_offers_keep_their_promises(spark, odd):
    bought = {}
    for r in companies.baskets(read_table(spark, odd, "deals")).collect():
        bought.setdefault(r["company"], set()).add(r["product"])
    products, offers = set().union(*bought.values()), {}
    for r in jobs.company_next_products(spark, odd).orderBy("company", "offer_rank").collect():
        offers.setdefault(r["company"], []).append(r)
    for company, had in bought.items():
        rows = offers.get(company, [])
        assert [r["offer_rank"] for r in rows] == list(range(1, min(3, len(products - had)) + 1))
        assert len({r["product"] for r in rows} & (products - had)) == len(rows)
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
    assert companies.company_next_products(_deals(spark, []), work_dir(spark, "quality")).count() == 0


def test_quality_beside_the_bestsellers(spark, sf001):
    first = [(f"a{i}", p, 1, 0) for i in range(20) for p in ("x", "y")] + [(f"b{i}", "z", 1, 0) for i in range(90)]
    later = [("new", "x", 1, 0), ("new", "y", 1, 100)]
    quality = companies.offer_quality(_deals(spark, first + later), n=1)
    assert {r["method"]: r["hits"] for r in quality.collect()} == {"offers": 1, "bestsellers": 0}
    hits = {r["method"]: r["hits"] for r in companies.offer_quality(read_table(spark, sf001, "deals")).collect()}
    assert hits["offers"] >= 0.9 * hits["bestsellers"] > 0


def one_edit(a, b):
    """Whether one added, dropped or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def brute_force_matches(rows):
    ids = defaultdict(set)
    for i, name in rows:
        if name is not None:
            ids[name.strip(" ").lower()].add(i)
    cores = {n: "".join(c for c in n if c.isalpha() or c.isdecimal()) for n in ids}
    names = sorted(n for n in ids if cores[n])
    return {
        (a, b, int(cores[a] != cores[b]), len(ids[a]), len(ids[b]))
        for i, a in enumerate(names)
        for b in names[i + 1 :]
        if cores[a] == cores[b] or one_edit(cores[a], cores[b])
    }


def test_names_that_match_with_at_most_one_edit(spark, odd):
    made_up = ["Oak-Print B.V.", "oak print bv ", "Oak Prin BV", "Oak Prinz BV", "a", "b", "ab", "aab", "aaab", "aa", "", " - ", None]
    made_up += ["Café 1", "cafe 1", "Café ٣", "\U00010400x", "\U00010401x", "x", "Oak Print BV", "a!", "x" * 300, "x" * 299]
    for rows in (
        [(i % 17, n) for i, n in enumerate(made_up * 2)],
        [tuple(r) for r in read_table(spark, odd, "deals").select("id", "company").collect()],
    ):
        found = companies.company_name_matches(spark.createDataFrame(rows, "id long, company string"))
        assert found.columns == ["company_a", "company_b", "edits", "deals_a", "deals_b"]
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force_matches(rows)


def test_scores_of_no_companies(spark):
    assert companies.company_value_scores(_deals(spark, [])).count() == 0


def test_offers_are_scored_where_a_company_s_products_are(spark, sf001):
    """Offers are many times the purchases, so only the purchases may be moved."""
    bought = companies.written(companies.baskets(read_table(spark, sf001, "deals")), "baskets")
    chances = companies.written(companies.purchase_chances(bought), "chances")
    offers = companies.next_products(bought, chances)
    offers.collect()
    plan = offers._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1
