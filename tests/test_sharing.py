"""The copy of the sales feed for partners hides people and rare ages."""

import re
from collections import defaultdict

import pytest

from salesfloor.plans import sharing
from salesfloor.sources.tables import read_table


def test_codes_and_age_bands_equal_a_plain_computation(spark, odd):
    deals = read_table(spark, odd, "deals")
    sales = {r["id"]: r for r in deals.collect()}
    plain = lambda text: None if text is None else text.strip(" ").lower()
    people = defaultdict(set)
    for r in sales.values():
        if r["recipient"] is not None and r["age"] is not None:
            people[plain(r["company"]), r["age"] // 10 * 10].add(plain(r["recipient"]))
    for least in (2, 5):
        shared = sharing.shareable_sales(deals, b"made up for this test", least).collect()
        assert len(shared) == len(sales)
        codes = {}
        for r in shared:
            sale = sales[r["id"]]
            assert codes.setdefault(plain(sale["recipient"]), r["person"]) == r["person"]
            band = None if sale["age"] is None else sale["age"] // 10 * 10
            assert r["age_band"] == (band if len(people[plain(sale["company"]), band]) >= least else None)
            assert (r["company"], r["quantity"], r["sold_on"]) == (plain(sale["company"]), sale["quantity"], sale["sold_at"].date())
        assert codes.get(None) is None and len(set(codes.values())) == len(codes)


def test_codes_depend_on_a_key_that_no_plan_shows(spark, odd):
    deals = read_table(spark, odd, "deals").where("recipient IS NOT NULL")
    one, same, other = (
        {r["id"]: r["person"] for r in sharing.shareable_sales(deals, key).collect()} for key in (b"key 1", b"key 1", b"key 2")
    )
    assert one == same and not set(one.values()) & set(other.values())
    coded = deals.select(sharing.coded(deals["recipient"], b"made-up-key"))
    assert "made-up-key" not in coded._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        sharing.shareable_sales(deals, b"")


def test_repeated_sales_and_gaps_do_not_change_who_is_counted(spark):
    # Names made up for this test.
    people = [(i, f" Person {i}", 31, None if i < 4 else "Acme") for i in range(8)]
    rows = [*people, *people, (8, "person 7 ", 39, "ACME "), (9, None, 35, "acme"), (10, "Person 10", None, "acme"), (11, "Person 0", 44, None)]
    deals = spark.createDataFrame(
        [(*r, "NL", None, 1, None) for r in rows],
        "id long, recipient string, age int, company string, country string, product_sold string, quantity int, sold_at timestamp",
    )
    ages = lambda least: {r["id"]: r["age_band"] for r in sharing.shareable_sales(deals, b"made up for this test", least).collect()}
    assert ages(4) == dict.fromkeys(range(10), 30) | {10: None, 11: None}
    assert ages(5) == dict.fromkeys(range(12))
    assert sharing.shareable_sales(deals, b"made up for this test").count() == 12


def test_only_groups_of_ages_are_written_and_read_again(spark, odd):
    shared = sharing.shareable_sales(read_table(spark, odd, "deals"), b"made up for this test")
    columns = re.findall(r"ReadSchema: struct<(\w+:\w+,\w+)", shared._jdf.queryExecution().executedPlan().toString())
    assert sorted(columns) == ["_company:string,_band", "id:bigint,company"]
