"""Hand-built inputs for the edge semantics of the reports, with ANSI mode on and off."""

import datetime as dt

import pytest

from salesfloor.operators.employees import employee_view
from salesfloor.operators.quantiles import exact_quantiles
from salesfloor.plans import reports
from salesfloor.schemas import DEALS, EMPLOYEE_CALLS, EMPLOYEE_INFO

# Made-up employees, addresses and sales for the tests.
CALLS = [(11, "IT", 80, 20), (12, "IT", 50, 20), (13, "Marketing", 25, 19)]
INFO = [
    (11, "Ada Bos", "9711 AB, Oudwoude", 1500.0),
    (12, "Bram Kuil", "Molenpad 3, 6811 KL, Veldhoek", 2400.0),
    (13, "Cleo Dam", "Havenweg 12, 3011 ZZ, Zandrijk", 900.0),
]
T0 = dt.datetime(2026, 1, 1)
SALES = [
    (1, 70, "Kade NV", "R. Mol", 33, "France", "Lamp", 31, T0),
    (2, 71, "Duin BV", "S. Vos", 52, "France", "Chair", 12, T0),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no_ansi"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def _view(spark, calls=CALLS, info=INFO):
    return employee_view(spark.createDataFrame(calls, EMPLOYEE_CALLS), spark.createDataFrame(info, EMPLOYEE_INFO))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_small_fixture_reports(session):
    view = _view(session)
    assert _rows(reports.it_data(view)) == [
        (12, "IT", 50, 20, "Bram Kuil", "Molenpad 3, 6811 KL, Veldhoek", 2400.0),
        (11, "IT", 80, 20, "Ada Bos", "9711 AB, Oudwoude", 1500.0),
    ]
    assert _rows(reports.marketing_address_info(view)) == [("Havenweg 12, 3011 ZZ, Zandrijk", "3011 ZZ")]
    assert sorted(_rows(reports.department_breakdown(view))) == [("IT", "3,900", "30.77%"), ("Marketing", "900", "76.0%")]
    assert sorted(_rows(reports.top_performers(view))) == [
        ("IT", "Ada Bos", "1,500", 2, "25.0%"),
        ("IT", "Bram Kuil", "2,400", 1, "40.0%"),
        ("Marketing", "Cleo Dam", "900", 1, "76.0%"),
    ]
    assert _rows(reports.top_performers(view, min_rate=76)) == []
    sales = session.createDataFrame(SALES, DEALS)
    calls = session.createDataFrame(CALLS, EMPLOYEE_CALLS)
    assert _rows(reports.top_products(sales, calls)) == []
    assert _rows(reports.best_salesperson(sales, view)) == [("France", None, None, None, 31)]
    assert sorted(_rows(reports.extra_insight_one(view)), key=str) == [
        ("IT", 3900.0, 2400.0, 1500.0, 1950.0, 40.0, 25.0, 32.5, 1.0),
        ("Marketing", 900.0, 900.0, 900.0, 900.0, 76.0, 76.0, 76.0, None),
    ]
    assert _rows(reports.extra_insight_two(view)) == [
        ("IT", 1, "Ada Bos", 1500.0, 25.0, 1, "Ada Bos", 1500.0, 25.0),
        ("IT", 2, "Bram Kuil", 2400.0, 40.0, 2, "Bram Kuil", 2400.0, 40.0),
        ("Marketing", 1, "Cleo Dam", 900.0, 76.0, 1, "Cleo Dam", 900.0, 76.0),
    ]


def test_zero_calls_and_constant_columns(session):
    calls = [(1, "HR", 0, 0), (2, "HR", 0, 0), (3, "Games", 10, 5), (4, "Games", 20, 10), (5, "Solo", 4, 1)]
    info = [(1, "A", "x", 10.0), (2, "B", "y", 10.0), (3, "C", "z", 7.0), (4, "D", "w", 7.0), (5, "E", "v", 1.0)]
    view = _view(session, calls, info)
    breakdown = dict((r[0], r[2]) for r in _rows(reports.department_breakdown(view)))
    assert breakdown["HR"] is None
    kpis = {r["area"]: r for r in reports.extra_insight_one(view).collect()}
    assert kpis["HR"]["avg_rate"] is None and kpis["HR"]["correlation"] is None
    assert kpis["Games"]["correlation"] is None
    assert kpis["Solo"]["correlation"] is None
    top = {(r[0], r[3]): r for r in _rows(reports.top_performers(view))}
    assert top[("HR", 1)][4] is None


def test_constant_columns_over_many_partitions(spark):
    from salesfloor.plans.employees import sales_rate_regression

    # One area has a constant rate of 66.67, the other constant sales.
    view = spark.range(0, 2104, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 'A', 'B') AS area", "3 AS calls_made", "if(id % 2 = 0, 2, id % 3) AS calls_successful",
        "'n' AS name", "'a' AS address", "if(id % 2 = 0, id * 1.37D, 0.1D) AS sales_amount",
    )
    assert [r["correlation"] for r in reports.extra_insight_one(view).collect()] == [None, None]
    fit = {r["area"]: r for r in sales_rate_regression(view).collect()}
    assert (fit["A"]["slope"], fit["A"]["intercept"], fit["A"]["r2"], fit["B"]["r2"]) == (None, None, None, None)


def test_rounding_and_formatting_halves(session):
    calls = [(1, "A", 80, 23), (2, "B", 1, 1), (3, "C", 1, 1)]
    info = [(1, "P", "a", 1234.5), (2, "Q", "b", 1.0), (2, "Q2", "b", 0.49), (3, "R", "c", 1235.5)]
    view = _view(session, calls, info)
    breakdown = {r[0]: r for r in _rows(reports.department_breakdown(view))}
    assert breakdown["A"][1] == "1,234" and breakdown["C"][1] == "1,236"
    assert breakdown["B"][1] == "1"
    top = {r[0]: r for r in _rows(reports.top_performers(view))}
    assert top["A"][4] == "28.7%"


def test_amount_order_text_versus_numeric(session):
    calls = [(1, "IT", 10, 5), (2, "IT", 10, 5)]
    info = [(1, "Low", "a", 9500.0), (2, "High", "b", 10200.0)]
    view = _view(session, calls, info)
    text = [r[1] for r in reports.top_performers(view).orderBy("rank_").collect()]
    numeric = [r[1] for r in reports.top_performers(view, amount_order="numeric").orderBy("rank_").collect()]
    assert text == ["Low", "High"] and numeric == ["High", "Low"]


def test_threshold_is_strict_and_unrounded(session):
    calls = [(1, "IT", 100, 75), (2, "IT", 10000, 7501)]
    info = [(1, "At", "a", 1.0), (2, "Above", "b", 1.0)]
    got = _rows(reports.top_performers(_view(session, calls, info), min_rate=75, amount_order="numeric"))
    assert [r[1] for r in got] == ["Above"]


def test_address_shapes(session):
    info = [
        (1, "a", "1234 AB", 1.0),
        (2, "b", None, 1.0),
        (3, "c", "Unit 2, Main 5, 1234 AB, Town", 1.0),
        (4, "d", "Main 5 ,  1234ab  ,Town", 1.0),
        (5, "e", "x12345 AB, 9999 ZZ_, 4321 cd", 1.0),
    ]
    calls = [(i, "Marketing", 1, 1) for i in range(1, 6)]
    view = _view(session, calls, info)
    pos = dict(_rows(reports.marketing_address_info(view).select("address", "zipcode")))
    pat = dict(_rows(reports.marketing_address_info(view, method="pattern")))
    assert pos["1234 AB"] == "1234 AB" and pat["1234 AB"] == "1234 AB"
    assert pos[None] is None and pat[None] is None
    assert pos["Unit 2, Main 5, 1234 AB, Town"] == "Unit 2"
    assert pat["Unit 2, Main 5, 1234 AB, Town"] == "1234 AB"
    assert pos["Main 5 ,  1234ab  ,Town"] == "1234ab" and pat["Main 5 ,  1234ab  ,Town"] == "1234ab"
    assert pat["x12345 AB, 9999 ZZ_, 4321 cd"] == "4321 cd"
    parts = {r[0]: r for r in _rows(reports.address_components(session.createDataFrame(info, EMPLOYEE_INFO)))}
    assert parts[1][2:] == (None, "1234 AB", None)
    assert parts[4][2:] == ("Main 5", "1234ab", "Town")


def test_missing_info_and_duplicates(session):
    calls = [(1, "IT", 10, 5), (2, "IT", 10, 9), (3, "IT", 10, 1)]
    info = [(1, "A", "Street 1, 1234 AB, X", 5.0), (1, "A", "Street 1, 1234 AB, X", 5.0), (3, "C", "y", 1.0)]
    view = _view(session, calls, info)
    it = _rows(reports.it_data(view))
    assert it[-1][0] == 2 and it[-1][4] is None
    assert len(it) == 4
    weak = reports.extra_insight_two(view).collect()
    assert weak[0]["name_by_sa"] is None


def test_ties_are_broken_the_same_under_any_partitioning(spark):
    calls = [(i, "IT", 10, 5) for i in range(1, 301)]
    info = [(i, f"N{i:03d}", "a", 100.0) for i in range(1, 301)]
    view = _view(spark, calls, info)
    for parts in (1, 7, 31):
        shuffled = view.repartition(parts)
        assert [r[0] for r in reports.it_data(shuffled).collect()] == list(range(1, 101))
        assert [r[1] for r in reports.top_performers(shuffled).orderBy("rank_").collect()] == ["N001", "N002", "N003"]


def test_exact_quantiles_against_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [("a" if i % 3 else None, float(rng.randint(0, 50))) for i in range(5000)]
    rows += [("b", 1.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["q1", "q5", "q9"]).collect()}
    for key in ("a", None, "b"):
        vals = sorted(v for g, v in rows if g == key and v is not None)
        for p, name in [(0.1, "q1"), (0.5, "q5"), (0.9, "q9")]:
            pos = p * (len(vals) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(vals) - 1)
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert got[key][name] == pytest.approx(want)
        assert got[key]["n"] == len(vals)
    whole = exact_quantiles(df, [], "v", [0.5], ["m"]).collect()
    allv = sorted(v for _, v in rows if v is not None)
    assert whole[0]["m"] == pytest.approx(allv[(len(allv) - 1) // 2] if len(allv) % 2 else (allv[len(allv) // 2 - 1] + allv[len(allv) // 2]) / 2)


def test_plans_use_group_limits_and_no_python(spark, sf001):
    from salesfloor.plans import jobs

    for name in ["top_3", "extra_insight_two", "top_sellers_per_department", "best_salesperson"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan, name
    for name in ["department_breakdown", "caller_activity", "ingest_deals", "sales_amount_percentiles_per_department"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan, name
    it_plan = jobs.it_data(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in it_plan and "EqualTo(area,IT)" in it_plan
