"""What customer companies buy: baskets, offers, loyalty and value, and their names.

Only sales of at least one unit to a named company count, except for names.
Companies and products are compared, and returned, without outer spaces and in
lower case.  Replayed sales change nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.calendar import month_start, utc_date
from salesfloor.operators.near_text import one_edit_pairs
from salesfloor.operators.quantiles import counted_values
from salesfloor.operators.ranking import top_n_per_group
from salesfloor.plans.deals import SALES_ONCE_CTE, sales_once
from salesfloor.session import written

log = logging.getLogger(__name__)

#: Buyers of everything that count as if they had bought each product too, so that
#: rarely bought products say little about what else a company buys.
PRIOR_BUYERS = 5


def _purchases(deals: DataFrame, *others: str) -> DataFrame:
    counted = deals.where((F.col("quantity") > 0) & F.col("company").isNotNull() & F.col("product_sold").isNotNull())
    plain = [F.lower(F.trim(c)).alias(n) for c, n in (("company", "company"), ("product_sold", "product"))]
    return counted.select(*plain, *others)


def baskets(deals: DataFrame) -> DataFrame:
    """Each ``company`` and ``product`` it bought, once."""
    return _purchases(deals).distinct()


def first_purchases(deals: DataFrame) -> DataFrame:
    """``baskets`` with the time ``first_sold_at`` of the first purchase."""
    return _purchases(deals, "sold_at").groupBy("company", "product").agg(F.min("sold_at").alias("first_sold_at"))


def buyers_of_both(bought: DataFrame) -> DataFrame:
    """For each ordered pair of products that a company bought both of: ``companies``.

    A company's products are gathered first, so each pair comes once from it, and its
    pairs are counted before they are moved.  A company has no more products than the
    catalogue.
    """
    products = bought.groupBy("company").agg(F.array_sort(F.collect_list("product")).alias("products"))
    later = F.transform(
        "products", lambda p, i: F.struct(p.alias("product"), F.slice("products", i + 2, F.size("products")).alias("others"))
    )
    pairs = products.select(F.inline(later)).select("product", F.explode("others").alias("other_product"))
    counts = pairs.groupBy("product", "other_product").agg(F.count("*").alias("companies"))
    sides = [("product", "other_product"), ("other_product", "product")]
    both = F.array(*[F.struct(F.col(p).alias("product"), F.col(o).alias("other_product")) for p, o in sides])
    return counts.select(F.inline(both), "companies")


def products_bought_together(deals: DataFrame) -> DataFrame:
    """Pairs of products that the same companies buy, with confidence and lift."""
    bought = written(baskets(deals), "baskets")
    companies = bought.select("company").distinct().count()
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    others = buyers.select(F.col("product").alias("other_product"), F.col("buyers").alias("other_buyers"))
    pairs = buyers_of_both(bought).join(buyers, "product").join(others, "other_product")
    confidence = F.col("companies") / F.col("buyers")
    lift = F.col("companies") * F.lit(float(companies)) / (F.col("buyers") * F.col("other_buyers"))
    return pairs.select("product", "other_product", "companies", confidence.alias("confidence"), lift.alias("lift"))


def purchase_chances(bought: DataFrame, learn: bool = True) -> DataFrame:
    """The chance that buyers of ``product`` also buy ``offer``, for all pairs of products.

    It is null where both are the same product.  Without ``learn`` it is the share of all companies that bought the offer, whatever
    else they bought.
    The names of all products pass through the driver; a catalogue is small.
    """
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers")).collect()
    catalogue = F.array(*[F.struct(F.lit(p).alias("offer"), F.lit(n).alias("offer_buyers")) for p, n in buyers])
    products = bought.sparkSession.createDataFrame(buyers, "product string, buyers long")
    offers = F.inline(catalogue.cast("array<struct<offer:string,offer_buyers:long>>"))
    grid = products.select("product", "buyers", offers)
    other = F.col("product") != F.col("offer")
    share = F.col("offer_buyers") / F.lit(float(max(1, bought.select("company").distinct().count())))
    if not learn:
        return grid.select("product", "offer", F.when(other, share).alias("chance"))
    pairs = buyers_of_both(bought).withColumnRenamed("other_product", "offer")
    both = F.coalesce("companies", F.lit(0))
    chance = (both + PRIOR_BUYERS * share) / (F.col("buyers") + PRIOR_BUYERS)
    return grid.join(pairs, ["product", "offer"], "left").select("product", "offer", F.when(other, chance).alias("chance"))


def next_products(bought: DataFrame, chances: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` likeliest products that each company has not bought yet.

    The score is the mean chance over the products it has.  Equal scores are
    ordered by name.  A company's products are brought together before they are
    joined to the offers: there are many times more offers than products, and
    these are scored and ranked where they are made.
    """
    offers = bought.select("company", "product").repartition("company").join(chances, "product")
    # A product that a company has comes once without a chance.
    scored = offers.groupBy("company", F.col("offer").alias("product")).agg(
        F.avg("chance").alias("score"), F.count_if(F.col("chance").isNull()).alias("owned")
    )
    ranked = top_n_per_group(scored.where("owned = 0"), ["company"], [F.desc("score"), F.asc("product")], n, "offer_rank")
    return ranked.select("company", "offer_rank", "product", "score")


def offer_quality(deals: DataFrame, n: int = 3, share: float = 0.8, bought: DataFrame | None = None) -> DataFrame:
    """How many offers companies later took up, beside offers of the bestsellers.

    Offers are learned from the first ``share`` of the period that the sales span;
    a hit is a first purchase of an offered product after it.  ``bought`` are the
    first purchases in ``deals``, where they are at hand.
    """
    first, last = deals.agg(F.unix_micros(F.min("sold_at")), F.unix_micros(F.max("sold_at"))).first()
    until = F.timestamp_micros(F.lit(int((first or 0) + share * ((last or 0) - (first or 0)))))
    bought = bought or written(first_purchases(deals), "first-purchases")
    known, later = bought.where(F.col("first_sold_at") <= until), bought.where(F.col("first_sold_at") > until)
    rows = []
    for method, learn in (("offers", True), ("bestsellers", False)):
        chances = written(purchase_chances(known, learn), f"{method}-chances")
        offers = written(next_products(known, chances, n), method)
        rows.append((method, offers.count(), offers.join(later, ["company", "product"], "left_semi").count()))
    return deals.sparkSession.createDataFrame(rows, "method string, offers long, hits long")


def company_next_products(deals: DataFrame, quality_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` products to offer next to each company, learned from all purchases.

    How well such offers would have done on later sales is written to
    ``quality_dir`` and logged, beside the bestsellers.
    """
    bought = written(first_purchases(deals), "first-purchases")
    quality = offer_quality(deals, n, bought=bought)
    quality.write.parquet(quality_dir)
    for method, offers, hits in quality.collect():
        log.info("%s: %d of %d were bought later", method, hits, offers)
    return next_products(bought, written(purchase_chances(bought), "purchase-chances"), n)


def company_retention_cohorts(deals: DataFrame) -> DataFrame:
    """Companies that buy again in later months, by the UTC month of their first purchase."""
    company = F.lower(F.trim("company")).alias("company")
    counted = deals.where((F.col("quantity") > 0) & F.col("company").isNotNull())
    active = written(counted.select(company, month_start("sold_at").alias("month")).distinct(), "active-months")
    cohorts = active.groupBy("company").agg(F.min("month").alias("cohort"))
    since = F.round(F.months_between("month", "cohort")).cast("int")
    counts = active.join(cohorts, "company").groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("companies"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    retention = F.col("companies") * 100 / F.col("cohort_size")
    return counts.join(sizes, "cohort").select(
        "cohort", "months_since", "companies", "cohort_size", retention.alias("retention_pct")
    )


def company_value_scores(deals: DataFrame) -> DataFrame:
    """Companies scored from 1 to 5 by how recently, how often and how much they bought.

    A score says which fifth of all companies does worse; equal companies score the
    same.  Values are counted before they are ranked, so no task sorts all companies.
    """
    sales = sales_once(deals, "company", "quantity", "sold_at").where((F.col("quantity") > 0) & F.col("company").isNotNull())
    totals = sales.groupBy(F.lower(F.trim("company")).alias("company")).agg(
        F.max(utc_date("sold_at")).alias("latest"), F.count("*").alias("orders"), F.sum("quantity").alias("units")
    )
    totals = written(totals, "company-totals")
    last = F.lit(totals.agg(F.max("latest")).first()[0]).cast("date")
    out = totals.withColumn("recency_days", F.date_diff(last, "latest"))

    # The higher a measure, the better.
    measures = {"recency": -F.col("recency_days"), "orders": F.col("orders"), "units": F.col("units")}
    pairs = [F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in measures.items()]
    ranked = counted_values(out.select(F.inline(F.array(*pairs))), ["measure"], "value")
    score = (1 + F.floor(5 * F.col("_below") / F.col("_n"))).cast("int")
    scores = written(ranked.select("_g.measure", F.col("_v").alias("value"), score.alias("score")), "company-scores")
    for measure, value in measures.items():
        own = scores.where(F.col("measure") == measure).select(F.col("value").alias("_value"), F.col("score").alias(f"{measure}_score"))
        out = out.join(own, value.cast("double") == F.col("_value")).drop("_value")
    return out.select("company", "recency_days", "orders", "units", *[f"{m}_score" for m in measures])


def company_name_matches(deals: DataFrame) -> DataFrame:
    """Pairs of company names that differ in spacing, punctuation or one character.

    Only letters and digits are compared.  ``edits`` is 0 where these agree and 1
    where one of them is added, dropped or replaced.
    """
    named = deals.where(F.col("company").isNotNull()).groupBy(F.lower(F.trim("company")).alias("company"))
    names = named.agg(F.count_distinct("id").alias("deals"))
    names = names.withColumn("core", F.regexp_replace("company", r"[^\p{L}\p{Nd}]", "")).where("core != ''")
    names = written(names, "company-names")
    a, b = (names.select(*[F.col(c).alias(f"{c}_{side}") for c in names.columns]) for side in "ab")
    same = a.join(b, (F.col("core_a") == F.col("core_b")) & (F.col("company_a") < F.col("company_b")))
    near = one_edit_pairs(names.select("core").distinct(), "core").join(a, "core_a").join(b, "core_b")
    columns = [f"{c}_{side}" for c in ("company", "deals") for side in "ab"]
    pairs = same.select(*columns, F.lit(0).alias("edits")).union(near.select(*columns, F.lit(1).alias("edits")))
    # Pairs of cores come in an order of their own.
    first = F.col("company_a") < F.col("company_b")
    return pairs.select(
        F.least("company_a", "company_b").alias("company_a"),
        F.greatest("company_a", "company_b").alias("company_b"),
        "edits",
        F.when(first, F.col("deals_a")).otherwise(F.col("deals_b")).alias("deals_a"),
        F.when(first, F.col("deals_b")).otherwise(F.col("deals_a")).alias("deals_b"),
    )


# Reference SQL (DuckDB).

COUNTED_CTE = """d AS (
  SELECT lower(trim(company)) AS company, lower(trim(product_sold)) AS product, sold_at
  FROM deals WHERE quantity > 0 AND company IS NOT NULL
)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {COUNTED_CTE},
b AS (SELECT DISTINCT company, product FROM d WHERE product IS NOT NULL),
n AS (SELECT product, count(*) AS buyers FROM b GROUP BY product)
SELECT x.product, y.product AS other_product, count(*)::BIGINT AS companies,
       count(*) / any_value(n.buyers) AS confidence,
       (count(*) / any_value(n.buyers)) / (any_value(m.buyers) / (SELECT count(DISTINCT company) FROM b)) AS lift
FROM b x JOIN b y ON x.company = y.company AND x.product <> y.product
JOIN n ON n.product = x.product JOIN n m ON m.product = y.product
GROUP BY x.product, y.product
"""

COMPANY_RETENTION_COHORTS_SQL = f"""
WITH {COUNTED_CTE},
a AS (SELECT DISTINCT company, CAST(date_trunc('month', sold_at AT TIME ZONE 'UTC') AS DATE) AS month FROM d),
c AS (SELECT company, min(month) AS cohort FROM a GROUP BY company),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since, count(*)::BIGINT AS companies,
       any_value(s.cohort_size)::BIGINT AS cohort_size, count(*) * 100 / any_value(s.cohort_size) AS retention_pct
FROM a JOIN c USING (company) JOIN s USING (cohort) GROUP BY c.cohort, months_since
"""

COMPANY_VALUE_SCORES_SQL = f"""
WITH {SALES_ONCE_CTE},
c AS (
  SELECT lower(trim(company)) AS company, max(CAST(sold_at AT TIME ZONE 'UTC' AS DATE)) AS latest,
         count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units
  FROM s WHERE quantity > 0 AND company IS NOT NULL GROUP BY 1
),
r AS (SELECT *, date_diff('day', latest, (SELECT max(latest) FROM c))::INTEGER AS recency_days, count(*) OVER () AS n FROM c)
SELECT company, recency_days, orders, units,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS orders_score,
       (1 + 5 * (rank() OVER (ORDER BY units) - 1) // n)::INTEGER AS units_score
FROM r
"""
