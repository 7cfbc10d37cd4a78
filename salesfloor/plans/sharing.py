"""Copies of the sales feed that may leave the company."""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.calendar import utc_date
from salesfloor.plans.deals import sales_once
from salesfloor.session import written


def coded(text: Column, key: bytes) -> Column:
    """A code for each different text (HMAC-SHA256), which only the key can reproduce.

    It is computed in Python on purpose: as a value in a built-in expression, the
    key would show in query plans and event logs.
    """

    @F.arrow_udf("string")
    def code(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            codes = [None if t is None else hmac.digest(key, t.encode(), "sha256").hex() for t in batch.to_pylist()]
            yield pa.array(codes, pa.string())

    return code(text)


def shareable_sales(deals: DataFrame, key: bytes, min_people: int = 5) -> DataFrame:
    """Each sale once, with a code for its recipient and an age only where many share it.

    Recipients are compared without outer spaces and in lower case.  An age is given
    as a band of ten years, and only if at least ``min_people`` different recipients
    of that company are in it.  Sales without a company are one group.  The key is
    written nowhere.
    """
    if not key:
        raise ValueError("the key for codes is empty")
    person = F.lower(F.trim("recipient")).alias("person")
    age_band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    company = F.lower(F.trim("company")).alias("company")

    # Copies of a sale name the same person, so people are counted without taking each sale once.
    people = deals.select(company, age_band, person).where("person IS NOT NULL AND age_band IS NOT NULL").distinct()
    groups = people.groupBy(F.col("company").alias("_company"), F.col("age_band").alias("_band")).agg(F.count("*").alias("_people"))
    # Written, so that Spark can split the sales of a very large customer in the join.
    common = written(groups.where(F.col("_people") >= min_people).drop("_people"), "common-ages")

    sales = sales_once(deals, "id", "recipient", "age", "company", "country", "product_sold", "quantity", "sold_at")
    rows = sales.select("id", person, age_band, company, "country", "product_sold", "quantity", utc_date("sold_at").alias("sold_on"))
    out = rows.join(common, F.col("company").eqNullSafe(F.col("_company")) & (F.col("age_band") == F.col("_band")), "left")
    # Codes are longer than names and hardly compress, so they are made after rows are moved.
    return out.withColumns({"person": coded(F.col("person"), key), "age_band": F.col("_band")}).select(*rows.columns)
