"""Validation of the raw inputs: every row gets a status and, if rejected, a reason.

Each check is a column expression evaluated row by row inside one stage.
Repeated rows are marked with ``operators.dedup.mark_first_in_group``, which
finds the first row of each group with a partial aggregate and matches rows
back on a unique row tag (a Parquet row's file and position), so a key holding
a third of all rows is never gathered in one task and nothing depends on the
order in which partitions are computed.  The result has exactly one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.text import OUTCOMES, canonical_area, canonical_outcome
from salesfloor.operators.dedup import add_row_tag, mark_first_in_group

CLEAN = "clean"
QUARANTINED = "quarantined"


def _first_failing(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or NULL when all pass."""
    expr = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _with_repeats(df: DataFrame, key_cols: list[str], conflict_key: str | None, tags: list[str]) -> DataFrame:
    """Fill ``_reason`` for conflicting ids and repeated rows among passing rows.

    With ``conflict_key`` set, an id whose passing rows are not all identical
    marks each of them ``conflicting_id``.  Of the remaining passing rows,
    every row but the first of its group is ``duplicate``.
    """
    cols = [c for c in df.columns if c != "_reason" and c not in tags]
    passing = F.col("_reason").isNull()
    if conflict_key is not None:
        distinct_rows = df.where(passing).groupBy(*cols).agg(F.lit(1).alias("_one"))
        conflicting = (
            distinct_rows.groupBy(conflict_key)
            .agg(F.count(F.lit(1)).alias("_variants"))
            .where(F.col("_variants") > 1)
            .select(F.col(conflict_key).alias("_conflict_id"))
        )
        df = df.join(conflicting, df[conflict_key] == conflicting["_conflict_id"], "left")
        df = df.withColumn(
            "_reason",
            F.when(passing & F.col("_conflict_id").isNotNull(), F.lit("conflicting_id")).otherwise(F.col("_reason")),
        ).drop("_conflict_id")
    df = mark_first_in_group(df, key_cols, F.col("_reason").isNull(), "_first", tags)
    return df.withColumn(
        "_reason", F.when(F.col("_first") == F.lit(False), F.lit("duplicate")).otherwise(F.col("_reason"))
    ).drop("_first")


def _finish(df: DataFrame, columns: list[str], clean_values: dict[str, Column]) -> DataFrame:
    ok = F.col("_reason").isNull()
    out = [F.when(ok, clean_values[c]).otherwise(F.col(c)).alias(c) if c in clean_values else F.col(c) for c in columns]
    status = F.when(ok, F.lit(CLEAN)).otherwise(F.lit(QUARANTINED)).alias("status")
    return df.select(*out, status, F.col("_reason").alias("reason"))


def validate_employee_calls(calls: DataFrame) -> DataFrame:
    """Status and reason for every call-statistics row.

    Checks in order: unknown department (``bad_area``), a missing count
    (``missing_count``), a negative count (``negative_count``), more successes
    than calls (``more_successes_than_calls``); then ``conflicting_id`` and
    ``duplicate``.  Clean rows carry the canonical department name.
    """
    cm, cs = F.col("calls_made"), F.col("calls_successful")
    reason = _first_failing(
        [
            (canonical_area("area").isNull(), "bad_area"),
            (cm.isNull() | cs.isNull(), "missing_count"),
            ((cm < 0) | (cs < 0), "negative_count"),
            (cs > cm, "more_successes_than_calls"),
        ]
    )
    cols = ["id", "area", "calls_made", "calls_successful"]
    tagged, tags = add_row_tag(calls)
    df = _with_repeats(tagged.select(*cols, *tags).withColumn("_reason", reason), ["id"], "id", tags)
    return _finish(df, cols, {"area": canonical_area("area")})


def validate_employee_info(info: DataFrame) -> DataFrame:
    """Status and reason for every personal-data row.

    Checks in order: a missing or blank name (``missing_name``), a missing or
    negative amount (``bad_amount``); then ``conflicting_id`` and
    ``duplicate``.  Clean rows have their name stripped of outer whitespace.
    """
    reason = _first_failing(
        [
            (F.col("name").isNull() | (F.trim("name") == F.lit("")), "missing_name"),
            (F.col("sales_amount").isNull() | (F.col("sales_amount") < 0), "bad_amount"),
        ]
    )
    cols = ["id", "name", "address", "sales_amount"]
    tagged, tags = add_row_tag(info)
    df = _with_repeats(tagged.select(*cols, *tags).withColumn("_reason", reason), ["id"], "id", tags)
    return _finish(df, cols, {"name": F.regexp_replace("name", r"^\s+|\s+$", "")})


def validate_deals(deals: DataFrame) -> DataFrame:
    """Status and reason for every row of the sales feed.

    Checks in order: ``missing_caller``, ``missing_product``,
    ``missing_country``, ``bad_quantity`` (NULL or 0; returns are negative and
    pass); then every replayed copy of a passing sale is ``duplicate``.
    """
    q = F.col("quantity")
    reason = _first_failing(
        [
            (F.col("caller_id").isNull(), "missing_caller"),
            (F.col("product_sold").isNull(), "missing_product"),
            (F.col("country").isNull(), "missing_country"),
            (q.isNull() | (q == 0), "bad_quantity"),
        ]
    )
    cols = list(deals.columns)
    tagged, tags = add_row_tag(deals)
    df = _with_repeats(tagged.withColumn("_reason", reason), ["id"], None, tags)
    return _finish(df, cols, {})


def validate_call_log(log: DataFrame) -> DataFrame:
    """Status and reason for every call-log record.

    Checks in order: an unrecognised outcome (``bad_outcome``), a missing or
    negative duration (``bad_duration``); then every replayed copy of a
    passing call is ``duplicate``.  Clean rows carry the canonical outcome.
    """
    reason = _first_failing(
        [
            (~F.coalesce(canonical_outcome("outcome").isin(*OUTCOMES), F.lit(False)), "bad_outcome"),
            (F.col("duration_s").isNull() | (F.col("duration_s") < 0), "bad_duration"),
        ]
    )
    cols = list(log.columns)
    tagged, tags = add_row_tag(log)
    df = _with_repeats(tagged.withColumn("_reason", reason), ["call_id"], None, tags)
    return _finish(df, cols, {"outcome": canonical_outcome("outcome")})


def write_validated(validated: DataFrame, out: str) -> DataFrame:
    """Write the validated rows in one pass, clean and quarantined rows in separate folders.

    The table is partitioned by status, so ``<out>/status=clean`` is the clean
    table and ``<out>/status=quarantined`` the quarantine table with reasons,
    and the validation runs once.  Returns all rows as written.
    """
    validated.write.mode("errorifexists").partitionBy("status").parquet(out)
    return validated.sparkSession.read.schema(validated.schema).parquet(out).select(*validated.columns)


def split_by_status(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows (input columns only) and the quarantined rows with reasons."""
    value_cols = [c for c in validated.columns if c not in ("status", "reason")]
    clean = validated.where(F.col("status") == F.lit(CLEAN)).select(*value_cols)
    quarantine = validated.where(F.col("status") == F.lit(QUARANTINED))
    return clean, quarantine


# Reference SQL (DuckDB).  Repeats are numbered with row_number, which is
# fine for checking small tables.

def _validation_sql(table: str, cols: list[str], reason: str, key: str, conflicts: bool, clean: dict[str, str]) -> str:
    col_list = ", ".join(cols)
    conflict_cte = ""
    conflict_case = ""
    if conflicts:
        conflict_cte = f""", conflicted AS (
  SELECT {key} FROM (SELECT DISTINCT {col_list} FROM r WHERE reason IS NULL) GROUP BY {key} HAVING count(*) > 1
), r2 AS (
  SELECT r.* EXCLUDE (reason),
         CASE WHEN r.reason IS NULL AND r.{key} IN (SELECT {key} FROM conflicted) THEN 'conflicting_id'
              ELSE r.reason END AS reason
  FROM r
)"""
        base = "r2"
    else:
        base = "r"
    out_cols = ", ".join(
        f"CASE WHEN reason IS NULL THEN {clean[c]} ELSE {c} END AS {c}" if c in clean else c for c in cols
    )
    return f"""
WITH r AS (SELECT {col_list}, {reason} AS reason FROM {table}){conflict_cte},
n AS (
  SELECT *, CASE WHEN reason IS NULL
                 THEN row_number() OVER (PARTITION BY {key}, (reason IS NULL) ORDER BY {key}) END AS k
  FROM {base}
), f AS (
  SELECT * EXCLUDE (reason, k), CASE WHEN reason IS NULL AND k > 1 THEN 'duplicate' ELSE reason END AS reason FROM n
)
SELECT {out_cols}, CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason FROM f
"""


INGEST_EMPLOYEE_CALLS_SQL = _validation_sql(
    "employee_calls",
    ["id", "area", "calls_made", "calls_successful"],
    """CASE WHEN lower(trim(area)) IS NULL OR lower(trim(area)) NOT IN ('marketing', 'it', 'games', 'finance', 'hr')
            THEN 'bad_area'
            WHEN calls_made IS NULL OR calls_successful IS NULL THEN 'missing_count'
            WHEN calls_made < 0 OR calls_successful < 0 THEN 'negative_count'
            WHEN calls_successful > calls_made THEN 'more_successes_than_calls' END""",
    "id",
    True,
    {
        "area": """CASE lower(trim(area)) WHEN 'marketing' THEN 'Marketing' WHEN 'it' THEN 'IT'
                   WHEN 'games' THEN 'Games' WHEN 'finance' THEN 'Finance' WHEN 'hr' THEN 'HR' END"""
    },
)

INGEST_EMPLOYEE_INFO_SQL = _validation_sql(
    "employee_info",
    ["id", "name", "address", "sales_amount"],
    """CASE WHEN name IS NULL OR trim(name) = '' THEN 'missing_name'
            WHEN sales_amount IS NULL OR sales_amount < 0 THEN 'bad_amount' END""",
    "id",
    True,
    {"name": "regexp_replace(name, '^\\s+|\\s+$', '', 'g')"},
)

INGEST_DEALS_SQL = _validation_sql(
    "deals",
    ["id", "caller_id", "company", "recipient", "age", "country", "product_sold", "quantity", "sold_at"],
    """CASE WHEN caller_id IS NULL THEN 'missing_caller' WHEN product_sold IS NULL THEN 'missing_product'
            WHEN country IS NULL THEN 'missing_country' WHEN quantity IS NULL OR quantity = 0 THEN 'bad_quantity' END""",
    "id",
    False,
    {},
)

INGEST_CALL_LOG_SQL = _validation_sql(
    "call_log",
    ["call_id", "caller_id", "started_at", "duration_s", "outcome", "received_at"],
    """CASE WHEN outcome IS NULL OR replace(lower(trim(outcome)), ' ', '_')
                 NOT IN ('sale', 'no_sale', 'no_answer', 'voicemail', 'callback') THEN 'bad_outcome'
            WHEN duration_s IS NULL OR duration_s < 0 THEN 'bad_duration' END""",
    "call_id",
    False,
    {"outcome": "replace(lower(trim(outcome)), ' ', '_')"},
)
