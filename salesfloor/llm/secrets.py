"""Secret scans over content-addressed texts, with a ledger of what was scanned.

Each text is a blob, addressed by its SHA-256.  The ledger has one row for each
blob and version of the rules.  A run scans only pairs that the ledger lacks,
appends them, and joins the findings back to every document with that text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.common import let, unused_name
from salesfloor.session import written
from salesfloor.sources.files import exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    # Up to the END line; without one, what can be part of a key.  Line breaks may be escaped.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
        r"|(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|\s++|\\++[nrt/]?+|[A-Za-z0-9+/=]++)*+)",
        0,
        1,
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 1),
)
#: Change this whenever a rule changes, so that all texts are scanned again.
RULES_VERSION = "2"

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Places of a rule's matches: what lies between them tells where they start."""

    def placed(between: Column, whole: Column, part: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

        def step(state: Column, i: Column) -> Column:
            begin = state["at"] + F.char_length(F.get(between, i))
            end = begin + F.char_length(F.get(whole, i))
            span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
            long_enough = F.char_length(F.get(part, i)) >= rule.least
            found = F.when(long_enough, F.concat(state["found"], F.array(span))).otherwise(state["found"])
            return F.struct(end.alias("at"), found.alias("found"))

        return F.aggregate(F.sequence(F.lit(0), F.size(whole) - 1), start, step, lambda s: s["found"])

    pattern = F.lit(rule.pattern)
    found = let(
        F.split(text, rule.pattern, -1),
        lambda between: let(
            F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda whole: placed(between, whole, whole)
            if rule.group == 0
            else let(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda part: placed(between, whole, part)),
        ),
    )
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def find_spans(text: Column) -> Column:
    """All findings in a text as (start, kind, end), in code points and in order."""
    return F.array_sort(F.concat(*(_spans(text, rule, i) for i, rule in enumerate(RULES))))


def describe(spans: Column, kinds: int = len(RULES)) -> Column:
    """Findings of the first ``kinds`` rules as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(r.kind) for r in RULES))
    few = F.filter(spans, lambda s: s["kind"] < kinds)
    return F.array_join(
        F.transform(few, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with one more column, the last: its findings.

    ``ledger`` is a folder that grows with every run.  Null texts have no
    findings.  Equal texts are scanned once, whatever their number.
    """
    spark = docs.sparkSession
    blob = unused_name(docs, "_blob")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn(blob, F.sha2(text, 256))

    def scanned() -> DataFrame:
        rows = spark.read.schema(f"blob string, rules string, spans {SPANS}").parquet(ledger)
        return rows.where(F.col("rules") == RULES_VERSION).drop("rules")

    unseen = keyed.select(F.col(blob).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if exists(spark, ledger):
        unseen = unseen.join(scanned(), "blob", "left_anti")
    found = unseen.select("blob", F.lit(RULES_VERSION).alias("rules"), find_spans(F.col("text")).alias("spans"))
    found.write.mode("append").parquet(ledger)

    # Few texts have findings, so only these meet the documents again.  They are
    # written first, so that Spark can split the rows of a very common text.
    name = unused_name(keyed, "_spans")
    hits = scanned().where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias(name))
    hits = written(hits.withColumnRenamed("blob", blob), "secret-hits")
    joined = keyed.join(hits, blob, "left").drop(blob)
    return joined.withColumn(name, F.coalesce(name, F.array().cast(SPANS)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each finding, or run of overlapping ones, replaced."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(wide: Column) -> Column:
        # In UTF-32 a place in the text is found without reading what is before it.
        def gap(begin: Column, length: Column) -> Column:
            return F.decode(F.substring(wide, begin * 4 + 1, length * 4), "UTF-32")

        def step(state: Column, s: Column) -> Column:
            more = F.concat(state["parts"], F.array(gap(state["at"], s["start"] - state["at"]), F.lit(mark)))
            parts = F.when(s["start"] >= state["at"], more).otherwise(state["parts"])
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

        end = F.octet_length(wide)
        return F.aggregate(
            spans, start, step, lambda s: F.array_join(F.concat(s["parts"], F.array(gap(s["at"], end))), "")
        )

    return F.when(F.size(spans) > 0, let(F.encode(text, "UTF-32"), cut)).otherwise(text)
