"""Canonical spellings of the dirty text codes in the inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five departments, in their canonical spelling.
DEPARTMENTS = ["Marketing", "IT", "Games", "Finance", "HR"]

# The recognised call outcomes, in canonical form.
OUTCOMES = ["sale", "no_sale", "no_answer", "voicemail", "callback"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_outcome(outcome: Column | str) -> Column:
    """Outer spaces removed, lower case, inner spaces as underscores."""
    return F.regexp_replace(F.lower(F.trim(_col(outcome))), " ", "_")


def is_sale(outcome: Column | str) -> Column:
    """True when the outcome, trimmed and ignoring case, is ``sale``.

    NULL outcomes give False, so the flag can be counted directly.
    """
    return F.coalesce(F.lower(F.trim(_col(outcome))) == F.lit("sale"), F.lit(False))


def canonical_area(area: Column | str) -> Column:
    """The canonical department name, or NULL for an unknown department."""
    key = F.lower(F.trim(_col(area)))
    expr = None
    for name in DEPARTMENTS:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def canonical_op(op: Column | str) -> Column:
    """A change-feed operation trimmed and lower-cased."""
    return F.lower(F.trim(_col(op)))
