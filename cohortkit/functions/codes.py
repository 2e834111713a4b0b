"""Expressions over event and diagnosis codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code families of the event log, recognised by an exact, case-sensitive prefix.
FEATURE_FAMILIES = ("DIAG", "DRUG", "LAB")
ALL_FAMILIES = ("DIAG", "DRUG", "LAB", "PROC")


def starts_with(code: Column, prefix: str) -> Column:
    """True when ``code`` starts with ``prefix`` exactly; null codes give false."""
    return F.coalesce(code.startswith(prefix), F.lit(False))


def has_family(code: Column, families: Sequence[str] = FEATURE_FAMILIES) -> Column:
    """True when ``code`` starts with one of ``families``; written as ORed prefix
    tests so that the Parquet reader receives them as pushed filters."""
    cond = None
    for fam in families:
        c = code.startswith(fam)
        cond = c if cond is None else (cond | c)
    return cond


def family_of(code: Column, families: Sequence[str] = FEATURE_FAMILIES) -> Column:
    """The family prefix a code starts with, or null when it has none."""
    expr = F.lit(None).cast("string")
    for fam in reversed(list(families)):
        expr = F.when(code.startswith(fam), F.lit(fam)).otherwise(expr)
    return expr


def icd9_category(code: Column) -> Column:
    """Diagnosis category: 4 characters when the code is led by an ASCII letter
    other than upper-case 'V', otherwise 3; shorter codes stay whole."""
    first = F.substring(code, 1, 1)
    long_form = first.rlike("^[A-Za-z]$") & (first != F.lit("V"))
    return F.when(code.isNull(), F.lit(None).cast("string")).when(
        long_form, F.substring(code, 1, 4)
    ).otherwise(F.substring(code, 1, 3))
