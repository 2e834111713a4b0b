"""Visit-sequence queries against DuckDB, plus worked examples of the category rule."""

from __future__ import annotations

import os

import pytest


def test_category_examples(spark):
    from pyspark.sql import functions as F

    from cohortkit.functions.codes import icd9_category

    codes = ["4019", "V3000", "E8798", "042", "v3000", None, "401.9", "4019 ", "V1"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(icd9_category(F.col("c"))).collect()]
    assert got == ["401", "V30", "E879", "042", "v300", None, "401", "401", "V1"]
