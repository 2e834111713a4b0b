"""Formatting sparse samples as SVMLight text and parsing them back is exact up
to the six printed decimals."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions.svmlight import format_line
from cohortkit.sources.svmlight import parse_sample_lines

samples = st.lists(
    st.tuples(
        st.integers(0, 1),
        st.dictionaries(st.integers(0, 3189), st.floats(0, 1000, allow_nan=False, width=64), max_size=12),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=15, deadline=None)
@given(samples)
def test_format_then_parse(spark, rows):
    data = [(i, lbl, sorted(pairs.items())) for i, (lbl, pairs) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "line_no long, label int, features array<struct<feature_id:int,feature_value:double>>"
    )
    lines = df.select("line_no", format_line(F.col("label"), F.col("features")).alias("line"))
    back = {r.line_no: r for r in parse_sample_lines(lines).collect()}
    for i, lbl, pairs in data:
        r = back[i]
        assert r.valid and r.label == lbl
        assert [p.feature_id for p in r.features] == [f for f, _ in pairs]
        for p, (_, v) in zip(r.features, pairs):
            assert math.isclose(p.feature_value, math.floor(v * 1e6 + 0.5) / 1e6, abs_tol=1e-9)
