"""A small invented event history with results worked out by hand: cohort
statistics, index dates, the window, both feature modes and the sorted
vocabulary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.svmlight import format_line
from cohortkit.operators import cohorts as C
from cohortkit.operators import features as FT

# made up for the test: five patients, one without events, one with an unknown family
EVENTS = [
    (1, "DIAG1", "early", "2020-01-01", 1.0),
    (1, "DIAG1", "on the index date", "2020-03-01", 1.0),
    (1, "LAB1", "counted not summed", "2020-03-01", 7.5),
    (1, "DRUG1", "one day too late", "2020-03-02", 5.0),
    (2, "DIAG1", "day 2001", "2014-07-10", 1.0),
    (2, "DIAG1", "day 2000", "2014-07-11", 1.0),
    (2, "LAB1", "first", "2019-06-01", 3.0),
    (2, "LAB1", "second", "2019-06-01", 4.0),
    (2, "DRUG1", "summed", "2019-06-01", 4.0),
    (2, "LAB1", "null sets the index date", "2020-01-01", None),
    (3, "DRUG1", "single day", "2020-05-05", 2.0),
    (3, "PROC1", "unknown family", "2020-05-05", 1.0),
    (4, "DIAG1", "inside the gap", "2020-06-20", 1.0),
]
OUTCOMES = [(1, "2020-03-31", 1), (4, "2020-06-30", 1), (5, "2020-02-15", 1)]
FEATURE_MAP = [(1, "DIAG1"), (2, "DRUG1"), (3, "LAB1")]


@pytest.fixture(scope="module")
def inputs(spark):
    ev = spark.createDataFrame(
        [(p, c, d, dt.date.fromisoformat(t), v) for p, c, d, t, v in EVENTS],
        "patient_id long, event_id string, event_description string, event_date date, value double",
    )
    out = spark.createDataFrame(
        [(p, dt.date.fromisoformat(t), lab) for p, t, lab in OUTCOMES], "patient_id long, outcome_date date, label int"
    )
    fmap = spark.createDataFrame(FEATURE_MAP, "feature_id int, event_id string")
    return ev, out, fmap


def _by_cohort(df):
    return {r["cohort"]: tuple(r)[1:] for r in df.collect()}


def test_cohort_statistics(inputs):
    ev, out, _ = inputs
    prof = C.patient_profile(ev, out)
    assert _by_cohort(C.event_count_stats(prof)) == {"deceased": (2.5, 1, 4), "alive": (4.0, 2, 6)}
    assert _by_cohort(C.encounter_count_stats(prof)) == {"deceased": (2.0, 2.0, 1, 3), "alive": (2.5, 2.5, 1, 4)}
    assert _by_cohort(C.record_length_stats(prof)) == {
        "deceased": (30.5, 30.5, 0, 61),
        "alive": (1000.5, 1000.5, 0, 2001),
    }


def test_index_dates_and_window(inputs):
    ev, out, _ = inputs
    idx = {r.patient_id: r.index_date.isoformat() for r in C.index_dates(ev, out).collect()}
    assert idx == {1: "2020-03-01", 2: "2020-01-01", 3: "2020-05-05", 4: "2020-05-31", 5: "2020-01-16"}
    win = FT.windowed_events(ev, out)
    assert win.count() == 10
    valued = FT.drop_missing_values(win)
    assert valued.count() == 9
    assert valued.where("patient_id = 4").count() == 0


def _id_lines(features):
    vec = FT.sparse_vectors(features)
    return sorted(
        r[0] for r in vec.select(format_line(F.col("label"), F.col("features"), F.col("patient_id"))).collect()
    )


def test_family_feature_lines(inputs):
    ev, out, fmap = inputs
    assert _id_lines(FT.features_by_family(ev, out, fmap)) == [
        "1 1 1:1.000000 3:0.500000",
        "2 0 1:0.500000 2:1.000000 3:1.000000",
        "3 0 2:0.500000",
    ]


def test_count_feature_lines_and_vocabulary(inputs):
    ev, out, _ = inputs
    counts = FT.aggregate_counts(FT.windowed_events(ev, out))
    vocab = {r.event_id: r.feature_id for r in FT.vocabulary_sorted(counts).collect()}
    assert vocab == {"DIAG1": 0, "DRUG1": 1, "LAB1": 2, "PROC1": 3}
    assert _id_lines(FT.features_by_count(ev, out)) == [
        "1 1 0:1.000000 2:0.500000",
        "2 0 0:0.500000 1:1.000000 2:1.000000",
        "3 0 1:1.000000 3:1.000000",
    ]


def test_results_do_not_depend_on_partitioning(spark, inputs):
    ev, out, fmap = inputs
    a = sorted(FT.features_by_family(ev, out, fmap).collect())
    b = sorted(FT.features_by_family(ev.repartition(7), out.repartition(3), fmap).collect())
    assert a == b
