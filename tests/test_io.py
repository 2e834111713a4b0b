"""Readers and writers round-trip their tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from cohortkit.sources import delimited as IO
from tests.conftest import data_root


def test_event_csv_round_trip_keeps_text(spark):
    # made up for the test: blanks, leading zeros, quotes, commas and a NaN
    rows = [
        (1, " 00420", 'a "quoted", note', dt.date(2012, 1, 2), float("nan")),
        (2, "diag7 ", None, None, None),
        (3, "LAB1", "x" * 4000, dt.date(1900, 1, 1), -1.5),
    ]
    df = spark.createDataFrame(
        rows, "patient_id long, event_id string, event_description string, timestamp date, value double"
    )
    path = tempfile.mkdtemp(prefix="cohortkit-csv-") + "/events"
    IO.write_csv(df, path)
    got = sorted(IO.read_events_csv(spark, path).collect())
    assert [r.event_id for r in got] == [" 00420", "diag7 ", "LAB1"]
    assert got[0].event_description == 'a "quoted", note'
    assert got[0].value is None and got[2].value == -1.5
    assert got[1].event_date is None and got[2].event_date == dt.date(1900, 1, 1)
    assert len(got[2].event_description) == 4000


def test_admission_csv_reader(spark):
    src = spark.read.parquet(os.path.join(data_root(), "sf0.01", "admissions.parquet"))
    path = tempfile.mkdtemp(prefix="cohortkit-adm-") + "/adm"
    IO.write_csv(src.select("subject_id", "hadm_id", "admit_time"), path, ["SUBJECT_ID", "HADM_ID", "ADMITTIME"])
    got = IO.read_admissions_csv(spark, path)
    assert got.columns == ["subject_id", "hadm_id", "admit_time"]
    assert sorted(got.collect()) == sorted(src.select("subject_id", "hadm_id", "admit_time").collect())


def test_predictions_round_trip(spark):
    pm = spark.read.parquet(os.path.join(data_root(), "sf0.01", "patient_mortality.parquet"))
    scores = pm.select("subject_id", (F.col("subject_id") % 997 / 997.0).alias("mortality"))
    path = tempfile.mkdtemp(prefix="cohortkit-pred-") + "/pred"
    IO.write_predictions(scores, path)
    back = dict(IO.read_predictions(spark, path).collect())
    want = dict(scores.collect())
    assert back.keys() == want.keys()
    assert all(math.isclose(back[k], want[k], rel_tol=0, abs_tol=0) for k in want)
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "SUBJECT_ID,MORTALITY"
