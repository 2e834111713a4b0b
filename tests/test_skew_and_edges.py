"""Patients with very many events, and rows at the edge of what reports and files expect."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.operators import approx, features, metrics, quality
from cohortkit.plans.features import align_to_index, windowed_events
from cohortkit.sources import delimited

DAY = dt.date(2015, 1, 1)


@pytest.fixture
def skewed_tables(spark, tmp_path):
    """One patient holds most rows of an event table of several files."""
    events = spark.range(0, 60_000, 1, 12).selectExpr(
        "CASE WHEN id % 10 < 8 THEN 1L ELSE id END patient_id",
        "concat('LAB', id % 7) event_id",
        "repeat(sha2(string(id), 256), 4) event_description",
        "date_add(DATE'2015-01-01', CAST(id % 50 AS INT)) event_date",
        "1.0D value",
    )
    events.write.parquet(str(tmp_path / "clinical_events.parquet"))
    outcomes = spark.createDataFrame([(5, DAY, 1)], "patient_id long, outcome_date date, label int")
    outcomes.write.parquet(str(tmp_path / "mortality_outcomes.parquet"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield str(tmp_path)
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("job", [align_to_index, windowed_events])
def test_join_of_a_frequent_patient_is_split(spark, skewed_tables, job):
    rows = job(spark, skewed_tables)
    assert len(rows.collect()) == 60_000
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_audit_and_sketch_joins_of_a_frequent_patient_are_split(spark, skewed_tables):
    events = spark.read.parquet(f"{skewed_tables}/clinical_events.parquet")
    outcomes = spark.read.parquet(f"{skewed_tables}/mortality_outcomes.parquet")
    feature_map = spark.createDataFrame([("LAB0", 0)], "event_id string, feature_id int")
    for report in (approx.approx_top_codes(events, outcomes), quality.event_quality_report(events, outcomes, feature_map)):
        assert report.collect()
        assert "skew=true" in report._jdf.queryExecution().executedPlan().toString()


def test_daily_sums_give_the_same_features(spark, skewed_tables):
    events = spark.read.parquet(f"{skewed_tables}/clinical_events.parquet")
    outcomes = spark.read.parquet(f"{skewed_tables}/mortality_outcomes.parquet")
    daily = features.windowed_days(events, outcomes)
    assert daily.where("patient_id = 1").count() <= 7 * 50
    plain = features.windowed_events(events, outcomes)
    for aggregate in (features.aggregate_by_family, features.aggregate_counts):
        assert sorted(aggregate(daily).collect()) == sorted(aggregate(plain).collect())


def test_confusion_matrix_counts_unlisted_predictions(spark):
    predicted = spark.createDataFrame([(0, 0), (0, 4), (1, 1)], "label int, prediction int")
    classes = spark.createDataFrame([(0,), (1,)], "label int")
    got = {(r.true_class, r.predicted_class): r.share for r in metrics.confusion_matrix(predicted, classes).collect()}
    assert got == {(0, 0): 0.5, (0, 1): 0.0, (1, 0): 0.0, (1, 1): 1.0}


def test_csv_keeps_line_breaks_and_empty_text(spark, tmp_path):
    rows = [(1, "LAB1", "two\nlines", DAY, 1.0), (2, "LAB2", "", DAY, None), (3, None, None, None, 2.0), (4, "L", 'a "b", c', DAY, 0.5)]
    table = spark.createDataFrame(rows, "patient_id long, event_id string, event_description string, timestamp date, value double")
    delimited.write_csv(table, str(tmp_path / "events"))
    got = delimited.read_events_csv(spark, str(tmp_path / "events"), multi_line=True)
    assert sorted(tuple(r) for r in got.collect()) == rows
