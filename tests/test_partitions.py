"""Tasks keep their size when tables grow."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import features, partitions
from cohortkit.plans import features as feature_plans
from cohortkit.plans import reports


@pytest.mark.parametrize("sums", ["windowed_days", "daily_sums"])
def test_more_events_mean_more_tasks(spark, monkeypatch, sums):
    events = spark.range(20_000).selectExpr(
        "id % 500 patient_id", "concat('LAB', id % 997) event_id", "DATE'2015-01-01' event_date", "1.0D value"
    )
    outcomes = spark.createDataFrame([], "patient_id long, outcome_date date, label int")
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    daily = features.windowed_days(events, outcomes) if sums == "windowed_days" else features.daily_sums(events)
    tasks = [r["count"] for r in daily.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 20_000 and len(tasks) > 90 and max(tasks) < 400


@pytest.fixture(scope="module")
def event_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in {
        "clinical_events": spark.range(2000).selectExpr(
            "id % 40 patient_id", "concat('LAB', id % 13) event_id", "DATE'2015-01-01' event_date", "1.0D value"
        ),
        "mortality_outcomes": spark.range(0, 40, 2).selectExpr("id patient_id", "DATE'2015-03-01' outcome_date", "1 label"),
        "event_feature_map": spark.range(13).selectExpr("cast(id as int) feature_id", "concat('LAB', id) event_id"),
    }.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        feature_plans.features_by_count,
        feature_plans.train_test_split,
        feature_plans.aggregate_by_family,
        feature_plans.aggregate_counts,
        feature_plans.labelled_samples,
        feature_plans.encode_features,
        reports.patient_mortality_prediction,
        feature_plans.feature_statistics,
        feature_plans.kfold_assign,
        feature_plans.write_svmlight,
        feature_plans.features_by_family,
        feature_plans.shuffle_splits,
    ],
)
def test_more_events_mean_more_tasks_in_a_query(spark, monkeypatch, event_tables, query):
    dealt = []

    def spread(*args, **options):
        dealt.append(partitions.spread(*args, **options))
        return dealt[-1]

    monkeypatch.setattr(features, "spread", spread)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    assert query(spark, event_tables).count() > 0
    assert [rows.rdd.getNumPartitions() for rows in dealt] == [40]
