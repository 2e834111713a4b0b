"""Follow-up jobs against DuckDB, tables that outlive a session, and splits that keep groups whole."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cohortkit.operators.grouped_split import recording_groups
from cohortkit.operators.metrics import roc_auc, roc_auc_by_group
from cohortkit.sources.durable import COHORT_VIEWS, attach_tables, store_tables


def test_stored_tables_in_later_sessions(spark, tmp_path):
    day, folder = dt.date(2015, 1, 1), str(tmp_path / "tables")
    events = spark.createDataFrame([(1, "A", day, 1.0), (2, None, None, float("nan"))], "patient_id long, event_id string, event_date date, value double")
    outcomes = spark.createDataFrame([(1, day), (None, day)], "patient_id long, outcome_date date")
    for _ in range(2):
        store_tables({"events": events, "mortality": outcomes}, COHORT_VIEWS, folder)
    first = spark.newSession()
    first.sql("CREATE TEMPORARY VIEW events AS SELECT 1 AS other")
    assert attach_tables(first, folder) == {"events": "table", "mortality": "table", "dead_events": "view", "alive_events": "view"}
    assert first.table("events").schema == events.schema
    assert sorted(map(str, first.table("events").collect())) == sorted(map(str, events.collect()))
    assert [r.patient_id for r in first.table("dead_events").collect()] == [1]
    first.sql("INSERT INTO mortality VALUES (2, DATE'2015-01-01')")
    assert first.table("alive_events").count() == 0
    first.sql("DROP TABLE mortality")
    later = spark.newSession()
    attach_tables(later, folder)
    assert later.table("mortality").count() == 3 and later.table("dead_events").count() == 2


def test_recordings_are_linked_through_chains(spark):
    rows = [(9, 1), (8, 1), (8, 2), (7, 2), (7, 3), (3, 3), (5, None), (6, None), (4, 4)]
    table = spark.createDataFrame(rows, "recording_id long, subject_id long")
    got = dict(tuple(r) for r in recording_groups(table).collect())
    assert got == {9: 3, 8: 3, 7: 3, 3: 3, 5: 5, 6: 6, 4: 4}


def test_roc_areas_by_group_equal_single_ones(spark):
    rows = [(g, (i * 7 % 11) / 4, int(i * g % 3 == 0)) for g in (1, 2, 3) for i in range(1, 30)] + [(4, 0.5, 1)]
    scored = spark.createDataFrame(rows, "g int, score double, label int").repartition(5)
    got = {r.g: (r.auc, r.n_test) for r in roc_auc_by_group(scored, "g").collect()}
    for g in (1, 2, 4):
        want = roc_auc(scored.where(f"g = {g}")).first().auc
        assert got[g][0] == (want if want is None else pytest.approx(want)) and got[g][1] == sum(r[0] == g for r in rows)
