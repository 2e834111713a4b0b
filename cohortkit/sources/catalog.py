"""Registering the event and outcome tables and the cohort views for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("events", "mortality", "dead_events", "alive_events")


def register_tables(spark: SparkSession, events: DataFrame, outcomes: DataFrame) -> None:
    """Drop and recreate 'events', 'mortality', 'dead_events' and 'alive_events' as
    temporary views; registering again replaces them.  The cohorts use EXISTS and
    NOT EXISTS, so a null outcome id never empties the alive view."""
    for name in TABLE_NAMES:
        spark.catalog.dropTempView(name)  # a stored table of that name keeps its rows and is hidden
    events.createOrReplaceTempView("events")
    outcomes.createOrReplaceTempView("mortality")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW dead_events AS SELECT * FROM events e "
        "WHERE EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW alive_events AS SELECT * FROM events e "
        "WHERE NOT EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)"
    )


def table_counts(spark: SparkSession) -> DataFrame:
    """Rows of each registered name, as (name, n_rows)."""
    parts = [f"SELECT '{n}' AS name, count(*) AS n_rows FROM {n}" for n in TABLE_NAMES]
    return spark.sql(" UNION ALL ".join(parts))
