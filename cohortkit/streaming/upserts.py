"""Keyed running aggregates kept by Structured Streaming state and upserted per batch.

The streaming aggregation holds one state row per key and emits, in update
mode, only the keys a micro-batch changed; each batch upserts those rows into
a versioned keyed table.  State and offsets live in the checkpoint, so a
restarted job continues without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.cohorts import PREDICTION_GAP_DAYS
from cohortkit.streaming.common import COMPACT_EVERY, KeyedLog, compact_now, read_stream, run_available
from cohortkit.streaming.ingest import EVENT_SCHEMA

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("outcome_date", T.DateType()),
        T.StructField("label", T.IntegerType()),
    ]
)

OUTCOME_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("outcome_date", T.DateType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("n_reports", T.LongType()),
    ]
)

CODE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("n_valued", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
    ]
)

INDEX_SCHEMA = T.StructType(
    [T.StructField("patient_id", T.LongType()), T.StructField("index_date", T.DateType())]
)


def upsert_outcomes(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> KeyedLog:
    """Merge outcome rows into a table keyed by patient: earliest date, label 1, number
    of reports.  Rows without a patient id are set aside in ``out_dir/unkeyed``."""
    table = KeyedLog(f"{out_dir}/outcomes", ["patient_id"])
    stream = read_stream(spark, source, OUTCOME_SCHEMA, max_files_per_trigger)
    unkeyed = stream.where(F.col("patient_id").isNull())
    keyed = (
        stream.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("outcome_date").alias("outcome_date"), F.count(F.lit(1)).alias("n_reports"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select("patient_id", "outcome_date", F.lit(1).alias("label"), "n_reports"), batch_id)
        if compact_now(batch_id, compact_every):
            table.compact(spark, OUTCOME_TABLE_SCHEMA)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/unkeyed/batch_id={batch_id}")

    run_available(keyed, merge, f"{out_dir}/checkpoint", "update")
    run_available(unkeyed, set_aside, f"{out_dir}/checkpoint_unkeyed")
    return table


def count_codes(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> KeyedLog:
    """Running per (patient, code) counts and date bounds, upserted after each batch."""
    table = KeyedLog(f"{out_dir}/code_counts", ["patient_id", "event_id"])
    v = F.col("value")
    stream = read_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger)
    counts = (
        stream.where(F.col("event_id").isNotNull())
        .groupBy("patient_id", "event_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.sum((v.isNotNull() & ~F.isnan(v)).cast("long")).alias("n_valued"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
        if compact_now(batch_id, compact_every):
            table.compact(spark, CODE_COUNT_SCHEMA)

    run_available(counts, merge, f"{out_dir}/checkpoint", "update")
    return table


def maintain_index_dates(
    spark: SparkSession,
    events_source: str,
    outcomes_source: str,
    out_dir: str,
    gap_days: int = PREDICTION_GAP_DAYS,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> KeyedLog:
    """Index dates kept current as events and outcomes arrive: per patient the latest
    event date and earliest outcome date are state; a batch upserts the patients
    it touched.  An outcome replaces any earlier last-event date."""
    table = KeyedLog(f"{out_dir}/index_dates", ["patient_id"])
    ev = read_stream(spark, events_source, EVENT_SCHEMA, max_files_per_trigger).select(
        "patient_id", F.col("event_date").alias("last_event"), F.lit(None).cast("date").alias("first_outcome")
    )
    out = read_stream(spark, outcomes_source, OUTCOME_SCHEMA, max_files_per_trigger).where(
        F.col("patient_id").isNotNull()
    ).select("patient_id", F.lit(None).cast("date").alias("last_event"), F.col("outcome_date").alias("first_outcome"))
    state = ev.unionByName(out).groupBy("patient_id").agg(
        F.max("last_event").alias("last_event"), F.min("first_outcome").alias("first_outcome")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        index = F.when(
            F.col("first_outcome").isNotNull(), F.date_sub("first_outcome", gap_days)
        ).otherwise(F.col("last_event"))
        rows = batch.select("patient_id", index.alias("index_date"))
        table.upsert(rows.where(F.col("index_date").isNotNull()), batch_id, rows.where(F.col("index_date").isNull()))
        if compact_now(batch_id, compact_every):
            table.compact(spark, INDEX_SCHEMA)

    run_available(state, merge, f"{out_dir}/checkpoint", "update")
    return table
