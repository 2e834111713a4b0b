"""Incremental refresh of derived tables as raw rows stream in.

All sources of a job are unioned into one stream of tagged rows, so a single
``foreachBatch`` sees every change in arrival order.  Each batch

1. appends its rows to stores partitioned by a hash bucket of the entity
   (patient or subject), written under the batch id so replays replace them;
   clinical events are first added up per patient, code and day;
2. collects the entities the batch touched;
3. recomputes those entities from their history in the stores, reading
   only the store partitions of the touched buckets; and
4. upserts the recomputed rows, or deletion markers for entities left with
   nothing, into a versioned keyed table.

Results that depend on all entities at once (scaling by a feature's maximum)
are applied when the table is read, so the table always equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import cohorts as C
from cohortkit.operators import features as FT
from cohortkit.operators import sequences as Q
from cohortkit.operators.partitions import spread
from cohortkit.streaming.common import (
    COMPACT_EVERY,
    KeyedLog,
    compact_now,
    path_exists,
    read_stream,
    run_available,
)
from cohortkit.streaming.ingest import EVENT_SCHEMA
from cohortkit.streaming.upserts import OUTCOME_SCHEMA

BUCKETS = 64


def bucket_of(col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _tagged(stream: DataFrame, kind: str, fields: list[T.StructField]) -> DataFrame:
    present = set(stream.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in fields
    ]
    return stream.select(F.lit(kind).alias("kind"), *cols)


def _union_fields(*schemas: T.StructType) -> list[T.StructField]:
    seen: dict[str, T.StructField] = {}
    for s in schemas:
        for f in s.fields:
            seen.setdefault(f.name, f)
    return list(seen.values())


def _store(
    batch: DataFrame, kind: str, schema: T.StructType, key: str, path: str, batch_id: int, condense=None
) -> DataFrame:
    """Append the batch's rows of one kind, or what ``condense`` makes of them, to a store."""
    rows = batch.where(F.col("kind") == kind).select(*schema.fieldNames())
    (condense(rows) if condense else rows).withColumn("bucket", bucket_of(key)).write.mode("overwrite").partitionBy("bucket").parquet(
        f"{path}/version={batch_id}"
    )
    return rows


def _history(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame, key: str) -> DataFrame:
    """All stored rows of the touched keys.  The touched bucket numbers (at most
    ``BUCKETS``) prune the store's partitions before the semi-join on the key."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    buckets = [r[0] for r in keys.select("bucket").distinct().collect()]
    # an explicit schema: a batch without rows of this kind leaves an empty folder
    layout = T.StructType(
        schema.fields
        + [T.StructField("version", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
    )
    stored = spark.read.schema(layout).parquet(path).where(F.col("bucket").isin(buckets))
    return stored.join(keys, ["bucket", key], "left_semi").select(*schema.fieldNames())


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n_events", T.LongType()),
    ]
)

FEATURE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [T.StructField("feature_id", T.IntegerType()), T.StructField("value", T.DoubleType())]
                )
            ),
        ),
    ]
)


def refresh_family_features(
    spark: SparkSession,
    events_source: str,
    outcomes_source: str,
    feature_map: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> KeyedLog:
    """Keep per-patient unscaled family features current; read them with
    ``current_family_features``."""
    table = KeyedLog(f"{out_dir}/unscaled", ["patient_id"])
    fields = _union_fields(EVENT_SCHEMA, OUTCOME_SCHEMA)
    ev = _tagged(read_stream(spark, events_source, EVENT_SCHEMA, max_files_per_trigger), "event", fields)
    out = _tagged(read_stream(spark, outcomes_source, OUTCOME_SCHEMA, max_files_per_trigger), "outcome", fields)
    fmap = feature_map.select("event_id", "feature_id")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_ev = _store(batch, "event", EVENT_SCHEMA, "patient_id", f"{out_dir}/daily", batch_id, FT.daily_sums)
        new_out = _store(batch, "outcome", OUTCOME_SCHEMA, "patient_id", f"{out_dir}/outcomes", batch_id)
        touched = (
            new_ev.select("patient_id")
            .unionByName(new_out.select("patient_id"))
            .where(F.col("patient_id").isNotNull())
            .distinct()
            .withColumn("bucket", bucket_of("patient_id"))
            .persist()
        )
        daily = _history(spark, f"{out_dir}/daily", DAILY_SCHEMA, touched, "patient_id")
        outcomes = _history(spark, f"{out_dir}/outcomes", OUTCOME_SCHEMA, touched, "patient_id")
        n_stored = spark.read.schema(DAILY_SCHEMA).parquet(f"{out_dir}/daily").count()
        windowed = FT.in_window(daily, C.index_dates(daily, outcomes).checkpoint())
        windowed = spread(windowed, n_stored, "patient_id", "event_id")
        encoded = FT.encode_features(FT.aggregate_by_family(windowed), fmap)
        per_patient = C.with_label(
            encoded.groupBy("patient_id").agg(
                F.sort_array(F.collect_list(F.struct("feature_id", "value"))).alias("features")
            ),
            outcomes,
        ).select("patient_id", "label", "features")
        gone = touched.select("patient_id").join(per_patient.select("patient_id"), "patient_id", "left_anti")
        table.upsert(per_patient, batch_id, gone)
        if compact_now(batch_id, compact_every):
            table.compact(spark, FEATURE_ROW_SCHEMA)
        touched.unpersist()
        batch.unpersist()

    run_available(ev.unionByName(out), refresh, f"{out_dir}/checkpoint")
    return table


def current_family_features(spark: SparkSession, table: KeyedLog) -> DataFrame:
    """The refreshed table: unscaled rows divided by each feature's current maximum."""
    rows = table.current(spark, FEATURE_ROW_SCHEMA)
    long = rows.select("patient_id", "label", F.explode("features").alias("f")).select(
        "patient_id", "label", F.col("f.feature_id").alias("feature_id"), F.col("f.value").alias("value")
    )
    return FT.normalize_by_max(long)


ADMISSION_SCHEMA = T.StructType(
    [
        T.StructField("hadm_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("admit_time", T.TimestampNTZType()),
        T.StructField("discharge_time", T.TimestampNTZType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)

DIAGNOSIS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("icd9_code", T.StringType()),
    ]
)

MORTALITY_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("mortality", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]
)

SEQUENCE_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("visits", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("n_visits", T.IntegerType()),
    ]
)


def refresh_visit_sequences(
    spark: SparkSession,
    admissions_source: str,
    diagnoses_source: str,
    mortality_source: str,
    vocabulary: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> KeyedLog:
    """Keep per-subject visit sequences current under a fixed vocabulary.

    Diagnoses are stored by the subject they carry (the subject of their
    admission); a diagnosis that arrives before its admission waits in the store
    and joins when the admission arrives."""
    table = KeyedLog(f"{out_dir}/sequences", ["subject_id"])
    fields = _union_fields(ADMISSION_SCHEMA, DIAGNOSIS_SCHEMA, MORTALITY_SCHEMA)
    adm = _tagged(read_stream(spark, admissions_source, ADMISSION_SCHEMA, max_files_per_trigger), "admission", fields)
    dx = _tagged(read_stream(spark, diagnoses_source, DIAGNOSIS_SCHEMA, max_files_per_trigger), "diagnosis", fields)
    mort = _tagged(read_stream(spark, mortality_source, MORTALITY_SCHEMA, max_files_per_trigger), "mortality", fields)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_adm = _store(batch, "admission", ADMISSION_SCHEMA, "subject_id", f"{out_dir}/admissions", batch_id)
        new_dx = _store(batch, "diagnosis", DIAGNOSIS_SCHEMA, "subject_id", f"{out_dir}/diagnoses", batch_id)
        new_mort = _store(batch, "mortality", MORTALITY_SCHEMA, "subject_id", f"{out_dir}/mortality", batch_id)
        touched = (
            new_adm.select("subject_id")
            .unionByName(new_dx.select("subject_id"))
            .unionByName(new_mort.select("subject_id"))
            .where(F.col("subject_id").isNotNull())
            .distinct()
            .withColumn("bucket", bucket_of("subject_id"))
            .persist()
        )
        admissions = _history(spark, f"{out_dir}/admissions", ADMISSION_SCHEMA, touched, "subject_id")
        diagnoses = _history(spark, f"{out_dir}/diagnoses", DIAGNOSIS_SCHEMA, touched, "subject_id")
        mortality = _history(spark, f"{out_dir}/mortality", MORTALITY_SCHEMA, touched, "subject_id")
        visits = Q.visit_codes(diagnoses, admissions, vocabulary)
        seqs = Q.visit_sequences(visits, admissions, mortality)
        gone = touched.select("subject_id").join(seqs.select("subject_id"), "subject_id", "left_anti")
        table.upsert(seqs, batch_id, gone)
        if compact_now(batch_id, compact_every):
            table.compact(spark, SEQUENCE_SCHEMA)
        touched.unpersist()
        batch.unpersist()

    run_available(adm.unionByName(dx).unionByName(mort), refresh, f"{out_dir}/checkpoint")
    return table
