"""Cohorts of the event log and their statistics.

A patient is *deceased* when its id appears in some outcome row (whatever
the row's label, however often); every other patient is *alive*.  Null
outcome ids match nobody and never empty the alive cohort, which is why the
cohorts are semi and anti joins rather than ``IN`` / ``NOT IN``.

The per-patient profile is computed once and feeds all three cohort
statistics; the event log is pre-aggregated per (patient, day) before the
patient-level shuffle, so a patient holding a large share of all rows
collapses to at most one row per distinct day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.codes import FEATURE_FAMILIES, family_of, has_family

DECEASED = "deceased"
ALIVE = "alive"
# Default gap between the index date and the outcome date, in days.
PREDICTION_GAP_DAYS = 30


def outcome_ids(outcomes: DataFrame) -> DataFrame:
    """Distinct non-null patient ids of the outcome table."""
    return outcomes.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()


def first_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per deceased patient, the earliest outcome date (repeats absorbed)."""
    return (
        outcomes.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("outcome_date").alias("outcome_date"))
    )


def with_label(df: DataFrame, outcomes: DataFrame, name: str = "label") -> DataFrame:
    """Add a 0/1 deceased label by patient id (a left join on distinct outcome ids)."""
    dead = outcome_ids(outcomes).withColumn("_dead", F.lit(1))
    return df.join(dead, "patient_id", "left").withColumn(
        name, F.coalesce(F.col("_dead"), F.lit(0)).cast("int")
    ).drop("_dead")


def with_cohort(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``cohort`` ('deceased' or 'alive') by patient id."""
    return with_label(df, outcomes, "_lbl").withColumn(
        "cohort", F.when(F.col("_lbl") == 1, F.lit(DECEASED)).otherwise(F.lit(ALIVE))
    ).drop("_lbl")


def deceased_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients with an outcome row; repeated outcome rows do not repeat events."""
    ids = outcomes.where(F.col("patient_id").isNotNull()).select("patient_id")
    return events.join(ids, "patient_id", "left_semi")


def alive_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients without an outcome row; null outcome ids are ignored."""
    ids = outcomes.where(F.col("patient_id").isNotNull()).select("patient_id")
    return events.join(ids, "patient_id", "left_anti")


def union_cohorts(deceased: DataFrame, alive: DataFrame, label: str = "label") -> DataFrame:
    """Bag union of the two cohorts' rows with a 0/1 cohort label; nothing is
    removed or merged, so repeated rows stay repeated."""
    return deceased.withColumn(label, F.lit(1)).unionByName(alive.withColumn(label, F.lit(0)))


def label_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each event with its patient's earliest outcome date and a 0/1 deceased label."""
    # Only a stored side lets adaptive execution split the join for a patient with very many events.
    first = first_outcomes(outcomes).withColumn("_dead", F.lit(1)).checkpoint()
    return events.join(first, "patient_id", "left").select(
        "patient_id",
        "event_id",
        "event_date",
        "value",
        "outcome_date",
        F.coalesce(F.col("_dead"), F.lit(0)).cast("int").alias("label"),
    )


def index_dates(events: DataFrame, outcomes: DataFrame, gap_days: int = PREDICTION_GAP_DAYS) -> DataFrame:
    """Per patient, the prediction index date.

    Deceased patients (even without events): earliest outcome date minus
    ``gap_days``.  Other patients with a dated event: their latest event date,
    whatever the code or value.
    """
    first = first_outcomes(outcomes)
    dead = first.select("patient_id", F.date_sub("outcome_date", gap_days).alias("index_date"))
    last = (
        events.where(F.col("event_date").isNotNull())
        .groupBy("patient_id")
        .agg(F.max("event_date").alias("index_date"))
    )
    alive = last.join(first.select("patient_id"), "patient_id", "left_anti")
    return dead.unionByName(alive)


def patient_profile(events: DataFrame, outcomes: DataFrame, gap_days: int = PREDICTION_GAP_DAYS) -> DataFrame:
    """One row per patient of the event log with everything the cohort statistics need.

    Columns: patient_id, cohort, n_events (non-null codes, repeats counted),
    n_days (distinct non-null dates), first_date, last_date, record_days,
    index_date.
    """
    per_day = events.groupBy("patient_id", "event_date").agg(
        F.count("event_id").alias("_n")
    )
    per_patient = per_day.groupBy("patient_id").agg(
        F.sum("_n").alias("n_events"),
        F.count("event_date").alias("n_days"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    first = first_outcomes(outcomes)
    joined = per_patient.join(first, "patient_id", "left")
    dead = F.col("outcome_date").isNotNull()
    return joined.select(
        "patient_id",
        F.when(dead, F.lit(DECEASED)).otherwise(F.lit(ALIVE)).alias("cohort"),
        F.col("n_events").cast("bigint").alias("n_events"),
        F.col("n_days").cast("bigint").alias("n_days"),
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("record_days"),
        F.when(dead, F.date_sub("outcome_date", gap_days))
        .otherwise(F.col("last_date"))
        .alias("index_date"),
    )


def _median(col: str):
    return F.percentile(F.col(col), F.lit(0.5))


def event_count_stats(profile: DataFrame) -> DataFrame:
    """Per cohort: average, minimum and maximum coded events per patient."""
    return profile.groupBy("cohort").agg(
        F.avg("n_events").alias("avg_events"),
        F.min("n_events").alias("min_events"),
        F.max("n_events").alias("max_events"),
    )


def encounter_count_stats(profile: DataFrame) -> DataFrame:
    """Per cohort: average, median, minimum and maximum distinct event days per patient.

    The median is exact; Spark keeps one counter per distinct value, and the
    number of distinct day counts is small.
    """
    return profile.groupBy("cohort").agg(
        F.avg("n_days").alias("avg_encounters"),
        _median("n_days").cast("double").alias("median_encounters"),
        F.min("n_days").alias("min_encounters"),
        F.max("n_days").alias("max_encounters"),
    )


def record_length_stats(profile: DataFrame) -> DataFrame:
    """Per cohort: average, median, minimum and maximum days from first to last event."""
    return (
        profile.where(F.col("first_date").isNotNull())
        .groupBy("cohort")
        .agg(
            F.avg("record_days").alias("avg_record_days"),
            _median("record_days").cast("double").alias("median_record_days"),
            F.min("record_days").alias("min_record_days"),
            F.max("record_days").alias("max_record_days"),
        )
    )


def cohort_statistics(profile: DataFrame) -> DataFrame:
    """All three statistics, one row per cohort (record-length columns are null for a
    cohort without dated events)."""
    counts = profile.groupBy("cohort").agg(
        F.avg("n_events").alias("avg_events"),
        F.min("n_events").alias("min_events"),
        F.max("n_events").alias("max_events"),
        F.avg("n_days").alias("avg_encounters"),
        _median("n_days").cast("double").alias("median_encounters"),
        F.min("n_days").alias("min_encounters"),
        F.max("n_days").alias("max_encounters"),
    )
    return counts.join(record_length_stats(profile), "cohort", "left")


def top_codes(events: DataFrame, outcomes: DataFrame, k: int = 5, families=FEATURE_FAMILIES) -> DataFrame:
    """The ``k`` most frequent codes per (cohort, family), count descending then code.

    Counts are pre-aggregated per (patient, code) before the cohort join, and
    the rank filter becomes a per-partition partial top-k before the final
    window, so neither a hot patient nor a large vocabulary reaches one task.
    """
    per_patient = (
        events.where(has_family(F.col("event_id"), families))
        .groupBy("patient_id", "event_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counted = (
        with_cohort(per_patient, outcomes)
        .groupBy("cohort", family_of(F.col("event_id"), families).alias("family"), "event_id")
        .agg(F.sum("_n").alias("n_events"))
    )
    w = Window.partitionBy("cohort", "family").orderBy(F.desc("n_events"), F.asc("event_id"))
    return (
        counted.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("cohort", "family", "rank", "event_id", F.col("n_events").cast("bigint"))
    )


def late_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per deceased patient, its events dated strictly after the earliest outcome date.  Events
    are counted per day first, so no patient brings more rows to the join than days."""
    daily = events.groupBy("patient_id", "event_date").agg(F.count(F.lit(1)).alias("_n"))
    late = daily.join(first_outcomes(outcomes), "patient_id").where(F.col("event_date") > F.col("outcome_date"))
    return late.groupBy("patient_id", "outcome_date").agg(
        F.sum("_n").alias("n_late"),
        F.max("event_date").alias("last_late_date"),
    ).withColumn("max_days_after", F.datediff("last_late_date", "outcome_date"))
