"""Cohort jobs: cohort splits, per-patient profiles and cohort statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import tables
from cohortkit.operators import cohorts as C


def _inputs(spark: SparkSession, data_dir: str):
    return tables.events(spark, data_dir), tables.outcomes(spark, data_dir)


def deceased_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of patients who have an outcome row."""
    return C.deceased_events(*_inputs(spark, data_dir))


def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of patients who have no outcome row."""
    return C.alive_events(*_inputs(spark, data_dir))


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its patient's earliest outcome date and a deceased label."""
    return C.label_events(*_inputs(spark, data_dir))


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per patient from which all cohort statistics follow."""
    return C.patient_profile(*_inputs(spark, data_dir))


def event_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: average, minimum and maximum coded events per patient."""
    return C.event_count_stats(C.patient_profile(*_inputs(spark, data_dir)))


def encounter_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: average, median, minimum and maximum distinct event days per patient."""
    return C.encounter_count_stats(C.patient_profile(*_inputs(spark, data_dir)))


def record_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: average, median, minimum and maximum record length in days."""
    return C.record_length_stats(C.patient_profile(*_inputs(spark, data_dir)))


def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent codes per cohort and DIAG/DRUG/LAB family."""
    return C.top_codes(*_inputs(spark, data_dir), k=5)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deceased patient, the events dated after the outcome date."""
    return C.late_events(*_inputs(spark, data_dir)).select(
        "patient_id", "outcome_date", "n_late", "last_late_date", "max_days_after"
    )


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date arithmetic on outcome rows: text form, 30-day shift, days to 2016-12-31."""
    o = tables.outcomes(spark, data_dir)
    return o.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        "outcome_date",
        F.date_format("outcome_date", "yyyy-MM-dd").alias("outcome_text"),
        F.date_sub("outcome_date", C.PREDICTION_GAP_DAYS).alias("index_date"),
        F.datediff(F.lit("2016-12-31").cast("date"), F.col("outcome_date")).alias("days_to_end"),
    )


_FIRST_OUT = """first_out AS (
  SELECT patient_id, min(outcome_date) AS outcome_date
  FROM mortality_outcomes WHERE patient_id IS NOT NULL GROUP BY patient_id)"""

_PROFILE = f"""WITH {_FIRST_OUT},
per AS (
  SELECT patient_id, count(event_id) AS n_events, count(DISTINCT event_date) AS n_days,
         min(event_date) AS first_date, max(event_date) AS last_date
  FROM clinical_events GROUP BY patient_id),
profile AS (
  SELECT per.*, CASE WHEN f.patient_id IS NULL THEN 'alive' ELSE 'deceased' END AS cohort,
         CAST(last_date - first_date AS INTEGER) AS record_days,
         CASE WHEN f.patient_id IS NULL THEN last_date ELSE CAST(f.outcome_date - 30 AS DATE) END AS index_date
  FROM per LEFT JOIN first_out f USING (patient_id))"""

PATIENT_PROFILE_SQL = f"""{_PROFILE}
SELECT patient_id, cohort, n_events, n_days, first_date, last_date, record_days, index_date FROM profile"""

EVENT_COUNT_STATS_SQL = f"""{_PROFILE}
SELECT cohort, avg(n_events) AS avg_events, min(n_events) AS min_events, max(n_events) AS max_events
FROM profile GROUP BY cohort"""

ENCOUNTER_COUNT_STATS_SQL = f"""{_PROFILE}
SELECT cohort, avg(n_days) AS avg_encounters, median(n_days)::DOUBLE AS median_encounters,
       min(n_days) AS min_encounters, max(n_days) AS max_encounters
FROM profile GROUP BY cohort"""

RECORD_LENGTH_STATS_SQL = f"""{_PROFILE}
SELECT cohort, avg(record_days) AS avg_record_days, median(record_days)::DOUBLE AS median_record_days,
       min(record_days) AS min_record_days, max(record_days) AS max_record_days
FROM profile WHERE first_date IS NOT NULL GROUP BY cohort"""

COHORT_STATISTICS_SQL = f"""{_PROFILE},
c AS (SELECT cohort, avg(n_events) AS avg_events, min(n_events) AS min_events, max(n_events) AS max_events,
        avg(n_days) AS avg_encounters, median(n_days)::DOUBLE AS median_encounters,
        min(n_days) AS min_encounters, max(n_days) AS max_encounters
      FROM profile GROUP BY cohort),
r AS (SELECT cohort, avg(record_days) AS avg_record_days, median(record_days)::DOUBLE AS median_record_days,
        min(record_days) AS min_record_days, max(record_days) AS max_record_days
      FROM profile WHERE first_date IS NOT NULL GROUP BY cohort)
SELECT * FROM c LEFT JOIN r USING (cohort)"""

DECEASED_EVENTS_SQL = """SELECT * FROM clinical_events e
WHERE EXISTS (SELECT 1 FROM mortality_outcomes o WHERE o.patient_id = e.patient_id)"""

ALIVE_EVENTS_SQL = """SELECT * FROM clinical_events e
WHERE NOT EXISTS (SELECT 1 FROM mortality_outcomes o WHERE o.patient_id = e.patient_id)"""

LABEL_EVENTS_SQL = f"""WITH {_FIRST_OUT}
SELECT e.patient_id, e.event_id, e.event_date, e.value, f.outcome_date,
       CASE WHEN f.patient_id IS NULL THEN 0 ELSE 1 END AS label
FROM clinical_events e LEFT JOIN first_out f USING (patient_id)"""

TOP_CODES_SQL = """WITH fam AS (
  SELECT e.event_id,
         CASE WHEN starts_with(e.event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(e.event_id, 'DRUG') THEN 'DRUG'
              WHEN starts_with(e.event_id, 'LAB') THEN 'LAB' END AS family,
         CASE WHEN EXISTS (SELECT 1 FROM mortality_outcomes o WHERE o.patient_id = e.patient_id)
              THEN 'deceased' ELSE 'alive' END AS cohort
  FROM clinical_events e),
counts AS (SELECT cohort, family, event_id, count(*) AS n_events FROM fam WHERE family IS NOT NULL
           GROUP BY cohort, family, event_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cohort, family ORDER BY n_events DESC, event_id) AS rank
           FROM counts)
SELECT cohort, family, CAST(rank AS INTEGER) AS rank, event_id, n_events FROM ranked WHERE rank <= 5"""

LATE_EVENT_AUDIT_SQL = f"""WITH {_FIRST_OUT}
SELECT e.patient_id, f.outcome_date, count(*) AS n_late, max(e.event_date) AS last_late_date,
       CAST(max(e.event_date) - f.outcome_date AS INTEGER) AS max_days_after
FROM clinical_events e JOIN first_out f USING (patient_id)
WHERE e.event_date > f.outcome_date GROUP BY e.patient_id, f.outcome_date"""

EVENT_DATES_SQL = """SELECT patient_id, outcome_date, strftime(outcome_date, '%Y-%m-%d') AS outcome_text,
       CAST(outcome_date - 30 AS DATE) AS index_date, CAST(DATE '2016-12-31' - outcome_date AS INTEGER) AS days_to_end
FROM mortality_outcomes WHERE patient_id IS NOT NULL"""
