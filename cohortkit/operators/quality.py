"""Data-quality audits of the event and outcome tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.codes import ALL_FAMILIES
from cohortkit.operators.cohorts import first_outcomes

EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "event_date", "value"]
PLACEHOLDER_DATE = "1900-01-01"


def duplicate_rows(events: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls and NaN equal) with two or more copies."""
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def skew_profile(events: DataFrame) -> DataFrame:
    """Rows per patient and day (a null day is one), of the patient, and of all groups that are at
    least as large.  Sizes are far fewer than rows: n rows have at most sqrt(2 n) different ones, so
    their table fits every task."""
    groups = events.groupBy("patient_id", "event_date").agg(F.count("*").alias("n_rows")).checkpoint()
    larger = Window.orderBy(F.desc("n_rows")).rowsBetween(Window.unboundedPreceding, 0)
    sizes = groups.groupBy("n_rows").agg(F.sum("n_rows").alias("held"))
    sizes = sizes.select("n_rows", F.sum("held").over(larger).alias("rows_at_least"))
    patient_rows = F.sum("n_rows").over(Window.partitionBy("patient_id")).alias("patient_rows")
    rows = groups.select("patient_id", "event_date", "n_rows", patient_rows)
    return rows.join(F.broadcast(sizes), "n_rows").select("patient_id", "event_date", "n_rows", "patient_rows", "rows_at_least")


def event_quality_report(events: DataFrame, outcomes: DataFrame, feature_map: DataFrame) -> DataFrame:
    """One row per check with the number of rows it flags (a row can be flagged by
    several checks).  Event checks share one scan and one aggregation."""
    code, value, date = F.col("event_id"), F.col("value"), F.col("event_date")
    known = feature_map.select("event_id").distinct().withColumn("_mapped", F.lit(True))
    # Only a stored side lets adaptive execution split the join for a patient with very many events.
    first = first_outcomes(outcomes).checkpoint()
    ev = events.join(first, "patient_id", "left").join(known, "event_id", "left")
    family = F.lit(False)
    for fam in ALL_FAMILIES:
        family = family | code.startswith(fam)

    def n(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    ev_counts = ev.agg(
        F.count(F.lit(1)).alias("rows"),
        n(code.isNull()).alias("null_code"),
        n(code != F.upper(code)).alias("lower_case_code"),
        n(code != F.trim(code)).alias("padded_code"),
        n(code.isNotNull() & ~family).alias("unknown_family"),
        n(code.isNotNull() & F.col("_mapped").isNull()).alias("unmapped_code"),
        n(date.isNull()).alias("null_date"),
        n(date == F.lit(PLACEHOLDER_DATE).cast("date")).alias("placeholder_date"),
        n(value.isNull()).alias("null_value"),
        n(F.isnan(value)).alias("nan_value"),
        n(value < 0).alias("negative_value"),
        n(date > F.col("outcome_date")).alias("after_outcome"),
    )
    checks = [
        "rows", "null_code", "lower_case_code", "padded_code", "unknown_family", "unmapped_code",
        "null_date", "placeholder_date", "null_value", "nan_value", "negative_value", "after_outcome",
    ]
    stacked = ev_counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_rows")) for c in checks])
        ).alias("s")
    ).select("s.*")
    dup = duplicate_rows(events).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("n_rows")
    ).select(F.lit("repeated_row").alias("check"), "n_rows")
    out_null = outcomes.agg(
        F.sum(F.col("patient_id").isNull().cast("long")).cast("long").alias("n_rows")
    ).select(F.lit("outcome_null_id").alias("check"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
    out_rep = (
        outcomes.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.sum((F.col("_c") > 1).cast("long")).alias("n_rows"))
        .select(F.lit("outcome_repeated_patient").alias("check"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    )
    return stacked.unionByName(dup).unionByName(out_null).unionByName(out_rep)
