"""Approximate statistics for very large event logs, with stated error bounds.

* Frequent codes: Spark's ``approx_top_k`` frequent-items sketch, built per
  partition and merged (mergeable summaries), with a count error of about
  3.5 N / tracked items for a group of N rows; a full count table of a group
  is never held in one place.
* Quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna style) with a
  relative rank error of 1 / accuracy.
* Distinct patients per code: HyperLogLog++ (``approx_count_distinct``), with
  codes estimated to be small recounted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.codes import FEATURE_FAMILIES, family_of, has_family
from cohortkit.operators.cohorts import ALIVE, DECEASED, outcome_ids

DEFAULT_TRACKED = 10000


def approx_top_codes(
    events: DataFrame,
    outcomes: DataFrame,
    top: int = 5,
    tracked: int = DEFAULT_TRACKED,
    families=FEATURE_FAMILIES,
) -> DataFrame:
    """Up to ``top`` codes per (cohort, family) by estimated count, then code.

    ``approx_top_k`` keeps a frequent-items sketch per group that is built
    map-side and merged, so only sketches cross the shuffle.  Its count error
    is at most about 3.5 N / ``tracked`` for a group of N rows (below 0.0004 N
    at the default).  All tracked codes are candidates, so ties at the cut are
    resolved by code."""
    # Only a stored side lets adaptive execution split the join for a patient with very many events.
    deceased = outcome_ids(outcomes).withColumn("cohort", F.lit(DECEASED)).checkpoint()
    coded = events.where(has_family(F.col("event_id"), families)).select("patient_id", "event_id")
    ev = coded.join(deceased, "patient_id", "left").fillna(ALIVE, "cohort")
    grouped = ev.groupBy("cohort", family_of(F.col("event_id"), families).alias("family")).agg(
        F.expr(f"approx_top_k(event_id, {tracked}, {tracked})").alias("_top")
    )
    est = grouped.select("cohort", "family", F.inline("_top")).select(
        "cohort", "family", F.col("item").alias("event_id"), F.col("count").alias("n_estimate")
    )
    w = Window.partitionBy("cohort", "family").orderBy(F.desc("n_estimate"), F.asc("event_id"))
    return (
        est.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("cohort", "family", "rank", "event_id", F.col("n_estimate").cast("bigint"))
    )


def approx_quantiles(values: DataFrame, group: str, value: str, quantiles=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per group and quantile, a value whose rank error is at most 1 / accuracy."""
    qs = list(quantiles)
    agg = values.groupBy(group).agg(
        F.percentile_approx(F.col(value), qs, accuracy).alias("_v")
    )
    return agg.select(
        group,
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("value"))).alias("z"),
    ).select(group, F.col("z.quantile").alias("quantile"), F.col("z.value").cast("bigint").alias("value"))


def approx_distinct_per_key(df: DataFrame, key: str, item: str, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct ``item`` per ``key`` (HyperLogLog++, relative standard
    deviation ``rsd``); keys estimated at no more than twice ``exact_below`` are
    recounted exactly from their own rows only."""
    est = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.approx_count_distinct(item, rsd).alias("_e")
    )
    small = est.where(F.col("_e") <= 2 * exact_below).select(key)
    exact = (
        df.join(small, key, "left_semi")
        .select(key, item)
        .distinct()
        .groupBy(key)
        .agg(F.count(item).alias("_x"))
    )
    return est.join(exact, key, "left").select(
        key, F.coalesce(F.col("_x"), F.col("_e")).cast("double").alias("n_patients")
    )
