"""Windowed, aggregated and scaled sparse features as of each patient's index date.

Two feature modes are supported:

* by family: per (patient, code), the sum of values for DIAG and DRUG codes
  and the number of rows for LAB codes, encoded through a supplied feature
  map;
* by count: per (patient, code), the number of valued rows for every code,
  numbered by a vocabulary of the in-window codes in sorted order.

Both divide each value by the feature's maximum over all patients.  The
maxima form one row per feature, aggregated map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import has_family
from cohortkit.operators.cohorts import index_dates, with_label
from cohortkit.operators.ordering import with_ordinal
from cohortkit.operators.partitions import spread
from cohortkit.tables import nan_to_null

# Default observation window before the index date, in days, and the family
# rules of the family features: summed values for diagnoses and drugs,
# row counts for labs.
OBSERVATION_WINDOW_DAYS = 2000
SUM_FAMILIES = ("DIAG", "DRUG")
COUNT_FAMILIES = ("LAB",)


def project_events(events: DataFrame) -> DataFrame:
    """The working columns of the event log, NaN values as null."""
    return events.select("patient_id", "event_id", "event_date", nan_to_null("value"))


def filter_family(events: DataFrame, prefix: str) -> DataFrame:
    """Events whose code starts with ``prefix`` (case-sensitive, untrimmed)."""
    return events.where(F.col("event_id").startswith(prefix))


def drop_missing_values(events: DataFrame) -> DataFrame:
    """Events whose value is neither null nor NaN."""
    v = F.col("value")
    return events.where(v.isNotNull() & ~F.isnan(v))


def align_to_index(events: DataFrame, index: DataFrame) -> DataFrame:
    """Events of indexed patients with their index date, signed days before it, and any
    further columns of ``index``.  Pass a stored ``index``: only then can adaptive execution
    split the join for a patient with very many events."""
    return events.join(index, "patient_id").select(
        "patient_id",
        "event_id",
        "event_date",
        "value",
        "index_date",
        F.datediff("index_date", "event_date").alias("days_before"),
        *[c for c in index.columns if c not in ("patient_id", "index_date")],
    )


def observation_window(aligned: DataFrame, days: int = OBSERVATION_WINDOW_DAYS) -> DataFrame:
    """Aligned events 0 to ``days`` days before the index date, both ends included."""
    return aligned.where(F.col("days_before").between(0, days)).select(
        "patient_id", "event_id", "event_date", nan_to_null("value")
    )


def windowed_events(events: DataFrame, outcomes: DataFrame, days: int = OBSERVATION_WINDOW_DAYS) -> DataFrame:
    """Index dates, alignment and the observation window in one plan."""
    return observation_window(align_to_index(events, index_dates(events, outcomes)), days)


def windowed_days(events: DataFrame, outcomes: DataFrame, days: int = OBSERVATION_WINDOW_DAYS) -> DataFrame:
    """Per patient, code and day in the observation window, the sum (``value``) and number
    (``n_events``) of values.

    The stored index dates let adaptive execution split the join for a patient with very many
    events, and are hashed, so that the events need no sorting.  The index dates still come from
    all events."""
    index = index_dates(events, outcomes).checkpoint()
    valued = drop_missing_values(events).where(F.col("event_id").isNotNull())
    return add_up_days(in_window(valued, index, days), events.count())


def in_window(rows: DataFrame, index: DataFrame, days: int = OBSERVATION_WINDOW_DAYS) -> DataFrame:
    """The rows dated 0 to ``days`` days before their patient's index date."""
    before = F.datediff("index_date", "event_date")
    return rows.join(index.hint("shuffle_hash"), "patient_id").where(before.between(0, days)).drop("index_date")


def add_up_days(events: DataFrame, n_rows: int) -> DataFrame:
    """Per patient, code and day, the sum (``value``) and number (``n_events``) of values of the
    at most ``n_rows`` events, with all days of a patient's code in one task."""
    return (
        spread(events.select("patient_id", "event_id", "event_date", "value"), n_rows, "patient_id", "event_id")
        .groupBy("patient_id", "event_id", "event_date")
        .agg(F.sum("value").alias("value"), F.count("value").alias("n_events"))
    )


def daily_sums(events: DataFrame) -> DataFrame:
    """Per patient, code and day, the sum (``value``) and number (``n_events``) of values.
    Events without a code or value share one row per day, without a code, from which index
    dates can still be taken.  Sums of several batches can be kept side by side."""
    value = F.when(F.col("event_id").isNotNull() & ~F.isnan("value"), F.col("value"))
    code = F.when(value.isNotNull(), F.col("event_id"))
    return add_up_days(events.select("patient_id", code.alias("event_id"), "event_date", value.alias("value")), events.count())


def _events_per_row(windowed: DataFrame) -> F.Column:
    """A row stands for one event unless it says how many."""
    return F.col("n_events") if "n_events" in windowed.columns else F.lit(1)


def aggregate_by_family(
    windowed: DataFrame,
    sum_families=SUM_FAMILIES,
    count_families=COUNT_FAMILIES,
) -> DataFrame:
    """Per (patient, code): sum of values for ``sum_families``, row count for
    ``count_families``; rows without a value and other codes are dropped."""
    families = (*sum_families, *count_families)
    is_count = has_family(F.col("event_id"), count_families)
    return (
        windowed.where(F.col("value").isNotNull() & has_family(F.col("event_id"), families))
        .groupBy("patient_id", "event_id")
        .agg(F.sum("value").alias("_sum"), F.sum(_events_per_row(windowed)).alias("_n"))
        .select(
            "patient_id",
            "event_id",
            F.when(is_count, F.col("_n").cast("double")).otherwise(F.col("_sum")).alias("value"),
        )
    )


def aggregate_counts(windowed: DataFrame) -> DataFrame:
    """Per (patient, code), the number of rows with a value, for every code."""
    return (
        windowed.where(F.col("event_id").isNotNull() & F.col("value").isNotNull())
        .groupBy("patient_id", "event_id")
        .agg(F.sum(_events_per_row(windowed)).cast("long").alias("n_events"))
    )


def encode_features(aggregated: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Replace codes by feature ids through an exact match; unmapped codes vanish."""
    return aggregated.join(feature_map.select("event_id", "feature_id"), "event_id").select(
        "patient_id", F.col("feature_id").cast("int"), "value"
    )


def feature_maxima(encoded: DataFrame, value: str = "value") -> DataFrame:
    """Per feature, the largest value over all patients."""
    return encoded.groupBy("feature_id").agg(F.max(value).alias("max_value"))


def normalize_by_max(encoded: DataFrame, maxima: DataFrame | None = None, value: str = "value") -> DataFrame:
    """feature_value = value / max of the feature (null when the maximum is 0 or unknown).

    ``maxima`` may be fitted elsewhere (for example on training patients only);
    by default it is computed from ``encoded`` itself.  A ``label`` column is kept.
    """
    m = maxima if maxima is not None else feature_maxima(encoded, value)
    joined = encoded.join(m, "feature_id", "left")
    scaled = F.when(
        F.col("max_value").isNull() | (F.col("max_value") == 0), F.lit(None).cast("double")
    ).otherwise(F.col(value).cast("double") / F.col("max_value"))
    label = [c for c in encoded.columns if c == "label"]
    return joined.select("patient_id", *label, "feature_id", scaled.alias("feature_value"))


def vocabulary_sorted(codes: DataFrame) -> DataFrame:
    """Distinct codes numbered from 0 in ascending (UTF-8 byte) order."""
    distinct = codes.select("event_id").distinct()
    return with_ordinal(distinct, ["event_id"], "feature_id").select(
        "event_id", F.col("feature_id").cast("int")
    )


def features_by_family(
    events: DataFrame,
    outcomes: DataFrame,
    feature_map: DataFrame,
    days: int = OBSERVATION_WINDOW_DAYS,
) -> DataFrame:
    """Labelled, scaled family features as of the index date.

    index date -> window -> valued rows -> family aggregation -> feature map
    -> scaling by maximum -> label.  Columns: patient_id, label, feature_id,
    feature_value.
    """
    encoded = encode_features(aggregate_by_family(windowed_days(events, outcomes, days)), feature_map)
    encoded = encoded.checkpoint()  # both the maxima and the rows read it
    scaled = normalize_by_max(encoded)
    return with_label(scaled, outcomes).select("patient_id", "label", "feature_id", "feature_value")


def count_features(events: DataFrame, outcomes: DataFrame, days: int = OBSERVATION_WINDOW_DAYS):
    """Counts and their sorted vocabulary: (counts with feature ids, vocabulary).

    The counts feed the vocabulary, the per-feature maxima and the rows, so they
    are checkpointed once (far smaller than the event log) instead of being
    recomputed from the events three times."""
    counts = aggregate_counts(windowed_days(events, outcomes, days)).checkpoint(eager=True)
    vocab = vocabulary_sorted(counts)
    encoded = counts.join(vocab, "event_id").select("patient_id", "feature_id", "n_events")
    return encoded, vocab


def features_by_count(events: DataFrame, outcomes: DataFrame, days: int = OBSERVATION_WINDOW_DAYS) -> DataFrame:
    """Labelled count features numbered by sorted code and scaled by each feature's maximum."""
    encoded, _ = count_features(events, outcomes, days)
    scaled = normalize_by_max(encoded, value="n_events")
    return with_label(scaled, outcomes).select("patient_id", "label", "feature_id", "feature_value")


def sparse_vectors(features: DataFrame) -> DataFrame:
    """Per patient, the label and its (feature_id, feature_value) pairs by ascending id."""
    return features.groupBy("patient_id", "label").agg(
        F.sort_array(F.collect_list(F.struct("feature_id", "feature_value"))).alias("features")
    )


def patient_labels(features: DataFrame) -> DataFrame:
    """One 0/1 label per patient that has features."""
    return features.select("patient_id", "label").distinct()


def feature_statistics(encoded: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per feature: patients having it, deceased patients among them, the maximum
    value (the scaling divisor) and the mean scaled value (null when the maximum
    is 0).  One map-side partial aggregation per feature."""
    labelled = with_label(encoded, outcomes)
    stats = labelled.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.sum("label").cast("bigint").alias("n_deceased"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("_mean"),
    )
    return stats.select(
        "feature_id",
        "n_patients",
        "n_deceased",
        "max_value",
        F.when(F.col("max_value") != 0, F.col("_mean") / F.col("max_value")).alias("mean_feature_value"),
    )
