"""End-to-end jobs that write their reports, plus audits and approximate statistics."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import tables
from cohortkit.functions.svmlight import format_line
from cohortkit.operators import approx as AP
from cohortkit.operators import cohorts as C
from cohortkit.operators import features as FT
from cohortkit.operators import metrics as M
from cohortkit.operators import models as ML
from cohortkit.operators import quality as QA
from cohortkit.operators import sampling as S
from cohortkit.plans.cohorts import COHORT_STATISTICS_SQL
from cohortkit.plans.features import _COUNTS, _FAMILY, _PAIR_TEXT, INDEX_DATES_SQL
from cohortkit.sources import catalog
from cohortkit.sources import delimited as IO
from cohortkit.sources.durable import COHORT_VIEWS, attach_tables, store_tables
from cohortkit.workspace import job_dir, save_and_reload


def _ev(spark, data_dir):
    return tables.events(spark, data_dir), tables.outcomes(spark, data_dir)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register events, outcomes and both cohort views; rows of each name."""
    catalog.register_tables(spark, *_ev(spark, data_dir))
    return catalog.table_counts(spark)


def durable_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the event and outcome tables and the cohort views in a folder, and count what a later
    session finds there."""
    out = job_dir(spark, "durable_tables", out_dir)
    events, outcomes = _ev(spark, data_dir)
    store_tables({"events": events, "mortality": outcomes}, COHORT_VIEWS, f"{out}/tables")
    later = spark.newSession()
    kinds = attach_tables(later, f"{out}/tables")
    counts = [
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients FROM {name}"
        for name, kind in kinds.items()
    ]
    later.sql(" UNION ALL ".join(counts)).write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def cohort_statistics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort statistics job: register the tables and cohort views, write each
    statistic and the top-five code lists to report folders, return one row per cohort."""
    out = job_dir(spark, "cohort_statistics_report", out_dir)
    ev, o = _ev(spark, data_dir)
    catalog.register_tables(spark, ev, o)
    profile = C.patient_profile(spark.table("events"), spark.table("mortality"))
    profile = profile.checkpoint(eager=True)
    IO.write_csv(C.event_count_stats(profile), f"{out}/event_count")
    IO.write_csv(C.encounter_count_stats(profile), f"{out}/encounter_count")
    IO.write_csv(C.record_length_stats(profile), f"{out}/record_length")
    top = C.top_codes(spark.table("events"), spark.table("mortality"))
    # one folder per (cohort, family), written by a single job
    top.repartition(1).sortWithinPartitions("cohort", "family", "rank").write.mode("overwrite").options(
        **IO.CSV_OPTIONS
    ).partitionBy("cohort", "family").csv(f"{out}/top_codes")
    return C.cohort_statistics(profile)


def mortality_feature_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Family feature job: write index dates, windowed events, scaled features and
    SVMLight files (patients ascending); return one labelled line per patient."""
    out = job_dir(spark, "mortality_feature_export", out_dir)
    ev, o = _ev(spark, data_dir)
    index = C.index_dates(ev, o).checkpoint(eager=True)
    IO.write_index_dates(index, f"{out}/index_dates")
    windowed = save_and_reload(FT.observation_window(FT.align_to_index(ev, index)), f"{out}/windowed")
    IO.write_csv(windowed.select("patient_id", "event_id", "value"), f"{out}/windowed_events")
    encoded = FT.encode_features(FT.aggregate_by_family(windowed), tables.feature_map(spark, data_dir))
    scaled = FT.normalize_by_max(encoded).where(F.col("feature_value").isNotNull()).checkpoint(eager=True)
    IO.write_csv(scaled.orderBy("patient_id", "feature_id"), f"{out}/features")
    vectors = FT.sparse_vectors(C.with_label(scaled, o))
    lines = vectors.select(
        "patient_id",
        "label",
        format_line(F.col("label"), F.col("features")).alias("line"),
        format_line(F.col("label"), F.col("features"), F.col("patient_id")).alias("id_line"),
    ).checkpoint(eager=True)
    IO.write_text_lines(lines, f"{out}/features.train", ["patient_id"], "line")
    IO.write_text_lines(lines, f"{out}/features.deliverable", ["patient_id"], "id_line")
    return lines.select("patient_id", "label", "line")


def count_feature_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count feature job: store each stage, then labelled SVMLight lines split into
    train and test folders."""
    out = job_dir(spark, "count_feature_samples", out_dir)
    ev, o = _ev(spark, data_dir)
    index = save_and_reload(C.with_label(C.index_dates(ev, o), o), f"{out}/index_dates")
    FT.align_to_index(ev, index).write.mode("overwrite").partitionBy("label").parquet(f"{out}/aligned")
    windowed = FT.observation_window(spark.read.parquet(f"{out}/aligned"))
    windowed.write.mode("overwrite").parquet(f"{out}/windowed")
    counts = FT.aggregate_counts(spark.read.parquet(f"{out}/windowed"))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    vocab = FT.vocabulary_sorted(counts)
    vocab.select(F.concat_ws(" ", "feature_id", "event_id").alias("line")).write.mode("overwrite").text(
        f"{out}/vocabulary"
    )
    encoded = counts.join(vocab, "event_id").select("patient_id", "feature_id", "n_events")
    scaled = FT.normalize_by_max(encoded, value="n_events")
    scaled.write.mode("overwrite").parquet(f"{out}/scaled")
    samples = FT.sparse_vectors(C.with_label(spark.read.parquet(f"{out}/scaled"), o))
    lines = S.train_test_split(
        samples.select("patient_id", "label", format_line(F.col("label"), F.col("features")).alias("line"))
    )
    lines.write.mode("overwrite").parquet(f"{out}/samples")
    lines = spark.read.parquet(f"{out}/samples")
    for split in ("train", "test"):
        IO.write_text_lines(lines.where(F.col("split") == split), f"{out}/{split}", ["patient_id"])
    return lines.select("patient_id", "label", "split", "line")


def write_delimited(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write index dates as a headed report and read it back."""
    out = job_dir(spark, "write_delimited", out_dir)
    IO.write_index_dates(C.index_dates(*_ev(spark, data_dir)), out)
    return IO.read_index_dates(spark, out)


def feature_maxima_transfer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scale test patients' count features by maxima fitted on training patients."""
    out = job_dir(spark, "feature_maxima_transfer", out_dir)
    ev, o = _ev(spark, data_dir)
    encoded, _ = FT.count_features(ev, o)
    encoded = S.train_test_split(encoded).checkpoint(eager=True)
    maxima = FT.feature_maxima(encoded.where(F.col("split") == "train"), "n_events")
    maxima.write.mode("overwrite").parquet(f"{out}/maxima")
    test = encoded.where(F.col("split") == "test")
    scaled = FT.normalize_by_max(test, spark.read.parquet(f"{out}/maxima"), value="n_events")
    return C.with_label(scaled, o).select("patient_id", "label", "feature_id", "feature_value")


# ------------------------------------------------------------ cross-validation


def _cv_samples(spark, data_dir):
    ev, o = _ev(spark, data_dir)
    fmap = tables.feature_map(spark, data_dir)
    width = fmap.agg(F.max("feature_id")).first()[0] + 1
    vectors = FT.sparse_vectors(FT.features_by_family(ev, o, fmap))
    vectors = vectors.withColumn(
        "features", F.filter("features", lambda p: p["feature_value"].isNotNull())
    )
    return ML.to_vectors(vectors, width, job_dir(spark, "feature_vectors"))


def _holdout_rounds(samples: DataFrame, held_out: DataFrame, rounds: int, round_col: str) -> DataFrame:
    """For each round, fit logistic regression on the samples that it does not hold out, predict
    the others, and report n_test, accuracy and AUC.  ``held_out`` has a (patient_id, round) row for
    each sample that a round holds out.

    The rounds are stored with the samples first, so that each round only filters them."""
    held_out = held_out.groupBy("patient_id").agg(F.collect_list("round").alias("rounds"))
    known = F.coalesce("rounds", F.array().cast("array<int>")).alias("rounds")
    path = job_dir(samples.sparkSession, "holdout_rounds")
    stored = samples.join(held_out, "patient_id", "left").select("patient_id", "label", "vec", known)
    stored.write.parquet(path)
    stored = samples.sparkSession.read.schema(stored.schema).parquet(path)
    results = None
    for r in range(rounds):
        test = F.array_contains("rounds", r)
        pred = ML.predict_labels(ML.fit_logistic_regression(stored.where(~test)), stored.where(test), "patient_id")
        m = M.classification_metrics(pred.withColumn(round_col, F.lit(r).cast("int")), round_col)
        results = m if results is None else results.unionByName(m)
    return results.select(round_col, "n_test", "accuracy", "auc")


def _kfold_rounds(samples: DataFrame, k: int) -> DataFrame:
    folds = S.kfold_assign(samples.select("patient_id"), k)
    return _holdout_rounds(samples, folds.select("patient_id", F.col("fold").alias("round")), k, "fold")


def _shuffle_rounds(samples: DataFrame, n_splits: int) -> DataFrame:
    splits = S.shuffle_splits(samples.select("patient_id"), n_splits, 0.2, 0).where(F.col("split") == "test")
    return _holdout_rounds(samples, splits.select("patient_id", F.col("iteration").alias("round")), n_splits, "iteration")


def cv_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Hold-out accuracy and hard-label AUC of logistic regression per contiguous fold."""
    return _kfold_rounds(_cv_samples(spark, data_dir), k)


def cv_shuffle(spark: SparkSession, data_dir: str, n_splits: int = 5) -> DataFrame:
    """Hold-out accuracy and hard-label AUC of logistic regression per random split."""
    return _shuffle_rounds(_cv_samples(spark, data_dir), n_splits)


def cross_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accuracy and AUC of logistic regression over 5 folds and 5 random splits."""
    samples = _cv_samples(spark, data_dir)
    folds = _kfold_rounds(samples, 5).withColumn("scheme", F.lit("kfold"))
    shuffles = _shuffle_rounds(samples, 5).withColumn("scheme", F.lit("shuffle"))
    both = folds.select("scheme", "accuracy", "auc").unionByName(shuffles.select("scheme", "accuracy", "auc"))
    return both.groupBy("scheme").agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("auc").alias("mean_auc"),
        F.count(F.lit(1)).cast("int").alias("n_rounds"),
    )


def patient_mortality_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mortality job from the event log to predictions: count features, a logistic
    regression fitted on the training patients, and the risk and predicted label of every
    test patient.  Saves the model, the predicted labels as a headed 'patient_id,label'
    file, and a table of test metrics."""
    out = job_dir(spark, "patient_mortality_prediction", out_dir)
    features = FT.features_by_count(*_ev(spark, data_dir)).where(F.col("feature_value").isNotNull())
    samples = save_and_reload(S.train_test_split(FT.sparse_vectors(features)), f"{out}/samples")
    width = samples.agg(F.max(F.element_at("features", -1)["feature_id"])).first()[0]
    samples = ML.to_vectors(samples, (width or 0) + 1, f"{out}/vectors")
    model = ML.fit_logistic_regression(samples.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out}/model")
    risk = vector_to_array("probability")[1]
    scored = model.transform(samples.where(F.col("split") == "test")).select(
        "patient_id", "label", risk.alias("probability"), (risk > 0.5).cast("int").alias("prediction")
    )
    scored = save_and_reload(scored, f"{out}/scored")
    IO.write_csv(scored.select("patient_id", F.col("prediction").alias("label")), f"{out}/predictions")
    metrics = M.classification_metrics(scored.withColumn("model", F.lit("logistic_regression")))
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return scored


# ------------------------------------------------------------ audits, sketches


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of dirty rows of the event and outcome tables by kind."""
    ev, o = _ev(spark, data_dir)
    return QA.event_quality_report(ev, o, tables.feature_map(spark, data_dir))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows occurring more than once, with their number of copies."""
    return QA.duplicate_rows(tables.events(spark, data_dir))


def approx_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five most frequent codes per cohort and family."""
    return AP.approx_top_codes(*_ev(spark, data_dir))


def approx_encounter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.1, 0.5 and 0.9 quantiles of distinct event days per patient by cohort."""
    profile = C.patient_profile(*_ev(spark, data_dir))
    return AP.approx_quantiles(profile, "cohort", "n_days")


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per code (exact for small codes)."""
    ev = tables.events(spark, data_dir)
    return AP.approx_distinct_per_key(ev, "event_id", "patient_id")


# ---------------------------------------------------------------- oracle SQL

DUPLICATE_EVENT_AUDIT_SQL = """SELECT patient_id, event_id, event_description, event_date, value, count(*) AS copies
FROM clinical_events GROUP BY ALL HAVING count(*) > 1"""

EVENT_QUALITY_REPORT_SQL = """WITH fo AS (
  SELECT patient_id, min(outcome_date) AS od FROM mortality_outcomes WHERE patient_id IS NOT NULL GROUP BY 1),
e AS (SELECT e.*, fo.od, EXISTS (SELECT 1 FROM event_feature_map m WHERE m.event_id = e.event_id) AS mapped
      FROM clinical_events e LEFT JOIN fo USING (patient_id)),
c AS (SELECT
  count(*) AS "rows",
  count(*) FILTER (WHERE event_id IS NULL) AS null_code,
  count(*) FILTER (WHERE event_id <> upper(event_id)) AS lower_case_code,
  count(*) FILTER (WHERE event_id <> trim(event_id)) AS padded_code,
  count(*) FILTER (WHERE event_id IS NOT NULL AND NOT (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG')
                   OR starts_with(event_id, 'LAB') OR starts_with(event_id, 'PROC'))) AS unknown_family,
  count(*) FILTER (WHERE event_id IS NOT NULL AND NOT mapped) AS unmapped_code,
  count(*) FILTER (WHERE event_date IS NULL) AS null_date,
  count(*) FILTER (WHERE event_date = DATE '1900-01-01') AS placeholder_date,
  count(*) FILTER (WHERE value IS NULL) AS null_value,
  count(*) FILTER (WHERE isnan(value)) AS nan_value,
  count(*) FILTER (WHERE value < 0) AS negative_value,
  count(*) FILTER (WHERE event_date > od) AS after_outcome
  FROM e)
SELECT 'rows' AS "check", "rows" AS n_rows FROM c
UNION ALL SELECT 'null_code', null_code FROM c
UNION ALL SELECT 'lower_case_code', lower_case_code FROM c
UNION ALL SELECT 'padded_code', padded_code FROM c
UNION ALL SELECT 'unknown_family', unknown_family FROM c
UNION ALL SELECT 'unmapped_code', unmapped_code FROM c
UNION ALL SELECT 'null_date', null_date FROM c
UNION ALL SELECT 'placeholder_date', placeholder_date FROM c
UNION ALL SELECT 'null_value', null_value FROM c
UNION ALL SELECT 'nan_value', nan_value FROM c
UNION ALL SELECT 'negative_value', negative_value FROM c
UNION ALL SELECT 'after_outcome', after_outcome FROM c
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM clinical_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clinical_events))
UNION ALL SELECT 'outcome_null_id', count(*) FROM mortality_outcomes WHERE patient_id IS NULL
UNION ALL SELECT 'outcome_repeated_patient', count(*) FROM (
  SELECT patient_id FROM mortality_outcomes WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""

REGISTER_TABLES_SQL = """SELECT 'events' AS name, count(*) AS n_rows FROM clinical_events
UNION ALL SELECT 'mortality', count(*) FROM mortality_outcomes
UNION ALL SELECT 'dead_events', count(*) FROM clinical_events e
  WHERE EXISTS (SELECT 1 FROM mortality_outcomes o WHERE o.patient_id = e.patient_id)
UNION ALL SELECT 'alive_events', count(*) FROM clinical_events e
  WHERE NOT EXISTS (SELECT 1 FROM mortality_outcomes o WHERE o.patient_id = e.patient_id)"""


DURABLE_TABLES_SQL = """WITH dead AS (SELECT DISTINCT patient_id FROM mortality_outcomes WHERE patient_id IS NOT NULL),
named AS (
  SELECT 'events' AS name, 'table' AS kind, patient_id FROM clinical_events
  UNION ALL SELECT 'mortality', 'table', patient_id FROM mortality_outcomes
  UNION ALL SELECT 'dead_events', 'view', patient_id FROM clinical_events SEMI JOIN dead USING (patient_id)
  UNION ALL SELECT 'alive_events', 'view', patient_id FROM clinical_events ANTI JOIN dead USING (patient_id))
SELECT name, kind, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients FROM named GROUP BY 1, 2"""

COHORT_STATISTICS_REPORT_SQL = COHORT_STATISTICS_SQL
WRITE_DELIMITED_SQL = INDEX_DATES_SQL

MORTALITY_FEATURE_EXPORT_SQL = f"""WITH {_FAMILY},
pairs AS (
  SELECT patient_id, label, string_agg({_PAIR_TEXT}, ' ' ORDER BY feature_id) AS pairs
  FROM feats WHERE feature_value IS NOT NULL GROUP BY patient_id, label)
SELECT patient_id, label, CAST(label AS VARCHAR) || ' ' || pairs AS line FROM pairs"""

_DRAW = "('0x' || substr(md5('6505:' || CAST(patient_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0"

COUNT_FEATURE_SAMPLES_SQL = f"""WITH {_COUNTS},
pairs AS (
  SELECT patient_id, label, string_agg({_PAIR_TEXT}, ' ' ORDER BY feature_id) AS pairs
  FROM cfeats GROUP BY patient_id, label)
SELECT patient_id, label, CASE WHEN {_DRAW} <= 0.2 THEN 'test' ELSE 'train' END AS split,
       CAST(label AS VARCHAR) || ' ' || pairs AS line
FROM pairs"""

FEATURE_MAXIMA_TRANSFER_SQL = f"""WITH {_COUNTS},
enc AS (
  SELECT c.patient_id, v.feature_id, c.n_events,
         CASE WHEN {_DRAW} <= 0.2 THEN 'test' ELSE 'train' END AS split
  FROM counts c JOIN vocab v USING (event_id)),
fit AS (SELECT feature_id, max(n_events) AS m FROM enc WHERE split = 'train' GROUP BY feature_id)
SELECT e.patient_id, CASE WHEN f.patient_id IS NULL THEN 0 ELSE 1 END AS label, e.feature_id,
       e.n_events / fit.m AS feature_value
FROM enc e LEFT JOIN fit USING (feature_id) LEFT JOIN first_out f ON f.patient_id = e.patient_id
WHERE e.split = 'test'"""
