"""Jobs over sparse sample lines: parsing, ensemble sampling, SGD, MLlib classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import tables
from cohortkit.operators import metrics as M
from cohortkit.operators import models as ML
from cohortkit.operators import sampling as S
from cohortkit.operators import scoring as SC
from cohortkit.operators.sgd import sgd_train
from cohortkit.sources.svmlight import DEFAULT_WIDTH
from cohortkit.sources.svmlight import read_svmlight as parse_lines
from cohortkit.workspace import job_dir, save_and_reload

# Ensemble defaults: five members, each offered every line at rate 0.4.
ENSEMBLE_MODELS = 5
ENSEMBLE_RATIO = 0.4


def valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sample lines (label and sparse pairs), without writing a quarantine."""
    return parse_lines(tables.sample_lines(spark, data_dir), DEFAULT_WIDTH)[0]


def read_svmlight(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid sample lines as label and sparse pairs, one row per line number; invalid
    lines are written to a quarantine table with their line number and text."""
    out = job_dir(spark, "read_svmlight", out_dir)
    good, bad = parse_lines(tables.sample_lines(spark, data_dir), DEFAULT_WIDTH)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return good


def svmlight_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed sample lines with their line number and text."""
    return parse_lines(tables.sample_lines(spark, data_dir), DEFAULT_WIDTH)[1]


def _train(spark, data_dir):
    return valid_samples(spark, data_dir).where(F.col("split") == "train")


def _test(spark, data_dir):
    return valid_samples(spark, data_dir).where(F.col("split") == "test")


def ensemble_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, line) pairs offered to each of five models at rate 0.4 by a keyed draw."""
    return S.ensemble_samples(_train(spark, data_dir), ENSEMBLE_MODELS, ENSEMBLE_RATIO)


def sgd_ensemble_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-pass SGD logistic members (step 0.1, penalty 0.01), one per ensemble member,
    saved as a table partitioned by model."""
    out = job_dir(spark, "sgd_ensemble_train", out_dir)
    train = _train(spark, data_dir)
    members = S.ensemble_samples(train, ENSEMBLE_MODELS, ENSEMBLE_RATIO)
    weights = sgd_train(train, eta=0.1, c=0.01, memberships=members)
    weights.write.mode("overwrite").partitionBy("model_id").parquet(out)
    return spark.read.parquet(out).select(F.col("model_id").cast("int"), "feature_id", "weight")


def train_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    eta: float = 0.01,
    c: float = 0.0,
    models: int = ENSEMBLE_MODELS,
    ratio: float = ENSEMBLE_RATIO,
    shards: int = 1,
    rounds: int = 1,
):
    """Parse training lines, quarantine malformed ones, train and save the ensemble.

    Returns (saved weights table path, quarantine path)."""
    good, bad = parse_lines(tables.sample_lines(spark, data_dir), DEFAULT_WIDTH)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    train = good.where(F.col("split") == "train")
    members = S.ensemble_samples(train, models, ratio)
    weights = sgd_train(train, eta=eta, c=c, memberships=members, shards=shards, rounds=rounds)
    weights.write.mode("overwrite").partitionBy("model_id").parquet(f"{out_dir}/models")
    return f"{out_dir}/models", f"{out_dir}/quarantine"


def _saved_ensemble(spark: SparkSession, path: str) -> DataFrame:
    schema = "feature_id int, weight double, model_id int"
    return spark.read.schema(schema).parquet(path).select("model_id", "feature_id", "weight")


def sgd_ensemble_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ensemble training job (step 0.01, no penalty): saved member weights."""
    models, _ = train_ensemble(spark, data_dir, job_dir(spark, "sgd_ensemble_job", out_dir))
    return _saved_ensemble(spark, models)


def sgd_ensemble_sharded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: int = ENSEMBLE_MODELS,
    ratio: float = ENSEMBLE_RATIO,
    eta: float = 0.01,
    c: float = 0.0,
    shards: int = 4,
    rounds: int = 4,
) -> DataFrame:
    """Ensemble training job in which each model's lines train in contiguous shards at the
    same time, averaged after every round: saved member weights, within 5% of those of the
    sequential job when there are as many rounds as shards."""
    out = job_dir(spark, "sgd_ensemble_sharded", out_dir)
    saved, _ = train_ensemble(spark, data_dir, out, eta, c, models, ratio, shards, rounds)
    return _saved_ensemble(spark, saved)


def ensemble_test_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score test lines with the saved five-model ensemble; ROC area and counts."""
    out = job_dir(spark, "ensemble_test_evaluation", out_dir)
    models, _ = train_ensemble(spark, data_dir, out)
    weights = spark.read.parquet(models)
    test = _test(spark, data_dir)
    points = M.roc_points(SC.ensemble_score(test, weights, ENSEMBLE_MODELS))
    M.roc_curve_from_points(points).write.mode("overwrite").parquet(f"{out}/roc")
    return M.roc_summary_from_points(points).select("auc", "n_test", "n_positive")


def svmlight_sgd_single(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One SGD model (step 0.1, penalty 0.01) on all training lines; test AUC and accuracy."""
    out = job_dir(spark, "svmlight_sgd_single", out_dir)
    weights = sgd_train(_train(spark, data_dir), eta=0.1, c=0.01)
    weights.write.mode("overwrite").parquet(f"{out}/model")
    scored = SC.linear_score(_test(spark, data_dir), spark.read.parquet(f"{out}/model"))
    points = M.roc_points(scored, "probability")
    M.roc_curve_from_points(points).write.mode("overwrite").parquet(f"{out}/roc")
    return M.roc_summary_from_points(points).select("auc", "accuracy", "n_test")


def roc_points_by_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROC points of the single model (step 0.1, penalty 0.01) and of the saved five-model
    ensemble (step 0.01, no penalty) over the same test lines, keyed by model."""
    out = job_dir(spark, "roc_points_by_model", out_dir)
    single = save_and_reload(sgd_train(_train(spark, data_dir), eta=0.1, c=0.01), f"{out}/single")
    models, _ = train_ensemble(spark, data_dir, f"{out}/ensemble")
    test = _test(spark, data_dir)
    curves = {
        "single": M.roc_curve(SC.linear_score(test, single), "probability"),
        "ensemble": M.roc_curve(SC.ensemble_score(test, _saved_ensemble(spark, models), ENSEMBLE_MODELS)),
    }
    named = [curve.select(F.lit(model).alias("model"), "*") for model, curve in curves.items()]
    return save_and_reload(named[0].unionByName(named[1]), f"{out}/roc")


def _vectors(spark, data_dir):
    samples = ML.to_vectors(valid_samples(spark, data_dir), DEFAULT_WIDTH, job_dir(spark, "sample_vectors"))
    return samples.where(F.col("split") == "train"), samples.where(F.col("split") == "test")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, intercept): hard labels for test lines."""
    train, test = _vectors(spark, data_dir)
    return ML.predict_labels(ML.fit_logistic_regression(train), test, "line_no")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (C = 1, intercept): hard labels for test lines."""
    train, test = _vectors(spark, data_dir)
    return ML.predict_labels(ML.fit_linear_svm(train), test, "line_no")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree of depth at most 5: hard labels for test lines."""
    train, test = _vectors(spark, data_dir)
    return ML.predict_labels(ML.fit_decision_tree(train), test, "line_no")


def classifier_holdout_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test accuracy, AUC, precision, recall and F1 of the three classifiers."""
    train, test = _vectors(spark, data_dir)
    preds = None
    for name, fit in (
        ("logistic_regression", ML.fit_logistic_regression),
        ("linear_svm", ML.fit_linear_svm),
        ("decision_tree", ML.fit_decision_tree),
    ):
        p = ML.predict_labels(fit(train), test, "line_no").withColumn("model", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    out = job_dir(spark, "classifier_holdout_report", out_dir)
    report = M.classification_metrics(preds)
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("model", "accuracy", "auc", "precision", "recall", "f1", "n_test")


# ---------------------------------------------------------------- oracle SQL

_VALID = r"""parsed AS (
  SELECT line_no, split, rtrim(line, ' ') AS t FROM (SELECT DISTINCT * FROM sample_lines)),
checked AS (
  SELECT line_no, split, t,
         CASE WHEN length(t) > 2 THEN string_split(substr(t, 3), ' ') ELSE [] END AS toks
  FROM parsed WHERE regexp_full_match(t, '[01]( [0-9]+:[+-]?[0-9]+(\.[0-9]+)?)*')),
pairs AS (
  SELECT line_no, split, CAST(substr(t, 1, 1) AS INTEGER) AS label,
         list_transform(toks, lambda x: {'feature_id': CAST(split_part(x, ':', 1) AS INTEGER),
                                    'feature_value': CAST(split_part(x, ':', 2) AS DOUBLE)}) AS features
  FROM checked),
valid AS (
  SELECT * FROM pairs
  WHERE list_bool_and(list_transform(features, lambda p: p.feature_id < 3190)) IS NOT FALSE
    AND (len(features) <= 1 OR list_bool_and(list_transform(range(2, len(features) + 1),
            lambda i: features[i].feature_id > features[i - 1].feature_id))))"""

READ_SVMLIGHT_SQL = f"WITH {_VALID} SELECT line_no, split, label, features FROM valid"

ENSEMBLE_SAMPLES_SQL = f"""WITH {_VALID},
offered AS (SELECT line_no, unnest([0, 1, 2, 3, 4]) AS model_id FROM valid WHERE split = 'train')
SELECT CAST(model_id AS INTEGER) AS model_id, line_no FROM offered
WHERE floor(5 * ('0x' || substr(md5('6505:' || CAST(model_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT
            / 4294967296.0) < 2"""
