"""Sample-line queries: parsing and sampling against DuckDB, SGD against a plain
sequential implementation, classifiers against the majority-class floor."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import samples as PS
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["read_svmlight", "ensemble_samples"]
)
def test_matches_oracle(spark, duck, name, folder):
    path = os.path.join(data_root(), folder)
    fn, sql = {
        "read_svmlight": (PS.read_svmlight, PS.READ_SVMLIGHT_SQL),
        "ensemble_samples": (PS.ensemble_samples, PS.ENSEMBLE_SAMPLES_SQL),
    }[name]
    assert_same_rows(fn(spark, path), duck(path), sql)


def test_malformed_lines_are_quarantined(spark):
    # made-up lines for the test, some deliberately malformed
    lines = [
        (1, "train", "1 3:0.5 7:1.000000"),
        (2, "train", "0"),
        (3, "train", "1 3:0.5  "),
        (4, "train", "2 1:1.0"),
        (5, "train", "1 17:abc"),
        (6, "train", "0 12 19:0.25"),
        (7, "train", ""),
        (8, "train", "1 7:0.1 3:0.2"),
        (9, "train", "1 3190:0.1"),
        (10, "train", "label 3:0.1"),
    ]
    from cohortkit.sources.svmlight import read_svmlight

    df = spark.createDataFrame(lines, "line_no long, split string, line string")
    good, bad = read_svmlight(df)
    assert sorted(r.line_no for r in good.collect()) == [1, 2, 3]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5, 6, 7, 8, 9, 10]
    row = good.where("line_no = 1").first()
    assert [(p.feature_id, p.feature_value) for p in row.features] == [(3, 0.5), (7, 1.0)]


def _sequential_sgd(rows, eta, c):
    w = {}
    for _, y, feats in sorted(rows, key=lambda r: r[0]):
        if not feats:
            continue
        z = sum(w.get(f, 0.0) * v for f, v in feats)
        p = 1 / (1 + math.exp(-z)) if z >= 0 else math.exp(z) / (1 + math.exp(z))
        for f, v in feats:
            cur = w.get(f, 0.0)
            w[f] = cur + eta * (y - p) * v - (c / len(feats)) * abs(cur)
    return w


def test_sgd_matches_sequential_rule(spark):
    path = os.path.join(data_root(), "sf0.01")
    got = {(r.model_id, r.feature_id): r.weight for r in PS.sgd_ensemble_train(spark, path).collect()}
    samples = PS.read_svmlight(spark, path).where("split = 'train'")
    members = PS.ensemble_samples(spark, path)
    rows = members.join(samples, "line_no").collect()
    for m in range(5):
        mine = [(r.line_no, r.label, [(p.feature_id, p.feature_value) for p in r.features]) for r in rows if r.model_id == m]
        want = _sequential_sgd(mine, 0.1, 0.01)
        for f, wf in want.items():
            assert got[(m, f)] == pytest.approx(wf, abs=1e-12)
        assert len([k for k in got if k[0] == m]) == len(want)


def test_fixture_weights(spark):
    from cohortkit.operators.sgd import sgd_train

    rows = [(1, 1, [(0, 1.0), (2, 0.5)]), (2, 0, [(0, 0.5), (1, 1.0), (2, 1.0)])]
    df = spark.createDataFrame(rows, "line_no long, label int, features array<struct<feature_id:int,feature_value:double>>")
    w = {r.feature_id: round(r.weight, 6) for r in sgd_train(df, 0.1, 0.01).collect()}
    assert w == {0: 0.024208, 1: -0.05125, 2: -0.026333}


def test_sharded_sgd_modes(spark):
    from cohortkit.operators.sgd import sgd_train

    rows = [(i, i % 2, [(i % 3, 1.0), (3 + i % 5, 0.5)]) for i in range(40)]
    df = spark.createDataFrame(rows, "line_no long, label int, features array<struct<feature_id:int,feature_value:double>>")
    whole = _sequential_sgd(rows, 0.1, 0.01)
    one = {r.feature_id: r.weight for r in sgd_train(df, 0.1, 0.01).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    batched = {r.feature_id: r.weight for r in sgd_train(df, 0.1, 0.01).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    halves = {r.feature_id: r.weight for r in sgd_train(df, 0.1, 0.01, shards=2).collect()}
    a = _sequential_sgd([r for r in rows if r[0] < 20], 0.1, 0.01)
    b = _sequential_sgd([r for r in rows if r[0] >= 20], 0.1, 0.01)
    assert one == pytest.approx(whole)
    assert batched == pytest.approx(whole)
    assert halves == pytest.approx({f: (a.get(f, 0) + b.get(f, 0)) / 2 for f in set(a) | set(b)})


def test_sharded_ensemble_is_close_to_the_sequential_one(spark):
    path = os.path.join(data_root(), "sf0.01")
    exact = {(r.model_id, r.feature_id): r.weight for r in PS.sgd_ensemble_job(spark, path).collect()}
    sharded = {(r.model_id, r.feature_id): r.weight for r in PS.sgd_ensemble_sharded(spark, path).collect()}
    assert set(sharded) == set(exact)
    for m in range(5):
        keys = [k for k in exact if k[0] == m]
        distance = math.dist([exact[k] for k in keys], [sharded[k] for k in keys])
        assert distance <= 0.05 * math.hypot(*[exact[k] for k in keys])
    one = PS.sgd_ensemble_sharded(spark, path, shards=1, rounds=1).collect()
    assert {(r.model_id, r.feature_id): r.weight for r in one} == exact


def test_roc_points_lead_to_the_reported_areas(spark):
    path = os.path.join(data_root(), "sf0.01")
    points = PS.roc_points_by_model(spark, path).collect()
    reported = {
        "single": PS.svmlight_sgd_single(spark, path).first()["auc"],
        "ensemble": PS.ensemble_test_evaluation(spark, path).first()["auc"],
    }
    assert {r.model for r in points} == set(reported)
    for model, auc in reported.items():
        curve = [(0.0, 0.0)] + [
            (r.fpr, r.tpr) for r in sorted(points, key=lambda r: -r.threshold) if r.model == model
        ]
        assert curve[-1] == (1.0, 1.0)
        steps = list(zip(curve, curve[1:]))
        assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in steps)
        assert sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in steps) == pytest.approx(auc)


def test_classifiers_beat_majority_floor(spark):
    path = os.path.join(data_root(), "sf0.01")
    test = PS.read_svmlight(spark, path).where("split = 'test'")
    n = test.count()
    share = max(test.where("label = 1").count(), test.where("label = 0").count()) / n
    report = {r.model: r for r in PS.classifier_holdout_report(spark, path).collect()}
    assert set(report) == {"logistic_regression", "linear_svm", "decision_tree"}
    for r in report.values():
        assert r.n_test == n
        assert r.accuracy >= share - 0.02
        for v in (r.accuracy, r.precision, r.recall, r.f1):
            assert 0 <= v <= 1


def test_id_led_lines_and_union(spark):
    from cohortkit.sources.svmlight import parse_sample_lines

    # made-up lines for the test, one malformed
    df = spark.createDataFrame(
        [("42 1 0:1.000000 2:0.500000",), ("7 0",), ("1 0:0.5",)], "line string"
    )
    rows = {r.line: r for r in parse_sample_lines(df, leading_id=True).collect()}
    ok = rows["42 1 0:1.000000 2:0.500000"]
    assert (ok.valid, ok.sample_id, ok.label) == (True, 42, 1)
    assert [(p.feature_id, p.feature_value) for p in ok.features] == [(0, 1.0), (2, 0.5)]
    assert (rows["7 0"].valid, rows["7 0"].sample_id, rows["7 0"].features) == (True, 7, [])
    assert rows["1 0:0.5"].valid is False
