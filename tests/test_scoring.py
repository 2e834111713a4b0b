"""Linear and ensemble scores against sums written out, with weights sent to the tasks or joined."""

from __future__ import annotations

import contextlib
import io
import math

import pytest

from cohortkit.operators.scoring import ensemble_score, linear_score

SAMPLES = [
    (1, 1, [(0, 1.0), (2, 3.0)]),
    (2, 0, [(1, -500.0), (9, 4.0)]),
    (3, 1, []),
    (4, 0, None),
    (5, 1, [(1, None), (0, 2.0)]),
    (6, 0, [(7, 1.0)]),
]
WEIGHTS = [(0, 0, 0.5), (0, 1, 2.0), (0, 2, -0.25), (2, 0, 1.0), (2, 7, -3.0), (2, 7, 1.0)]
SCHEMA = "line_no long, label int, features array<struct<feature_id: int, feature_value: double>>"


def probability(features, model):
    z = sum(w * v for m, f, w in WEIGHTS for g, v in features or [] if (m, f) == (model, g) and v is not None)
    return 1 / (1 + math.exp(-z)) if z > -700 else math.exp(z)


@pytest.mark.parametrize("max_sent", [0, 4_000_000])
def test_scores_match_written_out_sums(spark, max_sent):
    samples = spark.createDataFrame(SAMPLES, SCHEMA)
    weights = spark.createDataFrame(WEIGHTS, "model_id int, feature_id int, weight double")
    single = {r.line_no: r for r in linear_score(samples, weights.where("model_id = 0"), max_sent=max_sent).collect()}
    mean = {r.line_no: r.score for r in ensemble_score(samples, weights, 3, max_sent=max_sent).collect()}
    assert len(single) == len(mean) == len(SAMPLES)
    for line_no, label, features in SAMPLES:
        assert single[line_no].probability == pytest.approx(probability(features, 0))
        assert (single[line_no].label, single[line_no].prediction) == (label, int(probability(features, 0) > 0.5))
        assert mean[line_no] == pytest.approx((probability(features, 0) + 0.5 + probability(features, 2)) / 3)


def test_samples_are_scored_without_a_shuffle(spark):
    samples = spark.createDataFrame(SAMPLES, SCHEMA)
    weights = spark.createDataFrame(WEIGHTS, "model_id int, feature_id int, weight double")
    scored = ensemble_score(samples, weights, 3)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        scored.explain("formatted")
    main, subqueries = plan.getvalue().split("===== Subqueries =====")
    assert "Exchange" in subqueries
    assert not any(step in main for step in ("Exchange", "Join", "Generate"))


def test_a_model_without_weights_scores_one_half(spark):
    weights = spark.createDataFrame([], "model_id int, feature_id int, weight double")
    assert {r.score for r in ensemble_score(spark.createDataFrame(SAMPLES, SCHEMA), weights, 2).collect()} == {0.5}
