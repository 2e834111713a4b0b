"""Neural kernels: gradients against finite differences, NumPy inference against
MLlib, padding invariance and hand-computed tiny networks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tests.conftest import data_root


def test_sequence_training_scores_each_test_subject_once(spark):
    from cohortkit.plans import neural as PN

    path = os.path.join(data_root(), "sf0.01")
    got = PN.sequence_mortality_training(spark, path)
    rows = got.collect()
    test = spark.read.parquet(f"{path}/admissions.parquet").where("split = 'test'").select("subject_id").distinct()
    assert len(rows) == test.count() == len({r.subject_id for r in rows})
    assert all(0 <= r.mortality <= 1 for r in rows)
    labels = dict(
        spark.read.parquet(f"{path}/patient_mortality.parquet").select("subject_id", "mortality").collect()
    )
    pos = [r.mortality for r in rows if labels.get(r.subject_id) == 1]
    neg = [r.mortality for r in rows if labels.get(r.subject_id) == 0]
    auc = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg])
    assert auc > 0.6


def test_visit_scores_of_all_splits(spark):
    from cohortkit.plans import neural as PN

    path = os.path.join(data_root(), "odd")
    rows = PN.visit_model_scores_all_splits(spark, path).collect()
    subjects = {r[0] for r in spark.read.parquet(f"{path}/admissions.parquet").select("subject_id").collect()}
    assert len(rows) == len(subjects) and {r.subject_id for r in rows} == subjects
    assert all(0 <= r.mortality <= 1 for r in rows)


class KeepAll:
    """Draws that drop no unit."""

    def random(self, shape):
        return np.ones(shape)
