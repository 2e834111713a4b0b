"""Report jobs, audits and sketches: DuckDB oracles and the stated error bounds."""

from __future__ import annotations

import os

import pytest

from cohortkit.plans import reports as PR
from tests.conftest import assert_same_rows, data_root

CASES = {
    "register_tables": (PR.register_tables, PR.REGISTER_TABLES_SQL),
    "duplicate_event_audit": (PR.duplicate_event_audit, PR.DUPLICATE_EVENT_AUDIT_SQL),
    "event_quality_report": (PR.event_quality_report, PR.EVENT_QUALITY_REPORT_SQL),
    "cohort_statistics_report": (PR.cohort_statistics_report, PR.COHORT_STATISTICS_REPORT_SQL),
    "write_delimited": (PR.write_delimited, PR.WRITE_DELIMITED_SQL),
    "mortality_feature_export": (PR.mortality_feature_export, PR.MORTALITY_FEATURE_EXPORT_SQL),
    "count_feature_samples": (PR.count_feature_samples, PR.COUNT_FEATURE_SAMPLES_SQL),
    "feature_maxima_transfer": (PR.feature_maxima_transfer, PR.FEATURE_MAXIMA_TRANSFER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, duck, name, folder):
    path = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, path), duck(path), sql)


def test_register_twice_replaces(spark):
    path = os.path.join(data_root(), "odd")
    first = {r.name: r.n_rows for r in PR.register_tables(spark, path).collect()}
    second = {r.name: r.n_rows for r in PR.register_tables(spark, path).collect()}
    assert first == second
    assert first["dead_events"] + first["alive_events"] == first["events"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_codes_within_bounds(spark, duck, folder):
    from cohortkit.plans.cohorts import TOP_CODES_SQL

    path = os.path.join(data_root(), folder)
    con = duck(path)
    exact = con.execute(
        TOP_CODES_SQL.replace("WHERE rank <= 5", "WHERE rank <= 1000000")
    ).fetchall()
    true = {(c, f, e): n for c, f, _, e, n in exact}
    totals = {}
    fifth = {}
    for (c, f, e), n in true.items():
        totals[(c, f)] = totals.get((c, f), 0) + n
    for c, f, r, e, n in exact:
        if r == 5:
            fifth[(c, f)] = n
    got = PR.approx_top_codes(spark, path).collect()
    reported = {(r.cohort, r.family, r.event_id): r.n_estimate for r in got}
    for (c, f, e), est in reported.items():
        assert abs(est - true[(c, f, e)]) <= 0.005 * totals[(c, f)]
    for (c, f, e), n in true.items():
        if n > fifth.get((c, f), 0) + 0.01 * totals[(c, f)]:
            assert (c, f, e) in reported


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder):
    from cohortkit.plans import cohorts as PC

    path = os.path.join(data_root(), folder)
    prof = PC.patient_profile(spark, path).collect()
    for r in PR.approx_encounter_quantiles(spark, path).collect():
        ds = [p.n_days for p in prof if p.cohort == r.cohort]
        below = sum(d < r.value for d in ds) / len(ds)
        at_or_below = sum(d <= r.value for d in ds) / len(ds)
        assert below <= r.quantile + 0.01
        assert at_or_below >= r.quantile - 0.01


def test_approx_patients_per_code(spark, duck):
    path = os.path.join(data_root(), "sf0.01")
    exact = dict(
        duck(path).execute(
            "SELECT event_id, count(DISTINCT patient_id) FROM clinical_events WHERE event_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.event_id: r.n_patients for r in PR.approx_patients_per_code(spark, path).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        if n <= 100:
            assert got[code] == n
        else:
            assert abs(got[code] - n) <= 0.05 * n


def test_cv_kfold_laws(spark):
    from cohortkit.plans import features as PF

    path = os.path.join(data_root(), "sf0.01")
    rows = PR.cv_kfold(spark, path).collect()
    n = PF.patient_labels(spark, path).count()
    assert sorted(r.fold for r in rows) == [0, 1, 2, 3, 4]
    assert sum(r.n_test for r in rows) == n
    sizes = sorted((r.fold, r.n_test) for r in rows)
    assert [s for _, s in sizes] == sorted([s for _, s in sizes], reverse=True)
    for r in rows:
        assert 0 <= r.accuracy <= 1
        assert r.auc is None or 0 <= r.auc <= 1


def test_random_splits_and_their_mean(spark):
    path = os.path.join(data_root(), "sf0.001")
    patients = PR._cv_samples(spark, path).count()
    rounds = PR.cv_shuffle(spark, path).collect()
    assert [r.n_test for r in rounds] == [-(-patients // 5)] * 5
    assert {r.iteration for r in rounds} == set(range(5))
    assert all(0 <= r.accuracy <= 1 and (r.auc is None or 0 <= r.auc <= 1) for r in rounds)
    report = {r.scheme: r for r in PR.cross_validation_report(spark, path).collect()}
    assert {name: r.n_rounds for name, r in report.items()} == {"kfold": 5, "shuffle": 5}
    assert report["shuffle"].mean_accuracy == pytest.approx(sum(r.accuracy for r in rounds) / 5)


def _cv_rows(spark):
    rows = [(i, i % 2, [(0, float(i % 2)), (1, 1.0)]) for i in range(20)]
    return spark.createDataFrame(rows, "patient_id long, label int, features array<struct<feature_id int, feature_value double>>")


@pytest.mark.parametrize("scheme", ["kfold", "shuffle"])
def test_cross_validation_rounds_only_filter_stored_samples(spark, tmp_path, monkeypatch, scheme):
    fit, plans = PR.ML.fit_logistic_regression, []

    def seen(train):
        plans.append(train._jdf.queryExecution().optimizedPlan().toString())
        return fit(train)

    monkeypatch.setattr(PR.ML, "fit_logistic_regression", seen)
    samples = PR.ML.to_vectors(_cv_rows(spark), 2, str(tmp_path / "vectors"))
    rows = (PR._kfold_rounds if scheme == "kfold" else PR._shuffle_rounds)(samples, 5).collect()
    assert [r.n_test for r in rows] == [4] * 5 and all(r.accuracy == 1.0 for r in rows)
    assert len(plans) == 5 and not any("Join" in plan for plan in plans)
