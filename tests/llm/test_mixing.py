"""Mixes of made-up sources against their targets, and repeated runs against each other."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortkit.llm.mixing import _fly, mix_sources, source_targets

SCHEMA = "doc_id long, source string, text string, size string, n int"  # the last names are used inside


def plain_targets(sizes, weights, share, most):
    """Share out by weight, stop at the caps, and share the excess among the others again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if target[s] > most * sizes[s]]
        if not above:
            return target | capped
        for s in above:
            capped[s] = most * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("sizes", [{"b": 50, "a": 900, None: 100, "é": 100, "": 7}, {"a": 10}, {"a": 0, "b": 0}, {"a": 0, "b": 5, "c": 9}])
def test_targets_match_sharing_step_by_step(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {row.source: row.target for row in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2.0))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    rows = [(k, draw.choice(["a", "a", "a", "b", "c", None]), "w " * draw.randrange(1, 400), "x", 1) for k in range(3000)]
    rows += [(None, "b", "no id"), (None, "b", "no id"), (9000, "d", None), (9001, "d", " \n"), (9002, "a", "x " * 3000)]
    return rows + [(9003, "a", "the same row " * 9, "x", 1)] * 50


@pytest.mark.parametrize("bucket_rows", [64, 1 << 16])
def test_mix_meets_targets_and_repeats(spark, rows, bucket_rows):
    docs = spark.createDataFrame([(*row, "x", 1)[:5] for row in rows], SCHEMA)
    mixes = [mix_sources(docs.repartition(n), (3, 1, 2), 1.5, bucket_rows=bucket_rows) for n in (3, 7)]
    mix = mixes[0].collect()
    assert sorted(map(str, mix)) == sorted(map(str, mixes[1].collect()))
    assert sorted((str(r.doc_id), str(r.source), r.size) for r in mix) == sorted((str(r[0]), str(r[1]), len((r[2] or "").split())) for r in rows)
    for source in {row.source for row in mix}:
        own = [row for row in mix if row.source == source]
        size, target = sum(row.size for row in own), own[0].target
        assert {row.source_size for row in own} == {size}
        assert abs(sum(row.size * row.copies for row in own) - target) <= max(target / 1000, 1 if len(own) > 50 else 3)
        assert abs(sum(row.copies for row in own) - len(own) * target / max(size, 1)) <= 1
        assert {row.copies for row in own} <= {int(target / max(size, 1)), -int(-target // max(size, 1))}


def test_flights_keep_sums_and_expectations():
    draw = np.random.default_rng(1)
    size, p = draw.integers(1, 5000, 300).astype(float), np.full(300, 0.3)
    taken = np.zeros(300)
    for _ in range(300):
        out = _fly(p, size, draw)
        assert ((out > 0) & (out < 1)).sum() <= 2
        assert out.sum() == pytest.approx(90) and out @ size == pytest.approx(p @ size)
        taken += out
    assert abs(taken / 300 - 0.3).max() < 0.12


def test_no_documents_give_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), (1, 2)).count() == 0
