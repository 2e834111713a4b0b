"""Global positions and running sums against plain Python, under several
partitionings, with ties and nulls."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.ordering import with_group_ordinal, with_ordinal, with_running_sums


@pytest.mark.parametrize("seed", [0, 1, 2])
@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ordinal_matches_sorted_positions(spark, seed, parts):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", "B", " c", None]), rng.randint(0, 5), i) for i in range(rng.randint(0, 300))]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(parts)
    got = {r.id: r.pos for r in with_ordinal(df, ["k", "v", "id"], "pos", num_partitions=parts).collect()}

    def key(r):
        return (r[0] is not None, (r[0] or "").encode(), r[1], r[2])

    want = {r[2]: i for i, r in enumerate(sorted(rows, key=key))}
    assert got == want


def test_group_ordinal_restarts_per_group(spark):
    rows = [(g, i) for g in ("x", "y", "z") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    got = with_group_ordinal(df, ["g"], [F.col("i").desc()], "pos", num_partitions=4).collect()
    assert all(r.pos == 49 - r.i for r in got)


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_running_sums_match_cumulative_sums(spark, parts):
    rng = random.Random(parts)
    rows = [(rng.random(), float(rng.randint(0, 3)), float(rng.randint(0, 2))) for _ in range(400)]
    df = spark.createDataFrame(rows, "t double, a double, b double")
    got = sorted(
        ((r.t, r.cum_a, r.cum_b) for r in with_running_sums(df, [F.col("t").desc()], ["a", "b"], parts).collect()),
        key=lambda x: -x[0],
    )
    ca = cb = 0.0
    for (t, a, b), (gt, ga, gb) in zip(sorted(rows, key=lambda x: -x[0]), got):
        ca += a
        cb += b
        assert (gt, ga, gb) == pytest.approx((t, ca, cb))
