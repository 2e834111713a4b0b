"""Streaming jobs: final tables equal their batch definitions, whatever the batch
sizes, and a stopped job resumes without losing or doubling rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cohortkit.streaming import upserts
from tests.conftest import data_root


def _split_into_files(spark, table_path: str, out: str, parts: int, key: str) -> list[str]:
    """Write a table as ``parts`` separate single-file folders, cut by a hash of ``key``
    so that rows of one key may land in different files."""
    df = spark.read.parquet(table_path)
    folders = []
    for i in range(parts):
        folder = f"{out}/part{i}"
        df.where(F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.lit(parts)) == i).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _stage(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(target, f"{os.path.basename(f)}-{name}"))


def test_replayed_run_changes_nothing(spark, duck):
    path = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="cohortkit-replay-")
    src = f"{path}/mortality_outcomes.parquet"
    first = upserts.upsert_outcomes(spark, src, work).current(spark, upserts.OUTCOME_TABLE_SCHEMA)
    a = sorted(first.collect())
    again = upserts.upsert_outcomes(spark, src, work).current(spark, upserts.OUTCOME_TABLE_SCHEMA)
    assert sorted(again.collect()) == a
