"""The stages of the corpus pipeline on small made-up rows with missing and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages

DRAW = random.Random(4)
A, B, C, D, ITEM = (" ".join(DRAW.choices([f"w{k}" for k in range(400)], k=60)) for _ in range(5))
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(spark, stage, data_dir, rows):
    docs = spark.createDataFrame([(*row, "s") for row in rows], SCHEMA)
    result = stage(spark, docs, data_dir)
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


def test_good_texts_without_an_id_stay(spark, data_dir):
    assert kept(spark, stages.keep_good_texts, data_dir, [(1, A), (None, B)]) == sorted([(1, A), (None, B)], key=str)


def test_one_row_of_each_text_stays(spark, data_dir):
    rows = [(1, A), (1, A), (1, B), (2, B.upper()), (None, C), (None, C), (None, D), (3, D), (4, None), (5, "")]
    want = sorted([(1, A), (2, B.upper()), (None, C), (3, D), (5, "")], key=str)
    assert kept(spark, stages.keep_one_copy, data_dir, rows) == want


def test_first_of_similar_texts_stays(spark, data_dir):
    rows = [(7, A), (7, A), (3, A + " x"), (None, A + " y"), (3, B), (None, C), (None, C + " x"), (None, D), (None, None)]
    got = kept(spark, stages.keep_one_of_similar, data_dir, rows)
    assert [r for r in got if r[1] not in (C, C + " x")] == sorted([(3, A + " x"), (3, B), (None, D), (None, None)], key=str)
    assert len(got) == 5


def test_only_rows_with_benchmark_items_go(spark, data_dir):
    rows = [(1, A), (1, f"{B} {ITEM}"), (None, f"{C} {ITEM}"), (None, D), (None, None)]
    assert kept(spark, stages.drop_benchmark_items, data_dir, rows) == sorted([(1, A), (None, D), (None, None)], key=str)
