"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

    PYTHONPATH=. python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` are the rows that the stage before it
kept, and returns the rows that stay with all columns of ``documents``; the last returns packed
pieces.  ``data_dir`` holds ``documents`` and the tables that stages consult.  Stages tell rows apart
by their text, so a doc_id may be missing or repeated.  A null text is like an empty one: one such row
passes the exact deduplication, and no later stage drops it.  Ties between equal or similar texts go to
the doc_id that the stage names.  Empty tables pass through, and texts of any length are read whole.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.decontamination import LEAST_WORDS, find_benchmark_items
from cohortkit.llm.exact_dedup import text_digest
from cohortkit.llm.near_duplicates import near_duplicates
from cohortkit.llm.packing import byte_tokenizer, pack
from cohortkit.llm.quality import keep_good
from cohortkit.tables import read_table
from cohortkit.workspace import job_dir, save_and_reload


#: The column that holds a hash of the text while a stage looks for rows to drop.
KEY = "_text_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts of keyed rows, with the key as their doc_id."""
    return docs.select(F.col(KEY).alias("doc_id"), "text")


def _one_of_each(docs: DataFrame, same: list[Column | str], order: Column) -> DataFrame:
    """The first row in ``order`` of those that agree in ``same``."""
    place = F.row_number().over(Window.partitionBy(*same).orderBy(order, "text"))
    return docs.withColumn("_place", place).where("_place = 1").drop("_place")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text, that with the largest doc_id."""
    return _one_of_each(docs, [text_digest("text")], F.desc_nulls_last("doc_id"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    docs = _keyed(docs)
    groups = near_duplicates(_by_key(docs)).where("doc_id <> component_id")
    groups = groups.select(F.col("doc_id").alias(KEY), "component_id").distinct()
    groups = save_and_reload(groups, job_dir(spark, "similar"))
    groups = groups.union(groups.select("component_id", "component_id").distinct())
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    firsts = docs.select(KEY, "doc_id").join(groups, KEY).groupBy("component_id").agg(F.min(rank)[KEY].alias("first"))
    others = groups.join(firsts, "component_id").where(F.col(KEY) != F.col("first"))
    kept = _one_of_each(docs, [KEY, "text"], F.asc_nulls_last("doc_id"))
    return kept.join(others.select(KEY), KEY, "left_anti").drop(KEY)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a long passage of one.  Items of a few words
    occur in any text and drop nothing."""
    docs = _keyed(docs)
    found = find_benchmark_items(_by_key(docs), read_table(spark, data_dir, "benchmark"))
    found = found.where(F.col("matched_words") >= LEAST_WORDS)
    return docs.join(found.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").drop(KEY)


def pack_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into windows of 2,048."""
    return pack(docs, byte_tokenizer(os.environ["TOKENIZER_DIR"]), job_dir(spark, "packed"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact_duplicates", keep_one_copy),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_items),
    ("packing", pack_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    out_dir = job_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, data_dir), f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.mode("overwrite").parquet(sys.argv[2])
