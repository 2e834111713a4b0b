"""Shuffling a corpus that fits no single memory into equal shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.ordering import with_running_sums
from cohortkit.tables import read_table
from cohortkit.workspace import job_dir

#: Text bytes of one bucket, which one task shuffles in memory.
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(
    docs: DataFrame, shards: int, out_dir: str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write all rows of ``docs`` (doc_id long, text string) in random order as ``shards`` shards
    whose row counts differ by one at most, and return them as read back: doc_id, text, slot (the
    row's place in its shard, from 0 without gaps) and shard.

    The first pass scatters rows over buckets of about ``bucket_bytes`` by a seeded hash; the
    second shuffles each bucket in memory (Fisher-Yates) and writes it.  Every bucket covers a
    fixed stretch of the final order, so it knows its rows' shards and slots without the others.
    The same rows and seed give the same shards, however often a task runs again.

    Null texts stay null, rows without a doc_id and repeated rows stay too, further columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    held, total = rows.agg(F.count("*"), size).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    cuts = -(-held * np.arange(shards + 1) // shards)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)))
    begins = with_running_sums(rows.groupBy("bucket").agg(F.count("*").alias("n")), ["bucket"], ["n"])
    begins = begins.select("bucket", (F.col("cum_n") - F.col("n")).cast("long").alias("begin"))

    def shuffled(bucket: pa.Table) -> pa.Table:
        number, begin = bucket["bucket"][0].as_py(), bucket["begin"][0].as_py()
        # Rows reach a bucket in any order; a fixed one makes the shuffle repeatable.
        bucket = bucket.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        place = begin + np.arange(len(bucket))
        shard = np.searchsorted(cuts, place, side="right") - 1
        bucket = bucket.take(pa.array(np.random.default_rng([seed, number]).permutation(len(bucket))))
        bucket = bucket.append_column("slot", pa.array(place - cuts[shard]))
        return bucket.append_column("shard", pa.array(shard.astype(np.int32)))

    schema = T.StructType(
        [*rows.drop("bucket").schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())]
    )
    written = rows.join(begins, "bucket").groupBy("bucket").applyInArrow(shuffled, schema).sortWithinPartitions("shard", "slot")
    written.write.mode("overwrite").partitionBy("shard").option("compression", "zstd").parquet(out_dir)
    return docs.sparkSession.read.schema(schema).parquet(out_dir)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each row of ``documents`` lies after shuffling them into eight shards, with the size
    in bytes (one more for the row's end) and the checksum of its text as stored."""
    shards = shuffle_into_shards(read_table(spark, data_dir, "documents"), 8, job_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
