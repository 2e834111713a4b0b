"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.tables import read_table
from cohortkit.workspace import job_dir, save_and_reload

BUCKETS = 64


def text_digest(text: Column | str) -> Column:
    """SHA-256 in lower-case hex of the text with A-Z in lower case; null counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded, 256)


class DigestIndex:
    """A table of the digests seen so far, bucketed and sorted by digest, and kept by batch.

    A later batch is only shuffled itself: the index side of the merge join is read in place.  A batch
    that runs again is compared with all others and takes the place of its first run.  ``name`` is a
    table of the session's catalog, which must keep it for use by later sessions; the rows lie in the
    warehouse folder.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = BUCKETS):
        self.spark, self.name, self.buckets = spark, name, buckets

    def add(self, digests: DataFrame, batch: str) -> None:
        """Store the (text_sha256, keep_id) rows that :meth:`unseen` returned for this batch."""
        rows = digests.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")
        if self.spark.catalog.tableExists(self.name):
            named = batch.replace("\\", "\\\\").replace("'", "\\'")
            into = f"INSERT OVERWRITE {self.name} PARTITION (batch = '{named}')"
            self.spark.sql(into + " SELECT text_sha256, keep_id FROM {rows}", rows=rows)
        else:
            rows = rows.withColumn("batch", F.lit(batch))
            rows.write.partitionBy("batch").bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.name)

    def others(self, batch: str) -> DataFrame | None:
        """What other batches stored, if any did."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        return self.spark.table(self.name).where(F.col("batch") != batch)

    def unseen(self, digests: DataFrame, batch: str) -> DataFrame:
        """The rows whose digest no other batch has."""
        known = self.others(batch)
        if known is None:
            return digests
        return digests.join(known.select("text_sha256").hint("merge"), "text_sha256", "left_anti")


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Mark the one row to keep of each text that neither ``docs`` nor the index had before,
    and add the new digests to the index.

    Texts are equal when they are the same after lower-casing A-Z only.  Of equal texts in
    ``docs`` (doc_id long, text string), the row with the largest doc_id stays; where the index
    knows the text from an earlier batch, none does and keep_id names the earlier row.  Returns
    one row per row of ``docs``: doc_id, keep_id, group_size (equal texts in ``docs``), kept and
    text_sha256.

    ``batch`` names these documents.  A job that was lost before its result was stored can run again
    under the same name and returns the same rows; without a name, every run counts as new.

    Null and empty texts are equal.  A row without a doc_id stays only if all rows of its text
    lack one, and keep_id is then null; of repeated rows with the largest doc_id, all count as
    that one document.  Further columns are ignored, and an empty table gives an empty result.
    """
    batch = batch or uuid.uuid4().hex
    work_dir = work_dir or job_dir(docs.sparkSession, "exact_dedup")
    rows = save_and_reload(docs.select("doc_id", text_digest("text").alias("text_sha256")), f"{work_dir}/digests")
    groups = rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    fresh = save_and_reload(index.unseen(groups, batch), f"{work_dir}/fresh")
    known = index.others(batch)
    if known is None:
        groups = fresh.withColumn("is_new", F.lit(True))
    else:
        earlier = known.join(groups.select("text_sha256", "group_size").hint("merge"), "text_sha256")
        earlier = save_and_reload(earlier.select("text_sha256", "keep_id", "group_size"), f"{work_dir}/earlier")
        groups = fresh.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", F.lit(False)))
    index.add(fresh, batch)
    return rows.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index under a name of its own."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rows of ``documents`` stay when they reach a new index in two batches, the upper half of
    the ids first, so that of equal texts the largest doc_id stays.  group_size counts both batches."""
    docs, index = read_table(spark, data_dir, "documents"), new_index(spark)
    middle = docs.agg(F.expr("min(doc_id) + (max(doc_id) - min(doc_id)) div 2")).first()[0]
    is_upper = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    batches = [deduplicate(docs.where(rows), index, name) for name, rows in (("upper", is_upper), ("lower", ~is_upper))]
    sizes = [batch.select("text_sha256", "group_size").distinct() for batch in batches]
    total = sizes[0].union(sizes[1]).groupBy("text_sha256").agg(F.sum("group_size").alias("group_size"))
    found = batches[0].union(batches[1]).drop("group_size").join(total, "text_sha256")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
