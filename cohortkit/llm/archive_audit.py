"""Fixity of replicated web archives: locating damaged records with hash trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.workspace import job_dir, save_and_reload

#: Bytes of one archive, whose offsets are summed in one task.
ARCHIVE_BYTES = 32 << 20
#: Bytes of an archive under one leaf of its tree, and children of every other node.
RANGE_BYTES = 256 << 10
FANOUT = 16


def warc_records(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Every row of ``pages`` (page_id long, url string, html string) as a WARC response record in
    an archive of about ``archive_bytes``: archive, record_offset (bytes before it) and record.

    Null urls and pages are written as empty ones, rows without a page_id and repeated ones stay,
    and further columns are ignored.
    """
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    archives = -(-size // archive_bytes) or 1
    url, body = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), body)
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http).cast("string"),
        F.lit("\r\n\r\n"),
    )
    rows = pages.select(
        F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(archives)).cast("int").alias("archive"),
        "page_id",
        F.concat(head, http, F.lit("\r\n\r\n")).alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("archive", offset.alias("record_offset"), "record")


def _leaves(records: DataFrame) -> DataFrame:
    """One hash per offset: of its record or, should there be several, of all of them in order."""
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    records = records.where("archive IS NOT NULL AND record_offset IS NOT NULL")
    hashes = records.select("archive", "record_offset", digest.alias("digest")).groupBy("archive", "record_offset")
    return hashes.agg(F.array_join(F.sort_array(F.collect_set("digest")), "\n").alias("digest"))


def _node(children: DataFrame, place: str, width: int) -> DataFrame:
    """Parents over ``width`` places each: the hash of their children's places and hashes in order."""
    listed = F.sort_array(F.collect_list(F.concat_ws(":", F.lpad(F.col(place).cast("string"), 20, "0"), "digest")))
    parent = F.expr(f"{place} div {width}").alias("place")
    return children.groupBy("archive", parent).agg(F.sha2(F.array_join(listed, "\n"), 256).alias("digest"))


def _below(children: DataFrame, place: str, width: int, parents: DataFrame) -> DataFrame:
    """The children of the given parents."""
    own = children.withColumn("parent", F.expr(f"{place} div {width}"))
    return own.join(parents.withColumnRenamed("place", "parent"), ["archive", "parent"], "left_semi").drop("parent")


def _differing(ours: DataFrame, theirs: DataFrame, place: str) -> DataFrame:
    """Places where the two sides' hashes differ or one side has none."""
    theirs = theirs.withColumnRenamed("digest", "replica_digest")
    return ours.join(theirs, ["archive", place], "full_outer").where(~F.col("digest").eqNullSafe(F.col("replica_digest")))


def audit_replicas(
    records: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, work_dir: str | None = None
) -> DataFrame:
    """Records in which two copies of an archive set differ.

    Both tables have archive, record_offset and record (text or binary).  Returns archive,
    record_offset, state (``changed``, ``missing`` from the replica or ``added`` in it) and both
    SHA-256 digests.

    Each record is hashed once.  The leaves of an archive's tree are hashes over ordered ranges of
    offsets, and every level above joins sixteen neighbours.  The roots are compared first, then
    only the children of nodes that differ, and at last the records of the ranges that do.  A node
    has as many children as fit its range, whatever the size of the archive.

    Null records count as empty ones.  Rows without an archive or offset cannot be located and are
    left out, further columns are ignored, and of two empty tables nothing is returned.  Repeated
    rows are one record, and different records at one offset are compared together.
    """
    work_dir = work_dir or job_dir(records.sparkSession, "archive_audit")
    sides = []
    for name, table in (("ours", records), ("replica", replica)):
        sides.append([save_and_reload(_leaves(table), f"{work_dir}/{name}")])
    ends = [side[0].agg(F.max("record_offset")).first()[0] or 0 for side in sides]
    ranges, place, width = max(ends) // range_bytes + 1, "record_offset", range_bytes
    while True:
        for name, side in zip(("ours", "replica"), sides):
            side.append(save_and_reload(_node(side[-1], place, width), f"{work_dir}/{name}_{len(side)}"))
        if ranges == 1:
            break
        ranges, place, width = -(-ranges // FANOUT), "place", FANOUT
    wrong = _differing(sides[0][-1], sides[1][-1], "place").select("archive", "place")
    for level in range(len(sides[0]) - 2, 0, -1):
        wrong = _differing(*(_below(side[level], "place", FANOUT, wrong) for side in sides), "place").select("archive", "place")
    wrong = wrong.checkpoint()
    below = [_below(side[0], "record_offset", range_bytes, wrong) for side in sides]
    state = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return _differing(*below, "record_offset").select("archive", "record_offset", state.alias("state"), "digest", "replica_digest")
