"""Splits that keep all segments of a recording and of a person together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import with_running_sums

SPLITS = ("train", "validation", "test")


def recording_groups(recordings: DataFrame) -> DataFrame:
    """(recording_id, group_id): the smallest recording that each one reaches through shared subjects.

    Every round passes the smallest known id from recordings to their subjects and back, so there are
    as many rounds as a chain has links; a person's recordings need one.
    """
    known = recordings.where("recording_id IS NOT NULL").select("recording_id", "subject_id").distinct().checkpoint()
    links = known.where("subject_id IS NOT NULL")
    groups = known.select("recording_id").distinct().withColumn("group_id", F.col("recording_id")).checkpoint()
    before = None
    while (total := groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        subjects = links.join(groups, "recording_id").groupBy("subject_id").agg(F.min("group_id").alias("least"))
        reached = links.join(subjects, "subject_id").groupBy("recording_id").agg(F.min("least").alias("least"))
        groups = groups.join(reached, "recording_id", "left").select("recording_id", F.least("group_id", "least").alias("group_id"))
        groups = groups.checkpoint()
    return groups


def split_by_group(segments: DataFrame, recordings: DataFrame) -> DataFrame:
    """(segment_id, group_id, split): new splits of the distinct segments, about as large as those in
    the column ``split``, in which a group of linked recordings is never divided.

    Groups stand in a fixed random order, and each goes to the split in whose share of the segments it
    begins.  A split's size is therefore off by less than the largest group.  Segments without a
    recording are groups of their own, with a null group_id.
    """
    segments = segments.groupBy("segment_id").agg(F.min("split").alias("old"))
    owners = recordings.where("segment_id IS NOT NULL AND recording_id IS NOT NULL")
    owned = owners.join(recording_groups(recordings), "recording_id").groupBy("segment_id").agg(F.min("group_id").alias("group_id"))
    segments = segments.join(owned, "segment_id", "left").checkpoint()
    key = F.when(F.col("group_id").isNull(), F.concat(F.lit("segment "), "segment_id")).otherwise(F.col("group_id").cast("string"))
    segments = segments.withColumn("key", key)
    sizes = segments.groupBy("key").agg(F.count("*").alias("n")).withColumn("turn", F.xxhash64("key"))
    placed = with_running_sums(sizes, ["turn", "key"], ["n"])
    held = {row.old: row.n for row in segments.groupBy("old").agg(F.count("*").alias("n")).collect()}
    begin, ends = F.col("cum_n") - F.col("n"), (held.get("train", 0), held.get("train", 0) + held.get("validation", 0))
    split = F.when(begin < ends[0], SPLITS[0]).when(begin < ends[1], SPLITS[1]).otherwise(SPLITS[2])
    return segments.join(placed.select("key", split.alias("split")), "key").select("segment_id", "group_id", "split")
