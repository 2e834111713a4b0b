"""Global order without a single-partition window.

A window with an ORDER BY and no PARTITION BY runs in one task, which does
not survive large inputs.  These helpers range-partition the rows on the
sort key, number or accumulate inside each partition, and add the totals of
all earlier partitions, which form a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _partition_offsets(counts: DataFrame, col: str) -> DataFrame:
    """Per partition, the sum of ``col`` over all earlier partitions (one row per partition)."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "_part", F.coalesce(F.sum(col).over(before), F.lit(0)).alias(f"_off{col}")
    )


def with_ordinal(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    Rows tied on every sort key get consecutive positions in an unspecified
    order, so the sort key should identify rows where positions matter.

    The range-partitioned rows are checkpointed once (reliably, into the
    session's checkpoint folder) so that the per-partition counts and the
    numbered rows come from the same partitioning even if a stage is rerun.
    """
    keys = _cols(order)
    n = _num_partitions(df, num_partitions)
    mid = F.monotonically_increasing_id()
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _partition_offsets(counts, "_n")
    # One row per partition: the size is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_local") + F.col("_off_n")).drop(
        "_part", "_local", "_off_n"
    )


def with_group_ordinal(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """0-based position of each row within its group, ordered by ``order``."""
    glob = with_ordinal(df, [*_cols(group), *_cols(order)], "_g", num_partitions)
    starts = glob.groupBy(*group).agg(F.min("_g").alias("_start"))
    return glob.join(starts, list(group)).withColumn(name, F.col("_g") - F.col("_start")).drop(
        "_g", "_start"
    )


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` for each column in ``sums``: the sum of ``c`` over all rows up to
    and including this one in the total order ``order``."""
    keys = _cols(order)
    n = _num_partitions(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id().cast("long"))
    )
    out_schema = T.StructType(
        ranged.schema.fields
        + [T.StructField(f"_loc{c}", T.DoubleType(), True) for c in sums]
    )
    sum_cols = list(sums)

    def local_cumsum(batches):
        carry = {c: 0.0 for c in sum_cols}
        part = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            p = pdf["_part"].iloc[0]
            if p != part:
                part, carry = p, {c: 0.0 for c in sum_cols}
            for c in sum_cols:
                vals = pd.to_numeric(pdf[c]).fillna(0.0).astype("float64").cumsum() + carry[c]
                carry[c] = float(vals.iloc[-1])
                pdf[f"_loc{c}"] = vals
            yield pdf

    local = ranged.mapInPandas(local_cumsum, out_schema).checkpoint(eager=True)
    totals = local.groupBy("_part").agg(*[F.sum(c).cast("double").alias(c) for c in sum_cols])
    offsets = totals
    for c in sum_cols:
        offsets = offsets.join(_partition_offsets(totals, c), "_part")
    offsets = offsets.select("_part", *[f"_off{c}" for c in sum_cols])
    out = local.join(F.broadcast(offsets), "_part")
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_loc{c}") + F.col(f"_off{c}"))
    return out.drop("_part", *[f"_loc{c}" for c in sum_cols], *[f"_off{c}" for c in sum_cols])
