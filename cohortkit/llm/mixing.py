"""Mixing the sources of a corpus to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.ordering import with_ordinal
from cohortkit.tables import read_table
from cohortkit.workspace import job_dir, save_and_reload

#: Documents of one source that a task balances at once; at most two of them stay open.
BUCKET_ROWS = 1 << 16
#: Documents of one lane of a flight; the lanes of a bucket fly side by side.
LANE_ROWS = 64
#: Documents of a source that are settled together in the end.
LANDING_ROWS = 12
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source string, source_size long) with ``target``: sources in code point order, null
    last, have the given weights in turn and divide ``share`` times all sizes by them.  No target
    exceeds ``most`` times its source's size; what is above goes to the others by weight."""
    turn = F.expr(f"CAST(place % {len(weights)} AS INT)")
    sizes = with_ordinal(sizes, [F.asc_nulls_last("source")], "place")
    sizes = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).drop("place").checkpoint()
    cap = F.col("source_size") * F.lit(float(most))
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    full, level = -1, 0.0
    while True:
        above = cap < F.col("weight") * level
        capped, held, free = sizes.agg(
            F.count_if(above), F.sum(F.when(above, cap).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        if capped == full or not free:
            return sizes.withColumn("target", F.least(cap, F.col("weight") * level)).drop("weight")
        full, level = capped, (total - held) / free


def _fly(p: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """The probabilities ``p`` rounded to 0 or 1, all but two at most, while ``sum(p)`` and
    ``sum(p * size)`` keep their values.

    Three open documents always leave a direction in which neither sum changes.  The flight moves
    along it until one of them is settled, to either side by chances that keep every expectation,
    and takes the next document.
    """
    p, size = np.append(p, 0.0), np.append(size, 0.0)  # the last place is settled and fills up the lanes
    while len(still := np.flatnonzero((p > 0) & (p < 1))) > 2:
        lanes = max(1, len(still) // LANE_ROWS)
        queue = np.full(max(3, -(-len(still) // lanes)) * lanes, len(p) - 1)
        queue[: len(still)] = still
        queue = queue.reshape(-1, lanes)
        three, following, every = queue[:3].copy(), np.full(lanes, 3), np.arange(lanes)
        while True:
            settled = (p[three] <= 0) | (p[three] >= 1)
            idle = settled.any(axis=0)
            taking = every[idle & (following < len(queue))]
            three[settled[:, taking].argmax(axis=0), taking] = queue[following[taking], taking]
            following[taking] += 1
            moving = three[:, ~idle]
            if not moving.size:
                if not len(taking):
                    break
                continue
            a, b, c = size[moving]
            way = np.stack([b - c, c - a, a - b])
            way[:, (a == b) & (b == c)] = np.array([[1.0], [-1.0], [0.0]])
            now = p[moving]
            with np.errstate(divide="ignore", invalid="ignore"):
                ahead = np.where(way > 0, (1 - now) / way, np.where(way < 0, -now / way, np.inf)).min(axis=0)
                back = np.where(way > 0, now / way, np.where(way < 0, (now - 1) / way, np.inf)).min(axis=0)
            step = np.where(draw.random(len(ahead)) * (ahead + back) < back, ahead, -back)
            now = now + step * way
            now[now < _EPS], now[now > 1 - _EPS] = 0, 1
            p[moving] = now
    return p[:-1]


def _fly_and_land(p: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """All probabilities (of documents in the order of size) rounded to 0 or 1.  A few documents of
    all sizes stay on the ground; with those that the flight leaves open, they are settled in the way
    that comes nearest to the expected words among those with the expected number of documents."""
    still = np.flatnonzero((p > 0) & (p < 1))
    ground = np.unique(np.linspace(0, len(still) - 1, LANDING_ROWS).astype(int)) if len(still) else still
    air = np.delete(still, ground)
    out = p.copy()
    out[air] = _fly(p[air], size[air], draw)
    last = np.append(still[ground], air[(out[air] > 0) & (out[air] < 1)])
    ways = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
    ways = ways[abs(ways.sum(axis=1) - out[last].sum()) < 1 - _EPS] if len(last) else ways
    out[last] = ways[abs((ways - out[last]) @ size[last]).argmin()]
    return out


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
    work_dir: str | None = None,
) -> DataFrame:
    """How often a training mix repeats each row of ``docs`` (doc_id long, source string, text string).

    Sources have targets in words, as :func:`source_targets` sets them.  A document is taken as often
    as its source's target holds the source, rounded up or down by balanced sampling: for each source,
    the documents and words taken come as near the expected ones as single documents allow.  Large
    sources are balanced in buckets, and what those leave open, two documents each, is balanced
    together until one bucket remains.

    Returns one row per row of ``docs``: doc_id, source, size (words: runs of characters other than
    the blank and 0x09 to 0x0D), source_size, target and copies, at most ``most`` rounded up.  The same rows
    and seed give the same mix.  Null texts have no words; null is a source of its own.  Rows without
    a doc_id and repeated rows take part one by one, further columns are ignored, and an empty table
    gives no rows.
    """
    work_dir = work_dir or job_dir(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count("*").alias("n"))
    rows = save_and_reload(rows, f"{work_dir}/sizes")
    sums = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n"))
    targets = source_targets(sums, weights, share, most)
    targets = save_and_reload(targets.withColumn("buckets", F.ceil(F.col("n") / bucket_rows)).drop("n"), f"{work_dir}/targets")

    def balance(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending"), ("copy", "ascending")])
        source, bucket, buckets = (table[name][0].as_py() for name in ("source", "bucket", "buckets"))
        draw = np.random.default_rng([seed, zlib.crc32((source or "").encode()), bucket])
        settle = _fly_and_land if buckets == 1 else _fly
        p = settle(table["p"].to_numpy(), table["size"].to_numpy().astype(float), draw)
        return table.set_column(table.column_names.index("p"), "p", pa.array(p))

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    still = rows.withColumn("copy", F.explode(F.expr("sequence(1, n)"))).drop("n")
    still = still.join(targets, still["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    still = still.withColumn("whole", F.floor(expected)).withColumn("p", expected - F.col("whole"))
    buckets, decided = targets.agg(F.max("buckets")).first()[0] or 1, []
    while True:
        still = still.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", "copy", F.lit(seed)), F.col("buckets")))
        schema = still.schema
        turn = save_and_reload(still.groupBy("source", "bucket").applyInArrow(balance, schema), f"{work_dir}/turn_{len(decided)}")
        if buckets == 1:
            break
        decided.append(turn.where("buckets = 1 OR p = 0 OR p = 1"))
        still = turn.where("buckets > 1 AND p > 0 AND p < 1").withColumn("buckets", F.ceil(2 * F.col("buckets") / bucket_rows))
        buckets = -(-2 * buckets // bucket_rows)
    for part in decided:
        turn = turn.union(part)
    return turn.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("p")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of half as many words again as ``documents`` takes from each of them, with
    weights of 3, 1 and 2 in turn for the sources."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
