"""Near-duplicate documents by exact Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import mix, shingle_sets, slices
from cohortkit.llm.components import connected_components
from cohortkit.llm.count_tree import COUNT, group_counts, spanning_links, with_partners
from cohortkit.tables import read_table
from cohortkit.workspace import job_dir, save_and_reload

FILTER_CELLS = 1 << 20
#: Shingles of one task's share of a neighbourhood: 8 bytes each.
TILE_SHINGLES = 2_000_000
#: Sets of one task's share while only their group counts are compared.
TILE_SETS = 8192
#: Sizes of sets in one band grow by this factor.
BAND = 1.6
#: A signature has its band in the bits from here on.
_BAND_SHIFT = 58


MEMBERS = "leader long, band long, set_key long"


def _key(shingles: np.ndarray) -> np.uint64:
    """A 64-bit key of a whole set; 0 is the empty set's."""
    return np.bitwise_xor.reduce(mix(shingles + np.uint64(len(shingles)))) if len(shingles) else np.uint64(0)


def _described(docs: DataFrame, width: int) -> DataFrame:
    """Per document (doc_id, text, row_key): the size and key of its shingle set, and the set's group
    counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, counts = [], [], []
            for part in slices(batch.column(1)):
                sets = list(shingle_sets(part, width))
                sizes += map(len, sets)
                keys += map(_key, sets)
                counts += [group_counts(shingles).tobytes() for shingles in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys, dtype=np.uint64).view(np.int64)),
                    pa.array(counts, pa.binary()),
                ],
                ["doc_id", "row_key", "n_shingles", "set_key", "counts"],
            )

    return docs.mapInArrow(describe, "doc_id long, row_key long, n_shingles long, set_key long, counts binary")


def signatures(shingles: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Keys of which any two sets of Jaccard similarity of at least ``percent`` share one.

    The shingles are hashed into more groups than the two sets can differ in, so at least one
    group is the same in both; a key stands for the whole content of a group.  The number of groups
    depends on the band of the smaller set's size, so a set has keys for each band that a smaller
    partner may lie in.  Groups with hardly any shingle say little and are left out, unless a set
    has so many of them that the common group could be one.
    """
    n = len(shingles)
    mixed = mix(shingles)
    first, last = (int(np.log(size) / np.log(BAND) + 1e-9) for size in (-(-n * percent // 100), n))
    for band in range(first, last + 1):
        differing = int(BAND ** (band + 1)) * (100 - percent) // percent
        groups = (differing + 1) * 5 // 4 + (differing > 0)
        group = (shingles % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        held, starts = np.unique(group[order], return_index=True)
        sizes = np.diff(np.append(starts, n))
        told = sizes >= max(1, int(BAND**band / groups / 3))
        if groups - told.sum() >= groups - differing:
            told[:] = True
            if len(held) < groups:  # an empty group may be the common one
                yield np.array([band << _BAND_SHIFT], dtype=np.uint64)
        content = np.add.reduceat(mixed[order], starts)[told]
        content = mix(content + mix(held[told].astype(np.uint64)))
        yield (content >> np.uint64(64 - _BAND_SHIFT)) | np.uint64(band << _BAND_SHIFT)


def _neighbourhoods(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(leader, band, set_key): for every signature that different sets share, all of them under the
    one with the smallest key.  Any two similar sets meet under a common leader and band."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()  # copies in a batch say nothing new
            for part in slices(batch.column(0)):
                found, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
                for shingles in shingle_sets(part, width):
                    key = _key(shingles)
                    if len(shingles) and key not in seen:
                        seen.add(key)
                        found.append(np.concatenate(list(signatures(shingles, percent))))
                        keys.append(np.full(len(found[-1]), key))
                columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (found, keys)]
                yield pa.RecordBatch.from_arrays(columns, ["signature", "set_key"])

    def led(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader = None, None
        for batch in batches:
            if not len(batch):
                continue
            signature, key = (batch.column(k).to_numpy() for k in range(2))
            begins = np.append(True, signature[1:] != signature[:-1])
            leaders = key[np.maximum.accumulate(np.where(begins, np.arange(len(key)), 0))]
            if signature[0] == last:
                leaders[: np.append(np.flatnonzero(begins[1:]) + 1, len(key))[0]] = leader
            last, leader = signature[-1], leaders[-1]
            other = leaders != key
            band = (signature[other].view(np.uint64) >> np.uint64(_BAND_SHIFT)).astype(np.int64)
            found = np.unique(np.stack([leaders[other], band, key[other]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T.copy()], ["leader", "band", "set_key"])

    rows = docs.select("text").mapInArrow(signed, "signature long, set_key long")
    rows = rows.repartition("signature").sortWithinPartitions("signature", "set_key")
    led_sets = rows.mapInArrow(led, MEMBERS).distinct().checkpoint()
    return led_sets.union(led_sets.select("leader", "band", "leader").distinct())


def _tiled(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Cut neighbourhoods (leader, band) of more than ``limit`` in weight into tiles, and deal
    every pair of tiles (i, j) to a task of its own."""
    tiles = members.groupBy("leader", "band").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("set_key"), F.col("tiles")).cast("int")
    rows = members.join(tiles, ["leader", "band"]).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    i, j = F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    return rows.select("leader", "band", "set_key", i, j)


def _candidates(members: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The members whose group counts allow a similar set in their neighbourhood."""

    def search(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(row, dtype=COUNT) for row in table["counts"].to_pylist()]
        return table.select(["leader", "band", "set_key"]).filter(pa.array(with_partners(counts, percent)))

    counts = described.select("set_key", "counts").dropDuplicates(["set_key"])
    rows = _tiled(members, F.lit(1), TILE_SETS).join(counts, "set_key")
    return rows.groupBy("leader", "band", "i", "j").applyInArrow(search, MEMBERS).distinct()


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(set_key, n, shingles), once for each set, of the texts of the ``wanted`` row_keys and of a
    few others, which a presence table of fixed size cannot tell from them."""
    cell = F.pmod("row_key", F.lit(FILTER_CELLS))
    present = np.zeros(FILTER_CELLS, dtype=bool)
    present[wanted.select(cell.alias("cell")).distinct().toPandas()["cell"].to_numpy(dtype=np.int64)] = True

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(present[batch.column(1).to_numpy()]))
            sets = [s for part in slices(batch.column(0)) for s in shingle_sets(part, width)]
            keys = np.array([_key(s) for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array([*map(len, sets)], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_key", "n", "shingles"],
            )

    texts = docs.select("text", cell.alias("cell"))
    return texts.mapInArrow(hashed, "set_key long, n long, shingles binary").dropDuplicates(["set_key"])


def _links(members: DataFrame, sets: DataFrame, percent: int, tile: int) -> DataFrame:
    """Links (a, b) between the keys of similar sets of a neighbourhood, in tiles of ``tile`` shingles."""
    sized = members.join(sets.select("set_key", "n"), "set_key")
    rows = _tiled(sized, F.col("n"), tile).join(sets.select("set_key", "shingles"), "set_key")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_key")
        keys = table["set_key"].to_numpy()
        links = spanning_links([np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()], percent)
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})

    return rows.groupBy("leader", "band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, tile: int = TILE_SHINGLES, work_dir: str | None = None
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Words are runs of characters other than blank and 0x09 to 0x0D, with A-Z in lower case.
    Two documents link when the Jaccard similarity of their sets is at least ``percent``
    hundredths; groups are all that links connect.  Returns one row per row of ``docs``
    (doc_id long, text string): doc_id, n_shingles and component_id, the smallest doc_id of
    the group.

    Similar sets have a group of shingles in common and meet in a neighbourhood.  There an R-tree
    over group counts finds the candidates, and only those have their whole sets compared.
    Shingles and sets are held as 64-bit hashes.

    Null and empty texts have no shingles and link with nothing.  A text with fewer words than
    ``width`` has its whole word sequence as one shingle.  Rows without a doc_id link like others
    but never name a group; a group of such rows has no name.  Repeated
    rows stay, further columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    work_dir = work_dir or job_dir(spark, "near_duplicates")
    rows = save_and_reload(_described(docs, width), f"{work_dir}/described")
    firsts = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"))
    members = _candidates(_neighbourhoods(docs, width, percent), rows, percent).checkpoint()
    wanted = firsts.join(members.select("set_key").distinct(), "set_key")
    sets = save_and_reload(_sets_of(docs, wanted, width), f"{work_dir}/sets")
    roots = connected_components(_links(members, sets, percent, tile))
    joined = firsts.join(roots, firsts["set_key"] == roots["node"], "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root")
    )
    names = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(names, "root").select("set_key", "component_id")
    alone = F.col("n_shingles") == 0
    return (
        rows.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
