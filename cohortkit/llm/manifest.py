"""A signed-off state of a dataset: a hash tree over its documents that proves each of them alone."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import with_ordinal, with_running_sums
from cohortkit.workspace import job_dir, save_and_reload

#: Levels of the tree that a task computes at once, from the nodes of one run.
RUN_LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_BITS = 15  # a bitmap covers 2^15 ids

_NODES = "tree string, place long, total long, digest string"
_PATHS = "tree string, place long, path array<string>"
_PROOFS = "lang string, doc_id long, leaf string, claimed string, subroot string, proof_sha256 string, folded_root string"


@dataclass
class Manifest:
    """``index``: bitmaps of the ids of each lang and the ids before them; ``leaves``: each document's
    place and hash; ``paths``: the siblings above each run of leaves; ``root``: the hash of everything."""

    index: DataFrame
    leaves: DataFrame
    paths: DataFrame
    root: str | None


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rise(digests: list[str], total: int) -> list[list[str]]:
    """The levels above the nodes of a run of a tree level that has ``total`` nodes."""
    levels = [digests]
    for _ in range(min(RUN_LEVELS, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + 2])) for k in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], slot: int) -> list[str]:
    """Per level, the other node of the pair after its side, < or >; empty for a node on its own."""
    path = []
    for level in levels[:-1]:
        other = slot ^ 1
        path.append("<>"[other > slot] + level[other] if other < len(level) else "")
        slot >>= 1
    return path


def fold(digest: str, path: Sequence[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for other in path:
        digest = _hash(other[1:] + digest if other[:1] == "<" else digest + other[1:])
    return digest


def _slots(rows: list[dict]) -> list[str]:
    """The hashes of a run, each in its slot."""
    slots = [""] * len(rows)
    for row in rows:
        slots[row["place"] % (1 << RUN_LEVELS)] = row["digest"]
    return slots


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 in lower-case hex of all fields: each its length in UTF-8 bytes, a colon and its value,
    or a hyphen if null."""
    texts = [F.col(name).cast("string") for name in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(lang, doc_id, digest), one row for each; rows that share both are hashed together."""
    rows = docs.where("doc_id IS NOT NULL").select("lang", "doc_id", leaf_hash(fields).alias("digest"))
    groups = rows.groupBy("lang", "doc_id").agg(
        F.count("*").alias("n"), F.min("digest").alias("digest"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("all")
    )
    together = F.sha2(F.concat_ws(":", F.col("n").cast("string"), F.col("all").cast("string")), 256)
    return groups.select("lang", "doc_id", F.when(F.col("n") == 1, F.col("digest")).otherwise(together).alias("digest"))


def _bucket(doc_id: Column) -> Column:
    return F.shiftright(doc_id, _BITS)


def rank_index(ids: DataFrame) -> DataFrame:
    """Bitmaps of ``ids`` (lang string, doc_id long) for :func:`with_places`: lang, bucket (2^15
    neighbouring ids), bitmap, ``before`` (smaller ids of the lang in other buckets) and total (of the lang).

    Tasks build bitmaps of their own rows, which are merged by lang and bucket.
    """
    bit = F.col("doc_id").bitwiseAND(F.lit((1 << _BITS) - 1))
    maps = ids.groupBy("lang", _bucket(F.col("doc_id")).alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bitmap")).checkpoint()
    counts = maps.select("lang", "bucket", F.bitmap_count("bitmap").alias("n"))
    sums = with_running_sums(counts, ["lang", "bucket"], ["n"])
    langs = sums.groupBy("lang").agg(F.min(F.col("cum_n") - F.col("n")).alias("start"), F.sum("n").alias("total"))
    sums = sums.alias("s").join(langs.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    sums = sums.select("s.lang", "bucket", (F.col("cum_n") - F.col("n") - F.col("start")).cast("long").alias("before"), "total")
    same = F.col("m.lang").eqNullSafe(F.col("d.lang")) & (F.col("m.bucket") == F.col("d.bucket"))
    return maps.alias("m").join(sums.alias("d"), same).select("m.lang", "m.bucket", "bitmap", "before", "total")


def with_places(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` (lang, doc_id and others) with ``place``, the number of smaller ids of the lang in the
    index, and ``total``; both are null where the index lacks the id."""
    same = F.col("r.lang").eqNullSafe(F.col("i.lang")) & (_bucket(F.col("r.doc_id")) == F.col("i.bucket"))
    bit = F.expr(f"CAST(r.doc_id & {(1 << _BITS) - 1} AS INT)")
    byte = F.expr("CAST(conv(hex(substring(bitmap, bit div 8 + 1, 1)), 16, 10) AS INT)")
    joined = rows.alias("r").join(index.alias("i"), same, "left").select("r.*", "bitmap", "before", "total", bit.alias("bit"))
    joined = joined.withColumn("byte", byte)
    known = F.expr("shiftright(byte, bit % 8) & 1 = 1")
    smaller = F.expr("before + bitmap_count(substring(bitmap, 1, bit div 8)) + bit_count(byte & (shiftleft(1, bit % 8) - 1))")
    place, total = F.when(known, smaller).alias("place"), F.when(known, F.col("total")).alias("total")
    return joined.select(*rows.columns, place, total)


def _run() -> Column:
    return F.shiftright("place", RUN_LEVELS).alias("run")


def _levels(nodes: DataFrame, work_dir: str) -> list[DataFrame]:
    """``nodes`` (tree, place, total, digest) and, run by run, the nodes above them up to the single
    top of each tree."""

    def reduce(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        total, run = rows[0]["total"], rows[0]["place"] >> RUN_LEVELS
        top = _rise(_slots(rows), total)[-1][0]
        row = {"tree": rows[0]["tree"], "place": run, "total": -(-total >> RUN_LEVELS), "digest": top}
        return pa.Table.from_pylist([row], table.schema)

    levels, largest = [nodes], nodes.agg(F.max("total")).first()[0] or 1
    while largest > 1:
        above = levels[-1].groupBy("tree", _run()).applyInArrow(reduce, _NODES)
        levels.append(save_and_reload(above, f"{work_dir}/level_{len(levels)}"))
        largest = -(-largest >> RUN_LEVELS)
    return levels


def _descend(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Paths of ``nodes`` from those of the nodes above them."""

    def extend(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        above = next(row["path"] for row in rows if row["path"] is not None)
        rows = [row for row in rows if row["path"] is None]
        levels = _rise(_slots(rows), rows[0]["total"])
        for row in rows:
            row["path"] = _siblings(levels, row["place"] % (1 << RUN_LEVELS)) + above
        return pa.Table.from_pylist(rows, pa.schema([table.schema.field(name) for name in ("tree", "place", "path")]))

    below = nodes.select("tree", _run(), "place", "total", "digest", F.lit(None).cast("array<string>").alias("path"))
    above = paths.select("tree", F.col("place").alias("run"), "place", F.lit(None).cast("long").alias("total"), F.lit(None).cast("string").alias("digest"), "path")
    return below.union(above).groupBy("tree", "run").applyInArrow(extend, _PATHS)


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, work_dir: str | None = None) -> Manifest:
    """The hash tree over ``docs`` (doc_id long, lang string and the other ``fields``).

    The leaves of each lang, in the order of doc_id, are hashed in pairs, a last odd one alone, up to
    the lang's subroot; the subroots in the order of lang, null first, likewise up to the root.  Leaves
    find their places by counting the bits before their own in merged bitmaps of ids, and each task
    then reduces a run of 1,024 neighbours by ten levels.

    Rows that share lang and doc_id have one leaf for all of them.  Rows without a doc_id have no
    place in the order and are left out.  Further columns are ignored; of an empty table the root is
    null.
    """
    work_dir = work_dir or job_dir(docs.sparkSession, "manifest")
    leaves = save_and_reload(_leaves(docs, fields), f"{work_dir}/hashes")
    index = save_and_reload(rank_index(leaves), f"{work_dir}/index")
    leaves = save_and_reload(with_places(leaves, index), f"{work_dir}/leaves")

    levels = _levels(leaves.select(F.col("lang").alias("tree"), "place", "total", "digest"), f"{work_dir}/langs")
    langs = with_ordinal(levels[-1].select("tree", "digest"), [F.asc_nulls_first("tree")], "number")
    langs = save_and_reload(langs, f"{work_dir}/subroots")
    one_tree = F.lit(None).cast("string").alias("tree")
    upper = _levels(langs.select(one_tree, F.col("number").alias("place"), F.lit(langs.count()).cast("long").alias("total"), "digest"), f"{work_dir}/root")
    top = upper[-1].first()

    paths = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    for nodes in upper[-2::-1]:
        paths = _descend(nodes, paths)
    paths = langs.alias("l").join(paths.alias("p"), F.col("l.number") == F.col("p.place"))
    paths = paths.select("l.tree", F.lit(0).cast("long").alias("place"), "path")
    for nodes in levels[-2:0:-1]:
        paths = _descend(nodes, paths)
    paths = paths.alias("p").join(langs.alias("l"), F.col("p.tree").eqNullSafe(F.col("l.tree")))
    paths = paths.select(F.col("p.tree").alias("lang"), F.col("place").alias("run"), "path", F.col("digest").alias("subroot"))
    return Manifest(index, leaves, save_and_reload(paths, f"{work_dir}/paths"), top and top["digest"])


def verify(docs: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Prove every document of ``docs`` against a manifest.

    Returns lang, doc_id, leaf (the manifest's hash), claimed (that of ``docs``), subroot, root,
    proof_sha256 (hash of the leaf's siblings up to the root), folded_root (where the claimed hash and
    those siblings lead) and verified, whether that is the root.  A document that only one side has
    is not verified, and what the other side would say of it is null.  Rows are told apart as in
    :func:`build_manifest`, and those without a doc_id are left out.
    """

    names = [field.split()[0] for field in _PROOFS.split(", ")]

    def prove(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        above = next(row for row in rows if row["path"] is not None)
        own = [row for row in rows if row["digest"] is not None]
        claims = {row["place"]: row["claimed"] for row in rows if row["claimed"] is not None}
        levels, proofs = _rise(_slots(own), own[0]["total"]), []
        for row in own:
            path = _siblings(levels, row["place"] % (1 << RUN_LEVELS)) + above["path"]
            claimed = claims.get(row["place"])
            proof, root = _hash("".join(other[1:] for other in path)), claimed and fold(claimed, path)
            proofs.append((row["lang"], row["doc_id"], row["digest"], claimed, above["subroot"], proof, root))
        types = [pa.string(), pa.int64(), *[pa.string()] * 5]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*proofs), types)], names)

    claims = with_places(_leaves(docs, fields), manifest.index).withColumnRenamed("digest", "claimed").checkpoint()
    rows = manifest.leaves.select("lang", _run(), "place", "total", "doc_id", "digest")
    rows = rows.unionByName(claims.where("place IS NOT NULL").select("lang", _run(), "place", "claimed"), allowMissingColumns=True)
    rows = rows.unionByName(manifest.paths, allowMissingColumns=True)
    proofs = rows.groupBy("lang", "run").applyInArrow(prove, _PROOFS)
    proofs = proofs.unionByName(claims.where("place IS NULL").select("lang", "doc_id", "claimed"), allowMissingColumns=True)
    root = F.lit(manifest.root).cast("string")
    return proofs.select("*", root.alias("root"), F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
