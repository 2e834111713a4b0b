"""Sparse document-term matrices in shards, with one dictionary for the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.arrays import slices
from cohortkit.workspace import save_and_reload

#: Text bytes of one shard; a longer text is a shard of its own.
SHARD_BYTES = 4 << 20


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The text index of each word, and the words, encoded by a dictionary.  White space is the
    blank and 0x09 to 0x0D."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(words), 0)  # white space at an end of a text leaves an empty string
    return owner[filled.to_numpy(zero_copy_only=False)], words.filter(filled).dictionary_encode()


def _local_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Shards whose terms are places in a vocabulary of their own."""
    names = [name for name in docs.columns if name != "text"]
    schema = T.StructType(
        [
            T.StructField("documents", T.ArrayType(docs.select(*names).schema)),
            T.StructField("row_ends", T.BinaryType()),
            T.StructField("terms", T.BinaryType()),
            T.StructField("counts", T.BinaryType()),
            T.StructField("vocabulary", T.ArrayType(T.StringType())),
        ]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            rest = pa.StructArray.from_arrays([batch.column(name) for name in names], names)
            for part in slices(texts, shard_bytes):
                owner, words = _split(texts.slice(part.first, len(part)))
                width = max(1, len(words.dictionary))
                cells, counts = np.unique(owner * width + words.indices.to_numpy(), return_counts=True)
                ends = np.searchsorted(cells, np.arange(1, len(part) + 1) * width)
                arrays = (ends, cells % width, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays([0, len(part)], rest.slice(part.first, len(part))),
                        *(pa.array([a.astype("<i4").tobytes()], pa.binary()) for a in arrays),
                        pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary.cast(pa.string())),
                    ],
                    schema.names,
                )

    return docs.mapInArrow(build, schema)


def term_matrix(docs: DataFrame, work_dir: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The words of ``docs`` (text string and any other columns) as compressed sparse rows.

    Words are maximal runs of characters other than the blank and 0x09 to 0x0D, as written.  Each
    row of the result is a shard of about ``shard_bytes`` of text:

    * ``documents``: the other columns of its texts, one struct for each matrix row
    * ``row_ends``, ``terms``, ``counts``: little-endian 32-bit integers; the cells of row i end at
      ``row_ends[i]``, and a cell has a place in ``columns`` and the word's count
    * ``columns``: the numbers of the shard's words, the same for a word in every shard

    The dictionary is stored below ``work_dir`` as (number, word).  A word's number is its 64-bit
    hash, so shards find it alone; the few words that share a hash with another (about one pair in
    six billion words) have numbers of their own, which are sent to all tasks.

    Null texts count as empty ones, whose rows have no cells.  Repeated rows stay, and an empty table
    gives no shards.
    """
    shards = save_and_reload(_local_shards(docs, shard_bytes), f"{work_dir}/shards")
    words = shards.select(F.explode("vocabulary").alias("word")).distinct()
    words = save_and_reload(words.select(F.xxhash64("word").alias("number"), "word"), f"{work_dir}/hashed_words")
    shared = words.groupBy("number").agg(F.count("*").alias("n"), F.min("word").alias("first")).where("n > 1")
    clashes = [row.word for row in words.join(shared, "number").where("word <> first").select("word").collect()]
    number = lambda word: F.xxhash64(word)
    if clashes:
        own = F.create_map(*[F.lit(x) for k, word in enumerate(sorted(clashes)) for x in (word, k)])
        number = lambda word: F.coalesce(F.try_element_at(own, word), F.xxhash64(word))
    words.select(number(F.col("word")).alias("number"), "word").write.mode("overwrite").parquet(f"{work_dir}/dictionary")
    return shards.withColumn("columns", F.transform("vocabulary", number)).drop("vocabulary")


def row_totals(matrix: DataFrame) -> DataFrame:
    """Per row of a term matrix, the columns of its document, ``words`` (the sum of the row) and
    ``distinct_words`` (its number of cells)."""
    documents = matrix.schema["documents"].dataType.elementType
    schema = T.StructType([*documents.fields, T.StructField("words", T.LongType()), T.StructField("distinct_words", T.LongType())])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                rows = batch.column(0).slice(k, 1).flatten()
                ends, counts = (np.frombuffer(batch.column(c)[k].as_py(), dtype="<i4") for c in (1, 2))
                sums = np.append(0, np.cumsum(counts, dtype=np.int64))[np.append(0, ends)]
                totals = [pa.array(np.diff(sums)), pa.array(np.diff(ends, prepend=0).astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *totals], schema.names)

    return matrix.select("documents", "row_ends", "counts").mapInArrow(total, schema)
