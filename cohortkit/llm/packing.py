"""Packing tokenised documents into training windows of a fixed length."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.tables import read_table
from cohortkit.workspace import job_dir

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its special tokens.
ADDED_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 1

OPEN_WINDOWS = 16
#: Partitions whose open windows are merged by one task.
MERGED_PARTITIONS = 16

PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
_PIECE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary())]
    + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())]
)

_encodings: dict[int, tiktoken.Encoding] = {}


def byte_tokenizer(tokenizer_dir: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.  The vocabulary is read here, once, and travels
    with the function, so that executors need no copy of the file.  A text that holds the name of
    a special token has that token there."""
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as file:
        lines = file.read()
    with open(os.path.join(tokenizer_dir, ADDED_FILE), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}

    def encode(text: str) -> np.ndarray:
        key = hash(lines)
        if key not in _encodings:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
            _encodings[key] = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return _encodings[key].encode_to_numpy(text, allowed_special="all")

    return encode


class OpenWindows:
    """A fixed number of windows being filled.

    A piece goes to the window that it fills best.  If it fits none, the fullest window takes as
    much of it as there is room for and leaves full, and a new window takes its place.
    """

    def __init__(self, count: int, length: int, first_id: int):
        self.length, self.next_id = length, first_id + count
        self.ids = list(range(first_id, first_id + count))
        self.room = [length] * count
        self.pieces: list[list[tuple]] = [[] for _ in range(count)]

    def place(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> Iterator[tuple]:
        """Place one piece; yields the pieces of every window that gets full."""
        while len(ids):
            fitting = [(room, k) for k, room in enumerate(self.room) if room >= len(ids)]
            room, k = min(fitting) if fitting else min((room, k) for k, room in enumerate(self.room))
            head = ids[:room]
            self.pieces[k].append(
                (doc_id, start, len(head), head.tobytes(), doc_tokens, self.ids[k], self.length - room)
            )
            self.room[k] -= len(head)
            start, ids = start + len(head), ids[room:]
            if not self.room[k]:
                yield from self.pieces[k]
                self.ids[k], self.room[k], self.pieces[k] = self.next_id, self.length, []
                self.next_id += 1

    def rest(self) -> Iterator[tuple]:
        for pieces in self.pieces:
            yield from pieces


def _batches(rows: Iterator[tuple], size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _PIECE_SCHEMA)], schema=_PIECE_SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _PIECE_SCHEMA)], schema=_PIECE_SCHEMA)


def pack(
    docs: DataFrame,
    encode: Callable[[str], np.ndarray],
    work_dir: str,
    length: int = 2048,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pack the token ids of all texts of ``docs`` (doc_id long, text string), each followed by
    the end-of-text id, into windows of ``length`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length, token_ids
    (little-endian unsigned 32-bit), doc_tokens (ids of the document), sequence_id and offset in
    that sequence.  A piece is a whole document unless no open window had room for it.

    Each partition keeps ``open_windows`` windows open while it reads; those still open at its
    end are merged with those of other partitions in the same way.  The last windows of a merge
    are cut at powers of two, so that lengths rounded up to one need no padding.

    Null and empty texts consist of the end-of-text id alone.  Rows without a doc_id and repeated
    rows are packed like any other, further columns are ignored, and an empty table gives no rows.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(open_windows, length, TaskContext.get().partitionId() << 33)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                    for piece in windows.place(doc_id, 0, ids, len(ids)):
                        yield *piece, False
            for piece in windows.rest():
                yield *piece, True

        yield from _batches(rows())

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        # Ids of merged windows follow those that the group's first partition used itself.
        first = table["sequence_id"][0].as_py() | 1 << 32
        windows = OpenWindows(1, length, first)
        rows = []
        for row in table.to_pylist():
            ids = np.frombuffer(row["token_ids"], dtype="<u4")
            rows += windows.place(row["doc_id"], row["start"], ids, row["doc_tokens"])
        rows += cut_at_powers_of_two(list(windows.rest()), windows.next_id)
        return pa.Table.from_batches(_batches((*row, False) for row in rows))

    packed = docs.select("doc_id", "text").mapInArrow(fill, f"{PIECES}, open boolean")
    packed.write.mode("overwrite").partitionBy("open").option("compression", "zstd").parquet(work_dir)
    packed = docs.sparkSession.read.schema(f"{PIECES}, open boolean").parquet(work_dir)
    group = F.expr(f"shiftright(sequence_id, 33) div {MERGED_PARTITIONS}")
    merged = packed.where("open").groupBy(group).applyInArrow(merge, f"{PIECES}, open boolean")
    return packed.where("NOT open").union(merged).drop("open")


def cut_at_powers_of_two(pieces: list[tuple], next_id: int) -> Iterator[tuple]:
    """Deal the pieces of one unfilled window to sequences whose lengths are powers of two."""
    left = sum(piece[2] for piece in pieces)
    room = offset = 0
    for doc_id, start, _, data, doc_tokens, _, _ in pieces:
        while data:
            if not room:
                next_id, offset = next_id + 1, 0
                room = 1 << (left.bit_length() - 1)
                left -= room
            head, data = data[: 4 * room], data[4 * room :]
            n = len(head) // 4
            yield doc_id, start, n, head, doc_tokens, next_id, offset
            start, offset, room = start + n, offset + n, room - n


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the ids of ``documents`` lie in windows of 2,048, with a checksum of each piece.
    ``tokenizer_dir`` holds the vocabulary; by default the variable TOKENIZER_DIR names it."""
    encode = byte_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    pieces = pack(read_table(spark, data_dir, "documents"), encode, job_dir(spark, "packed"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
