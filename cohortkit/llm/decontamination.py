"""Finding benchmark items in training texts, also where some of their words were replaced."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import ALPHANUMERIC, mix, slices, words
from cohortkit.tables import read_table

#: Spaced seeds: a window matches when the words at the ones agree.
SEEDS = ("1101011", "11100101", "10110011", "1100100011")
#: Words of the shortest window that a seed covers; shorter items are looked up whole.
LEAST_WORDS = 6
#: So many words in a row are a quotation, however long the item is.
STRETCH = 13
#: Words that may have been added to a quoted item, or left out, before its parts count apart.
MAX_SHIFT = 8
#: Words of the benchmark that are searched for at once.
BLOCK_WORDS = 500_000
_FILTER = 1 << 22

FOUND = "doc_id long, item_id long, first_word long, matched_words long, longest_run long, item_words long"


def _seed_hashes(hashes: np.ndarray, seed: str) -> np.ndarray:
    n = len(hashes) - len(seed) + 1
    out = np.full(max(n, 0), int(seed, 2), dtype=np.uint64)
    if n > 0:
        for k in (k for k, bit in enumerate(seed) if bit == "1"):
            out = out * np.uint64(0xD1342543DE82EF95) + hashes[k : k + n]
    return mix(out)


@dataclass
class SeedIndex:
    """The words of a block of items one after another, and where each of their seed hashes lies."""

    item_ids: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray  # of each item in ``hashes``, with one more at the end
    seeds: tuple[str, ...]
    keys: np.ndarray  # sorted seed hashes
    places: np.ndarray  # the word in ``hashes`` at which each begins
    present: np.ndarray

    @classmethod
    def build(cls, item_ids: list[int | None], texts: list[str]) -> SeedIndex:
        found, lengths = [np.zeros(0, np.uint64)], []
        for part in slices(pa.array(texts, pa.string())):
            hashes, _, _, first = words(part, ALPHANUMERIC)
            found.append(hashes)
            lengths += np.diff(first).tolist()
        hashes, begins = np.concatenate(found), np.cumsum([0, *lengths])
        owner = np.repeat(np.arange(len(lengths)), lengths)
        lengths = np.array(lengths, dtype=np.int64)
        # An item shorter than every seed still has windows of its least length, or is one window.
        short = sorted({int(n) for n in lengths if 0 < n < LEAST_WORDS})
        seeds = (*SEEDS, "1" * LEAST_WORDS, *("1" * n for n in short))
        keys, places = [], []
        for seed in seeds:
            key = _seed_hashes(hashes, seed)
            at = np.arange(len(key))
            own = lengths[owner[at]]
            inside = (owner[at] == owner[at + len(seed) - 1]) & ((own == len(seed)) | (len(seed) >= LEAST_WORDS)) if len(at) else at.astype(bool)
            keys.append(key[inside])
            places.append(at[inside])
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        present = np.zeros(_FILTER, dtype=bool)
        present[(keys & np.uint64(_FILTER - 1)).astype(np.int64)] = True
        ids = np.array([-1 if x is None else x for x in item_ids], dtype=np.int64)
        return cls(ids, hashes, begins, seeds, keys[order], places[order], present)

    def search(self, hashes: np.ndarray, first: np.ndarray, least: float, stretch: int) -> list[tuple[int, ...]]:
        """(text, item_id, first word, matching words, longest run, item words) of the items of which
        at least the share ``least`` of words or ``stretch`` words in a row lie in a text."""
        pairs = []
        for seed in self.seeds:
            keys = _seed_hashes(hashes, seed)
            at = np.flatnonzero(self.present[(keys & np.uint64(_FILTER - 1)).astype(np.int64)])
            lo, hi = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], side="right")
            counts = hi - lo
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            places = self.places[np.repeat(lo, counts) + steps]
            pairs.append(np.stack([np.repeat(at, counts), places], axis=1))
        pairs = np.concatenate(pairs)
        items = np.searchsorted(self.begins, pairs[:, 1], side="right") - 1
        begin = pairs[:, 0] - (pairs[:, 1] - self.begins[items])
        texts = np.searchsorted(first, pairs[:, 0], side="right") - 1
        found = {}
        rows = np.unique(np.stack([texts, items, begin], axis=1), axis=0)
        for (text, item), starts in groupby(rows.tolist(), key=lambda row: (row[0], row[1])):
            own = self.hashes[self.begins[item] : self.begins[item + 1]]
            start, same, longest = _overlap(hashes[first[text] : first[text + 1]], own, [row[2] - int(first[text]) for row in starts])
            if same >= least * len(own) or longest >= stretch:
                found[text, item] = start, same, longest
        return [
            (text, int(self.item_ids[item]), start, same, longest, int(self.begins[item + 1] - self.begins[item]))
            for (text, item), (start, same, longest) in found.items()
        ]


def _overlap(text: np.ndarray, item: np.ndarray, starts: list[int]) -> tuple[int, int, int]:
    """How much of an item lies in a text, where seeds suggest that the item begins at ``starts``: the
    start with most matching words, the item's words that match there or at starts up to MAX_SHIFT
    words away (words were added or left out in between), and the longest run of matching words."""
    matches = np.zeros((len(starts), len(item)), dtype=bool)
    for row, start in zip(matches, starts):
        low, high = max(start, 0), min(start + len(item), len(text))
        row[low - start : high - start] = text[low:high] == item[low - start : high - start]
    best = int(matches.sum(axis=1).argmax())
    # Only runs count at other starts, since single common words match anywhere.
    padded = np.pad(matches, ((0, 0), (1, 1))).astype(np.int8)
    changes = np.diff(padded, axis=1)
    longest, joined = 0, matches[best].copy()
    for k, start in enumerate(starts):
        for low, high in zip(np.flatnonzero(changes[k] == 1), np.flatnonzero(changes[k] == -1)):
            longest = max(longest, int(high - low))
            if high - low >= LEAST_WORDS and abs(start - starts[best]) <= MAX_SHIFT:
                joined[low:high] = True
    return starts[best], int(joined.sum()), longest


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.7, stretch: int = STRETCH) -> DataFrame:
    """Items of ``benchmark`` (item_id long, text string) in the whole texts of ``docs`` (doc_id
    long, text string): one row per document and item of which at least the share ``least`` of
    words lies in the text in order, or ``stretch`` words in a row, with doc_id, item_id, first_word
    (may be below 0 where a text begins within an item), matched_words, longest_run and item_words.

    Words are runs of letters and digits with A-Z in lower case.  Hashes of seeds, which leave
    some words of a window open, find the places to compare, so replaced words do no harm, and nor
    do a few added or left out.  Items of fewer than LEAST_WORDS words are found as a whole only.  The
    benchmark is searched for in blocks of bounded size.

    Null and empty texts contain nothing, and nothing contains an item without words.  Repeated rows and rows without a doc_id give results of their own; an
    item without an id has -1.  Further columns are ignored.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (6 * BLOCK_WORDS)))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(SeedIndex.build([r[0] for r in rows], [r[1] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = []
                for part in slices(batch.column(1)):
                    hashes, _, _, first = words(part, ALPHANUMERIC)
                    hits += [(part.first + row[0], *row[1:]) for row in index.value.search(hashes, first, least, stretch)]
                if hits:
                    texts, *rest = (pa.array(column, pa.int64()) for column in zip(*hits))
                    columns = [batch.column(0).take(texts), *rest]
                    names = ["doc_id", "item_id", "first_word", "matched_words", "longest_run", "item_words"]
                    yield pa.RecordBatch.from_arrays(columns, names)

        part = docs.select("doc_id", "text").mapInArrow(search, FOUND)
        found = part if found is None else found.union(part)
    return found


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that a text of ``documents`` contains."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
