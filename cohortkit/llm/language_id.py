"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import TextSlice, mix, slices
from cohortkit.tables import read_table

UNDETERMINED = "und"
CELLS = 1 << 16
ORDERS = (2, 3)
_LAST = 0x33480  # no letters are assigned from here on

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Lower-case form of each letter's code point; 0 for what is no letter."""
    if not _letters:
        table = np.zeros(_LAST + 1, dtype=np.uint64)
        for code in range(_LAST):
            if (char := chr(code)).isalpha():
                table[code] = ord(char.lower()[0])
        _letters.append(table)
    return _letters[0]


def _ngrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash cells of a slice's n-grams, the text of each, and per text its number of letters.
    Runs of other characters separate words, and n-grams of separators alone are left out."""
    codes = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.bounds]
    letters = _letter_table()[np.minimum(codes, _LAST)]
    owner = np.repeat(np.arange(len(part)), np.diff(begins))
    cells, owners = [], []
    for order in ORDERS:
        n = len(letters) - order + 1
        if n <= 0:
            continue
        packed = np.full(n, order, dtype=np.uint64)
        for k in range(order):
            packed = (packed << np.uint64(18)) | letters[k : k + n]
        used = (owner[:n] == owner[order - 1 :]) & (letters[order // 2 : order // 2 + n] > 0)
        cells.append((mix(packed[used]) & np.uint64(CELLS - 1)).astype(np.int64))
        owners.append(owner[:n][used])
    if not cells:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(part), np.int64)
    return np.concatenate(cells), np.concatenate(owners), np.bincount(owner[letters > 0], minlength=len(part))


def _padded(text: Column | str) -> Column:
    """With blanks around it, so that the first and last letters have n-grams of their own."""
    return F.concat(F.lit(" "), text, F.lit(" "))


@dataclass
class LanguageModel:
    """``log_probs`` has a row per hash cell and a column per language."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of all rows of ``labelled`` (text string, lang string) per language.
    Rows without a text or language are left out; without any other row it learns none."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", _padded("text").alias("text"))
    rows = labelled.groupBy("lang").count().orderBy("lang").toPandas()  # one row per language
    languages = rows["lang"].tolist()
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * CELLS, dtype=np.int64)
        for batch in batches:
            known = np.array([number[lang] for lang in batch.column(0).to_pylist()], dtype=np.int64)
            for part in slices(batch.column(1)):
                cells, owners, _ = _ngrams(part)
                total += np.bincount(known[part.first + owners] * CELLS + cells, minlength=len(total))
        keys = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total[keys])], ["key", "n"])

    # At most one row per language and cell.
    sums = labelled.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * CELLS)
    counts[sums["key"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy(dtype=np.float64)
    counts = counts.reshape(len(languages), CELLS).T + smoothing
    priors = rows["count"].to_numpy(dtype=np.float64)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(priors / priors.sum()))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most probable language of each whole text of ``docs`` (doc_id long, text string) and
    its posterior probability, as (doc_id, lang_pred, score).

    Null and empty texts, and texts without a letter, are ``und`` with score 0, as is every text
    if the model knows no language.  Of equally probable languages the first in name order wins.
    Repeated rows and rows without a doc_id stay, and further columns are ignored.
    """
    log_probs = docs.sparkSession.sparkContext.broadcast(model.log_probs)  # cells x languages
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(len(batch), len(names) - 1)
            scores = np.zeros(len(batch))
            for part in slices(batch.column(1)) if len(names) > 1 else ():
                cells, owners, letters = _ngrams(part)
                sums = np.stack([np.bincount(owners, column[cells], len(part)) for column in log_probs.value.T], axis=1)
                sums = sums + model.log_priors
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                rows = part.first + np.flatnonzero(letters)
                best[rows] = sums.argmax(axis=1)[letters > 0]
                scores[rows] = (odds.max(axis=1) / odds.sum(axis=1))[letters > 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", _padded("text").alias("text")).mapInArrow(
        score, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learned from the labelled rows whose
    crc32(doc_id) modulo 3 is not 1; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
