"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import TextSlice, shingles, slices, words
from cohortkit.tables import read_table
from cohortkit.workspace import job_dir, save_and_reload

STATISTICS = (
    "log_words", "word_length", "upper", "digits", "marks", "stops", "bare_marks", "repeated_words", "repeated_phrases"
)
#: A text counts as good from this score on.
KEEP_FROM = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".,;:"))
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP


def _log_share(part: np.ndarray, whole: np.ndarray, slack: int) -> np.ndarray:
    """Log of the share of ``part``; ``slack`` keeps single finds in short texts from counting much."""
    return np.log(0.01 + part / (whole + slack))


def document_statistics(part: TextSlice) -> np.ndarray:
    """A row of transformed statistics per text of a slice, in the order of STATISTICS."""
    hashes, start, end, first = words(part)
    count = np.diff(first).astype(np.float64)
    size = np.diff(part.bounds)

    def total(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[part.data])])[part.bounds])

    letters = np.concatenate([[0], np.cumsum(_LETTER[part.data] | _DIGIT[part.data])])
    bare = np.concatenate([[0], np.cumsum(letters[start] == letters[end])])[first]
    phrases = shingles(hashes, 3)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
    runs = [phrases[a : max(a, b - 2)] for a, b in zip(first[:-1], first[1:])]
    repeated = np.array([len(run) - len(np.unique(run)) for run in runs])
    length = np.diff(np.concatenate([[0], np.cumsum(end - start)])[first])
    return np.stack(
        [
            np.log1p(count),
            np.log1p(length / np.maximum(count, 1)),
            _log_share(total(_UPPER), size, 200),
            _log_share(total(_DIGIT), size, 200),
            _log_share(total(_MARK), size, 200),
            _log_share(total(_STOP), size, 200),
            _log_share(np.diff(bare), count, 20),
            (count - distinct) / np.sqrt(np.maximum(count, 1)),
            _log_share(repeated, count, 20),
        ],
        axis=1,
    )


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, one column per statistic) of every whole text of ``docs``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [document_statistics(part) for part in slices(batch.column(1))]
            if parts:
                columns = [pa.array(np.ascontiguousarray(x)) for x in np.concatenate(parts).T]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, " + ", ".join(f"{x} double" for x in STATISTICS))


@dataclass
class ClassDensity:
    """A normal density, kept as the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def whitening(self) -> np.ndarray:
        return np.linalg.inv(np.linalg.cholesky(self.covariance))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share."""
        distances = (((x - self.mean) @ self.whitening.T) ** 2).sum(axis=1)
        return np.log(self.prior) - distances / 2 + np.log(np.diag(self.whitening)).sum()


Model = tuple[ClassDensity, ClassDensity] | None


def fit(labelled: DataFrame, shrinkage: float = 0.05) -> Model:
    """Densities of the classes 0 and 1 of ``labelled`` (a column per statistic, quality int),
    from sums over all its rows.  Each covariance is drawn towards its own diagonal and the one
    of both classes.  None unless there are rows of both classes."""
    n = len(STATISTICS)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = labelled.where("quality IN (0, 1)").groupBy("quality").agg(
        F.count("*"),
        *[F.sum(x) for x in STATISTICS],
        *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs],
    )
    sums = {row[0]: np.array(row[1:], dtype=np.float64) for row in sums.collect()}
    if len(sums) < 2:
        return None
    total = sum(row[0] for row in sums.values())
    moments = {}
    for quality, row in sums.items():
        mean, products = row[1 : n + 1] / row[0], np.zeros((n, n))
        for (i, j), value in zip(pairs, row[n + 1 :]):
            products[i, j] = products[j, i] = value / row[0]
        moments[quality] = (row[0] / total, mean, products - np.outer(mean, mean))
    pooled = sum(prior * covariance for prior, _, covariance in moments.values())

    def shrunk(covariance: np.ndarray) -> np.ndarray:
        target = (np.diag(np.diag(covariance)) + np.diag(np.diag(pooled))) / 2 + 1e-4 * np.eye(n)
        return (1 - shrinkage) * covariance + shrinkage * target

    return tuple(ClassDensity(prior, mean, shrunk(cov)) for _, (prior, mean, cov) in sorted(moments.items()))


def probability(model: Model, statistics: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each row of statistics; 1 without a model."""
    odds = model[1].log_density(statistics) - model[0].log_density(statistics) if model else np.full(len(statistics), 500)
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score(measured: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, predicted) of each row of statistics; predicted is 1 from KEEP_FROM on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probability(model, np.stack([batch.column(name).to_numpy() for name in STATISTICS], axis=1))
            predicted = pa.array((scores >= KEEP_FROM).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"]
            )

    return measured.mapInArrow(rows, "doc_id long, score double, predicted int")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _fit_labels(measured: DataFrame, labels: DataFrame) -> Model:
    return fit(measured.join(labels.where(~_held_out()).select("doc_id", "quality"), "doc_id"))


def score_quality(docs: DataFrame, labels: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Learn from ``labels`` (doc_id long, quality int) and score every row of ``docs`` (doc_id
    long, text string), as (doc_id, held_out, score, predicted).

    Labels whose crc32(doc_id) modulo 5 is 0 are held out of the training.  Null and empty texts
    are scored like any other, as texts without words.  Labels without a doc_id or quality are
    ignored, rows without a doc_id teach nothing, repeated rows stay, and further columns are
    ignored.  Without labels of both classes every text scores 1.
    """
    work_dir = work_dir or job_dir(docs.sparkSession, "quality")
    measured = save_and_reload(measure(docs), f"{work_dir}/statistics")
    scores = score(measured, _fit_labels(measured, labels))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text reaches the score KEEP_FROM of a
    classifier learned as in :func:`score_quality`.  Rows are judged where they are read, so no
    text is shuffled and missing or repeated ids do no harm."""
    model = _fit_labels(measure(docs), labels)
    place = docs.columns.index("text")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(place)):
                good = probability(model, document_statistics(part)) >= KEEP_FROM
                yield batch.slice(part.first, len(part)).filter(pa.array(good))

    return docs.mapInArrow(judged, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, as ``labels`` marks it for some of them."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
