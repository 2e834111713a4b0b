"""Whole-batch NumPy views of text columns for functions that run inside Spark tasks.

Texts arrive in Arrow batches.  :func:`slices` cuts a batch into runs of whole
texts of a bounded size, and the other helpers turn such a run into arrays of
words or shingles without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = _U(0xD1342543DE82EF95)

#: Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: White space is the blank and 0x09 to 0x0D; every other byte belongs to a word.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Words of letters and digits only; bytes of other alphabets count as letters.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: A fixed random 64-bit value for each byte.
_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, dtype=np.uint64)

_powers: dict[str, np.ndarray] = {}


@dataclass
class TextSlice:
    """Consecutive texts of a batch: ``first`` is the batch index of the first one,
    ``data`` their UTF-8 bytes, and text ``i`` lies at ``bounds[i]:bounds[i + 1]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Runs of whole texts of about ``size`` bytes (a longer text is a run of its own).
    Null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64, at least ``n`` of them."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n > 8 * SLICE_BYTES:
            return table  # for one very long text; not worth keeping
        _powers[name] = table
    return _powers[name]


def words(part: TextSlice, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice: a 64-bit hash of each (A-Z lower-cased), start and end
    byte of each, and per text the index of its first word (with one more at the end).
    ``in_word`` tells for each byte whether it belongs to a word."""
    n = len(part.data)
    inside = in_word[part.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = part.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[part.data]] * _table("up", _BASE, n + 1)[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _table("down", _INVERSE, n + 1)[start])
    return hashes, start, end, np.searchsorted(start, part.bounds)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that begin at each word (the last ones wrap onto
    following texts; the caller leaves them out)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * _STEP + hashes[k : k + n]
    return mix(out)


def shingle_sets(part: TextSlice, width: int) -> Iterator[np.ndarray]:
    """Per text, its distinct ``width``-word shingle hashes in ascending order.  A text of
    fewer words has its whole word sequence as the only shingle, one without words none."""
    hashes, _, _, first = words(part)
    runs = shingles(hashes, width)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix(shingles(hashes[a:b], b - a) + _U(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
