"""Words of a text column as numpy arrays: positions and 64-bit hashes.

The functions work on the bytes of Arrow text columns, a quarter megabyte at a time,
so tasks hold little more than one block of texts (a single longer text makes a
block of its own). A word is a run of bytes of one class; all classes used here
treat every byte of a non-ASCII letter alike, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 250_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_BYTES = np.arange(256)
#: Everything but white space is part of a word.
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Digits, small ASCII letters and everything beyond ASCII are part of a word.
ALNUM = ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128)
_LOWER = np.where((_BYTES >= 65) & (_BYTES < 91), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


_CODE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bytes, offsets of the rows in them); NULL is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case A-Z and cut into words: start and end of each, and for each row
    the number of words before it (one entry more than rows)."""
    inside = kind[_LOWER[data]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


_CACHE: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of base modulo 2^64; those of usual length are kept."""
    if n > 2 * BLOCK_BYTES:
        return _powers(base, n)
    if int(base) not in _CACHE:
        _CACHE[int(base)] = _powers(base, 2 * BLOCK_BYTES)
    return _CACHE[int(base)][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from running sums of one pass."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * _power(_ODD, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_ODD_INVERSE, len(data) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words with A-Z lower-cased."""
    return span_hashes(_LOWER[data], starts, ends)


def shingles(codes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a row, in order; a row with fewer words,
    but some, has its whole sequence as one. Second: the shingles before each row."""
    count = np.diff(bounds)
    per_row = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    before = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(count)), per_row)
    at = np.arange(before[-1]) - before[row] + bounds[row]
    length = np.minimum(count, n)[row]
    padded = np.concatenate([codes, np.zeros(n, np.uint64)])
    out = length.astype(np.uint64)
    for i in range(n):
        out = mix(out * _ODD + np.where(i < length, padded[at + i], np.uint64(0)))
    return out, before


def lists(values: np.ndarray, before: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with the values from before[i] to before[i + 1] in row i."""
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(values, kind))
