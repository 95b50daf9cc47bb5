"""Words of many texts at once, as arrays.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII; capitals A-Z count as small letters.  Words are known by 64-bit hashes
of their bytes.  All work is done on the bytes Arrow already holds, so no text
becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IN_WORD = ((_LOWERED >= 97) & (_LOWERED <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mixed(_LOWERED.astype(np.uint64) + np.uint64(1))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers from 0 of an odd base modulo 2**64, or of its inverse."""
    if len(_powers[inverse]) < n:
        base = np.full(n, pow(int(_BASE), -1, 2**64) if inverse else _BASE, np.uint64)
        base[0] = 1
        _powers[inverse] = np.cumprod(base)
    return _powers[inverse][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text begins and the last one ends; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def parts_of(batches: Iterator[pa.RecordBatch], most: int = 3_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` bytes of text, or one row if that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float)))
        start, before = 0, 0.0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start, before = stop, ends[stop - 1]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word in order, the row of its text and its hash."""
    data, ends = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * powers(len(data)), out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * powers(len(data), inverse=True)[starts])
    return np.searchsorted(ends, starts, "right") - 1, hashes
