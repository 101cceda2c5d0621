"""Vectorised text access for Arrow batches inside Spark tasks.

``mapInArrow`` hands each task batches whose texts lie in one buffer.  These
helpers cut a batch into blocks of bounded size and hash their words with
numpy, so no Python object is made per word.

A word is a maximal run of ASCII letters and digits (A-Z lower-cased) and of
characters outside ASCII; in UTF-8 that is a run of single byte values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time; numpy temporaries take about 60 times as much.
BLOCK_BYTES = 1 << 20


def _fold_table() -> np.ndarray:
    """Each byte's lower-case form, or 0 where it ends a word."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 128 else b
    return table


FOLD = _fold_table()
_LETTER = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole rows of about ``size`` text bytes.

    Yields (first row, row after the last, text bytes, row offsets into them).
    A null text counts as empty; one longer text makes a block of its own.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES, 1 << int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        ups, downs = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        ups[0] = downs[0] = 1
        _powers[size] = np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)
    return _powers[size]


def _segment_words(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first positions of the words of folded bytes; rows end words."""
    inside = chars != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(chars))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _power_tables(len(chars))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_LETTER[chars] * up[:len(chars)], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * down[first]), first


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a block, and each row's number of words.

    A long text is hashed in pieces that end between words, so memory stays
    bounded for texts of any length.
    """
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        chars = FOLD[data[at:end]]
        while end < len(data) and chars[-1]:
            gaps = np.flatnonzero(chars == 0)
            if len(gaps):
                chars = chars[:gaps[-1] + 1]
                end = at + len(chars)
            else:  # one word longer than a piece
                end = min(len(data), end + BLOCK_BYTES)
                chars = FOLD[data[at:end]]
        own, first = _segment_words(chars, offsets - at)
        hashes.append(own)
        places.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    places = np.concatenate(places)
    return np.concatenate(hashes), np.diff(np.searchsorted(places, offsets))
