"""Arrow record batches in bounded pieces, and words as numpy hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that one numpy pass works on. A single longer document is a piece of its own.
PIECE_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = PIECE_BYTES, max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Slices of at most `max_rows` rows whose `column` holds at most `max_bytes` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, min(start + max_rows, int(np.searchsorted(total, before + max_bytes, "right"))))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each text in it
    (one more than there are texts). Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, A-Z lower-cased if asked for, and the number of
    the first word of each text (one more than there are texts). Words are runs
    without ASCII white space."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = np.where(inside, _BYTE_VALUES[data] * _power("up", _BASE, len(data)), np.uint64(0))
    sums = np.add.reduceat(values, starts) * _power("down", _INVERSE, len(data))[starts]
    return mix(sums), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words in each text, repeats included, and the
    offset of each text in them. A text of fewer words gives its whole sequence as one."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    document = np.repeat(np.arange(len(runs)), runs)
    first = np.arange(offsets[-1]) - offsets[document] + bounds[document]
    last = bounds[document + 1]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        total = mix(total + np.where(first + k < last, padded[first + k], np.uint64(k)))
    return total, offsets
