"""Words of a text as arrays: runs of characters other than the space and U+0009 to U+000D.

That is how ``bytes.split()`` cuts UTF-8 bytes, and ``WORD_PATTERN`` says the
same to the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FACTOR = 0x9E3779B97F4A7C15


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words."""
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words, by the position of its first word."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    if size == 1:
        return hashes
    half = window_hashes(hashes, size // 2)
    out = _joined(half[:len(half) - size // 2], half[size // 2:])
    return _joined(out[:-1], hashes[size - 1:]) if size % 2 else out


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(_FACTOR) + right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words whose start is marked in ``starts``."""
    edge = np.zeros(len(starts) + size, dtype=np.int32)
    edge[:len(starts)] += starts
    edge[size:] -= starts
    return np.cumsum(edge)[:-1] > 0


def texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The column's texts in UTF-8; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``most`` bytes, or a single row."""
    for batch in batches:
        waiting = [batch]
        while waiting:
            part = waiting.pop()
            if part.nbytes > most and part.num_rows > 1:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part
