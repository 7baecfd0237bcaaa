"""Words and word shingles of whole texts as 63-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space.  Hashes are sums of random byte values times
powers of an odd base, so numpy computes them for a whole batch at once, without a Python string
for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = np.where(SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * BASE))
UPPER_TO_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


def powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), BASE)]))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string column and the offset where each text begins, ends included."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word, in order; ``lower`` folds A-Z.  Null texts have none."""
    data, at = text_bytes(texts)
    word = ~SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = at[:-1][at[:-1] < len(data)]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = data[starts[0] :]
    local = starts - starts[0]
    lengths = np.diff(local, append=len(data))
    place = np.arange(len(data)) - np.repeat(local, lengths)
    values = (BYTE_VALUES[UPPER_TO_LOWER] if lower else BYTE_VALUES)[data]
    values *= powers(int(lengths.max()))[place]
    rows = np.searchsorted(at[1:], starts, "right")
    return rows, mix(np.add.reduceat(values, local))


def shingles(rows: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and 63-bit hash of each run of ``size`` words of one text.

    A text with fewer words gives its whole sequence as one shingle.
    """
    total = np.zeros(len(words), np.uint64)
    count = np.zeros(len(words), np.int64)
    for k, factor in enumerate(mix(np.arange(7, 7 + size, dtype=np.uint64)) | np.uint64(1)):
        inside = len(words) - k
        if inside <= 0:
            break
        same = rows[k:] == rows[:inside]
        total[:inside] += np.where(same, words[k:], np.uint64(0)) * factor
        count[:inside] += same
    first = np.ones(len(words), bool)
    first[1:] = rows[1:] != rows[:-1]
    kept = (count == size) | first
    return rows[kept], mix(total[kept] + count[kept].astype(np.uint64)) >> np.uint64(1)
