"""Texts of an Arrow batch as numpy arrays: bytes, words, lines and word hashes.

Operators that read every byte of every text work on these arrays inside Spark
tasks, a slice of a few megabytes at a time, so that a task's memory does not
depend on the number of rows. A word is a run of bytes other than the six ASCII
white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_table(characters: str) -> np.ndarray:
    """A 256-entry mask of the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row starts; NULL is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        _, starts = text_bytes(batch[column])
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            yield batch.slice(first, end - first)
            first = end


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pieces of ``data`` between neighbouring ``starts``, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    )


def codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Equal values get equal small numbers; also the distinct values in that order."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


@dataclass
class Words:
    """Words of a slice of texts, in order."""

    ids: np.ndarray          # per word: number of its spelling in ``spellings``
    spellings: pa.Array      # distinct words as bytes
    row: np.ndarray          # per word: its text
    bounds: np.ndarray       # per text: index of its first word; one more at the end
    position: np.ndarray     # per word: index of its first byte in the slice

    def hashes(self) -> np.ndarray:
        """Per word: a 64-bit hash of its bytes, equal in every task."""
        table = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.spellings.to_pylist()), np.uint64,
                            len(self.spellings))
        return table[self.ids]


def split_words(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> Words:
    """The words of every text, ASCII letters optionally in lower case."""
    if lower:
        data = LOWER[data]
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = starts[:-1][starts[:-1] < len(data)]
    first[cuts] = inside[cuts]
    position = np.flatnonzero(first)
    solid = np.cumsum(inside, dtype=np.int64)
    total = int(solid[-1]) if len(solid) else 0
    ids, spellings = codes(binary_array(data[inside], np.append(solid[position] - 1, total)))
    bounds = np.searchsorted(position, starts)
    return Words(ids, spellings, np.repeat(np.arange(len(starts) - 1), np.diff(bounds)), bounds, position)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (the finalizer of splitmix64)."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words inside one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mix(total + hashes[k:k + n])
    at = np.flatnonzero(row[:n] == row[size - 1:])
    return total[at], at


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``; empty ranges give 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]
