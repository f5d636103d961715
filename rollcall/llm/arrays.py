"""NumPy and Arrow building blocks for the work inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in chunks whose temporary arrays stay close to the processor's cache.
CHUNK_BYTES = 1 << 19

_PAIRS_PER_BATCH = 1 << 17


class Strings(NamedTuple):
    """Byte strings laid end to end. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Strings":
        """View a string or binary column, taking null as empty."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if array.null_count:
            array = array.fill_null(b"")
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.BinaryArray:
        """The same strings as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return large.cast(pa.binary())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """A column whose row ``i`` holds the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    return Strings(
        values.view(np.uint8), offsets.astype(np.int64) * values.itemsize
    ).to_arrow()


def iter_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """The bytes of each ``data[start:end]``. The ranges may overlap."""
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values: the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the little-endian number that starts there, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes``, or list elements, in ``column``. Rows stay whole."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = measure(batch[column]).fill_null(0).to_numpy()
        for start, rows in zip(
            *find_runs(lengths_to_offsets(lengths)[:-1] // max_bytes)
        ):
            yield batch.slice(start, rows)
        # Python workers live on between tasks, and would otherwise keep their peak memory.
        pa.default_memory_pool().release_unused()


def scan_ranges(
    first: np.ndarray, end: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row ``i`` with the rows ``first[i] .. end[i]``, a bounded number at a time.

    All rows advance together in growing strides, and the caller can stop a row early by setting
    its ``end`` to 0. Within one step the rows ascend.
    """
    cursor, stride = first.astype(np.int64), 8
    waiting = np.flatnonzero(cursor < end)
    while len(waiting):
        at_once = _PAIRS_PER_BATCH // stride
        for start in range(0, len(waiting), at_once):
            rows = waiting[start : start + at_once]
            counts = np.clip(end[rows] - cursor[rows], 0, stride)
            yield np.repeat(rows, counts), spans(cursor[rows], counts)
        cursor[waiting] += stride
        waiting = waiting[cursor[waiting] < end[waiting]]
        stride = min(2 * stride, _PAIRS_PER_BATCH)


class UnionFind:
    """Union-find over the rows of one task. ``roots`` has the lowest row of each row's tree."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Unite the trees of each pair of rows."""
        while True:
            left, right = self.roots[left], self.roots[right]
            apart = left != right
            if not apart.any():
                return
            left, right = left[apart], right[apart]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(jumped := self.roots[self.roots], self.roots):
                self.roots = jumped
