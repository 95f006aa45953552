"""Executor-side array helpers: size-bounded Arrow batch slicing, vectorized tokenization and ragged arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"
SLICE_BYTES = 2 * 2**20

# Fixed overhead added to every row, so that a slice of very short texts is also bounded.
_ROW_BYTES = 64


def slice_bounds(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of at most ``slice_bytes`` plus one text. Texts are never split."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // slice_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def text_slices(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices bounded by the byte size of ``column``, which limits the size of derived arrays."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_bounds(batch[column], slice_bytes)
        )
        # Python workers are reused across tasks, and NumPy cannot use memory retained by Arrow's allocator.
        pa.default_memory_pool().release_unused()


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets of the value boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary view of ``values``, with one element per pair of consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``starts`` and ``stops`` are byte offsets into ``data``."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    strings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> "Words":
        """Tokenize texts by splitting on runs of the ASCII characters in ``separators``."""
        data, text_offsets = raw_bytes(texts)
        in_word = np.frombuffer(
            data.translate(bytes(chr(code) not in separators for code in range(256))),
            bool,
        )
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        stops = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        buffer = pa.py_buffer(data.translate(None, separators.encode()))
        strings = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(lengths_to_offsets(stops - starts)), buffer
        )
        return cls(data, text_offsets, starts, stops, strings)

    @property
    def offsets(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
