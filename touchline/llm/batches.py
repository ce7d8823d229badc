"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Cut an array of texts or bytes into runs of about ``target_bytes``, which bounds a task's working memory."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    firsts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // target_bytes))
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(values)])
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(
    firsts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """List all members of the ranges ``[first, first + count)``, as the index of the range and the member."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (firsts - counts_to_offsets(counts)[:-1])[owners],
    )


def make_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The Arrow lists that cut ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The Arrow byte strings that cut the bytes of ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings end to end, and the offsets that cut them apart again."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
