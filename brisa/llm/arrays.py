"""Executor-side helpers shared by the operators: Arrow rebatching and ragged NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (an exclusive prefix sum)."""
    return lengths.cumsum() - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    indices = (starts - start_offsets(lengths)).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.arange(len(lengths)).repeat(lengths)


def segment_bounds(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return segment starts and lengths for ``len(breaks) + 1`` elements, given a mask of breaks between them."""
    is_boundary = np.ones(len(breaks) + 2, bool)
    is_boundary[1:-1] = breaks
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs of equal values."""
    if not len(values):
        return np.zeros(0, int), np.zeros(0, int)
    return segment_bounds(values[1:] != values[:-1])


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split the elements into slices whose total weight, excluding the last element, is below ``limit``."""
    starts, _ = runs(start_offsets(weights) // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of non-null string or binary values."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary_array.offset, binary_array.offset + len(binary_array)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split and most batches hold at least ``min_bytes``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= min_bytes:
            combined = pa.concat_batches(pending)
            last_group_start = int(group_bounds(combined, keys)[0][-1])
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def group_bounds(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the groups in a batch sorted by numeric ``keys``."""
    columns = [batch[name].to_numpy() for name in keys]
    return segment_bounds(
        np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
