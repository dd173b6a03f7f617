"""NumPy and Arrow helpers for processing a single Arrow batch within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Process texts in slices small enough for their temporary arrays to fit in the CPU cache.
SLICE_BYTES = 256 << 10
SLICE_ROWS = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array with the given row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort, optimized for uniformly distributed values.

    Presorting by the high bits, with the index packed into the low bits, gives the final stable
    sort a nearly sorted input.
    """
    index_mask = hashes.dtype.type((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=hashes.dtype)
    order = (np.sort(packed) & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_intervals(
    is_group_start: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals; return each result's first input index and its end.

    Intervals must be contiguous by group and sorted by start within it. Starts must be non-negative.
    """
    group_shift = np.cumsum(is_group_start) * (ends.max(initial=0) + 1)
    is_run_start = is_group_start.copy()
    is_run_start[1:] |= (starts + group_shift)[1:] > np.maximum.accumulate(
        ends + group_shift
    )[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.maximum.reduceat(ends, run_starts)


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over windows of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def byte_gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every byte n-gram of length ``width``."""
    count = max(0, len(data) - width + 1)
    chunks = sliding_uint64(data) << np.uint64(8 * max(0, 8 - width))
    chunks *= _FIRST
    chunks ^= chunks >> 32
    hashes = chunks[:count] * GOLDEN_RATIO_64
    for offset in range(8, width, 8):
        hashes += chunks[min(offset, width - 8) :][:count]
        hashes *= GOLDEN_RATIO_64
    return hashes


class FlatTexts(NamedTuple):
    """Texts stored as one contiguous byte buffer plus offsets (see `lengths_to_offsets`)."""

    data: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        texts = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return texts.cast(pa.binary())


def flatten(texts: pa.Array) -> FlatTexts:
    """View a string or binary array that has no nulls as `FlatTexts`, without copying its bytes."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    if not len(texts) or data is None:
        return FlatTexts(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return FlatTexts(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive (start row, slice) pairs. A text over ``max_bytes`` gets its own slice."""
    offsets, start = flatten(texts).offsets, 0
    while start < len(texts):
        rows_in_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        count = min(max(rows_in_limit, 1), max_rows)
        yield start, texts.slice(start, count)
        start += count


def list_array(offsets: np.ndarray, values) -> pa.Array:
    """Build an Arrow list array from offsets (see `lengths_to_offsets`) and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spans_to_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract sorted, non-overlapping byte spans into an Arrow binary array."""
    boundaries = np.append(np.stack([starts, ends], axis=1), len(data))
    return FlatTexts(data, boundaries).to_arrow().take(2 * np.arange(len(starts)))


def factorize_values(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return each element's zero-based code."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Apply `factorize_values` to the rows formed by the given int32 columns."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    row_type = pa.binary(4 * len(columns))
    buffers = [None, pa.py_buffer(rows.ravel())]
    return factorize_values(pa.Array.from_buffers(row_type, len(rows), buffers))
