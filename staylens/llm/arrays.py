"""Helpers for tasks that represent batches of strings or lists as a flat array with segment offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    binaries = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    _, offset_buffer, data_buffer = binaries.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binaries.offset : binaries.offset + len(binaries) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per segment, containing the bytes of its elements or rows."""
    bytes_per_row = values.itemsize * int(np.prod(values.shape[1:]))
    offset_buffer = pa.array(offsets * bytes_per_row, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def iter_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of whole segments, each totalling about `target_size` elements. Always yields at least one."""
    num_segments = len(offsets) - 1
    bounds = (
        run_offsets(offsets[:-1] // target_size).tolist() if num_segments else [0, 0]
    )
    return (slice(start, stop) for start, stop in pairwise(bounds))


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, each about `target_bytes` in size, to bound the memory used by derived arrays.

    Workers are reused across stages, and Arrow's memory pool would retain its peak allocation, leaving it
    unavailable to NumPy. Unused memory is therefore released to the OS before and after iterating.
    """
    pa.default_memory_pool().release_unused()
    yield from iter_slices(
        lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy()),
        target_bytes,
    )
    pa.default_memory_pool().release_unused()


def map_in_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, target_bytes: int
) -> pa.Array:
    """Apply `func`, which returns one value per text, in chunks of about `target_bytes`."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_text_slices(texts, target_bytes)]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer (Steele et al., 2014)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))
