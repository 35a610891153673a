"""Array helpers for executor-side code: hashing, ragged arrays and nested Arrow columns."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def draw(seeds: np.ndarray, indices: np.ndarray | int) -> np.ndarray:
    """Return the pseudorandom values at ``indices`` in each seed's SplitMix64 sequence."""
    return mix64(seeds + (np.atleast_1d(indices).astype(np.uint64) + 1) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive elements with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def get_run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts`` in an array of ``total_length`` elements."""
    return np.diff(starts, append=total_length)


def build_list_array(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray | dict[str, np.ndarray]
) -> pa.ListArray:
    """Group values (or struct fields) into ``num_rows`` lists. The values must be sorted by row index."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
            np.int32
        ),
        values,
    )


def flatten(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements. Null lists are treated as empty."""
    return (
        np.repeat(
            np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
        ),
        column.flatten(),
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
