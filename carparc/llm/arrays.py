"""Vectorised NumPy helpers for hashing and ragged arrays, used by tasks to process whole batches."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _STEP
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * _STEP
        + second.astype(np.uint64, copy=False)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte chunks. Spans must be non-empty."""
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return chunks[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8)).astype(
            np.uint64
        )

    lengths = ends - starts
    hashes = hash_pairs(lengths, read_chunks(starts, lengths))
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_chunk_counts)
    byte_offsets = 8 * (places(tail_chunk_counts) + 1)
    tail_hashes = hash_pairs(
        -byte_offsets,
        read_chunks(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets),
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and inverse indices, like ``np.unique(hashes, return_inverse=True)``.

    ``sort`` is much faster than ``argsort``, so each position is packed into the low bits of its hash.
    A second sort then fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    nearly_sorted = hashes[order]
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    sorted_hashes = nearly_sorted[fixup_order]
    is_first = np.ones(len(hashes), bool)
    inverse = np.empty(len(hashes), np.int32)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse[order[fixup_order]] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
