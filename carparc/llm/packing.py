"""Serialize runs of 8-byte numbers as binary values to reduce shuffle and storage size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carparc.llm.arrays import lengths_to_offsets

# Shorter runs are stored uncompressed because the overhead outweighs the savings.
MIN_COMPRESSION_LENGTH = 64


def pack(values: np.ndarray) -> bytes:
    """Compress 8-byte numbers with zstd, splitting them into byte planes first to improve compression."""
    planes = np.ascontiguousarray(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    )
    return planes.size.to_bytes(8) + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat array."""
    planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8
    )
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(dtype).ravel()


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` into runs of the given lengths and serialize each as one binary value.

    Only long runs are processed individually, so the cost per value stays bounded even for very short runs.
    """
    offsets = lengths_to_offsets(lengths)
    is_long = lengths >= MIN_COMPRESSION_LENGTH
    buffers = [
        None,
        pa.py_buffer(8 * offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    uncompressed = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    compressed = [
        pack(values[offsets[run] : offsets[run + 1]]) for run in np.flatnonzero(is_long)
    ]
    return pc.replace_with_mask(
        uncompressed, is_long, pa.array(compressed, uncompressed.type)
    ).cast(pa.binary())


def unpack_runs(
    runs: pa.Array | pa.ChunkedArray, lengths: np.ndarray, dtype: type
) -> np.ndarray:
    """Deserialize the output of ``pack_runs`` into one concatenated array."""
    offsets = lengths_to_offsets(lengths)
    is_long = lengths >= MIN_COMPRESSION_LENGTH
    values = np.empty(offsets[-1], dtype)
    uncompressed = b"".join(runs.filter(~is_long).to_numpy(zero_copy_only=False))
    values[np.repeat(~is_long, lengths)] = np.frombuffer(uncompressed, dtype)
    for run in np.flatnonzero(is_long).tolist():
        values[offsets[run] : offsets[run + 1]] = unpack(runs[run].as_py(), dtype)
    return values
