"""Convert between Arrow variable-length arrays and flat NumPy arrays with offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, without copying the bytes."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow binary array at ``offsets``, given in elements, not bytes."""
    byte_offsets = offsets.astype(np.int64, copy=False)
    if values.itemsize > 1:
        byte_offsets = byte_offsets * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_runs(
    parts: pa.Array, indices: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.Array:
    """Take ``parts`` at ``indices`` and concatenate each run between consecutive ``bounds``."""
    data, offsets = get_bytes_and_offsets(parts.take(indices))
    return to_binary_array(data, offsets[bounds])
