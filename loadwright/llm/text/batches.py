"""Arrow/NumPy conversion, and rebatching that keeps task memory usage independent of session settings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.text.arrays import slice_by_size, run_offsets

# Small enough for the arrays derived from a batch to fit in the CPU cache.
BATCH_BYTES = 512 * 1024
ROW_OVERHEAD_BYTES = 16


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary column. Nulls are treated as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Encode each row of `matrix` as one binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode without sorting, returning the distinct values in first-seen order and each value's index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with at most `max_bytes` of `text`. An oversized text gets its own batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        for row_slice in slice_by_size(sizes, max_bytes):
            if buffer and buffered_bytes + sizes[row_slice].sum() > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by `key` so that no key is split across batches. Group sizes must be bounded."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            run_offsets(batch[key].to_numpy(zero_copy_only=False))[-2]
        )
        if last_group_start or buffer and buffer[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
