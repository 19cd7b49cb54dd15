"""Array helpers for the work inside a task, which gets its rows as Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_runs(values: np.ndarray) -> list[slice]:
    """The stretches of equal neighbours."""
    if not len(values):
        return []
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [slice(*ends) for ends in pairwise([0, *changes.tolist(), len(values)])]


def split_text_blocks(texts: pa.Array, block_bytes: int) -> list[slice]:
    """Stretches of whole texts, each one text and at most ``block_bytes`` more, to bound memory."""
    return find_runs(
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // block_bytes
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the bounds of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The opposite of ``raw_bytes``. The data is not copied."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(matrix).view(np.uint8)
    return from_byte_buffer(
        rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
    ).cast(pa.binary())


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each part starts if parts of these lengths lie in a row."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each length n, in a row."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the output step of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed random-looking factors, each of which permutes the 64-bit numbers."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``key``, cut anew so that all rows of a key lie in the same one."""
    unfinished = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield batch[:last]
        unfinished = [batch[last:]]
    yield from unfinished
