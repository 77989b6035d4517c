"""Arrow and numpy helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = hashes * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the ``sizes`` of consecutive runs to start offsets, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of ``texts``, with each start offset and the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def release_memory() -> None:
    """Release memory freed by Arrow and numpy to the operating system.

    Spark reuses Python workers across tasks, so each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into slices that exceed ``max_bytes`` by at most one text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items of the given ``sizes`` into slices that exceed ``limit`` by at most one item.

    Unused memory is released after the last slice has been processed.
    """
    boundaries = [
        *find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    yield from map(slice, boundaries, boundaries[1:])
    release_memory()


def iter_rows(batch: pa.RecordBatch, step: int = 512) -> Iterator[tuple]:
    """Yield rows as tuples, converting in chunks to avoid holding the batch in memory twice."""
    for start in range(0, batch.num_rows, step):
        yield from zip(
            *(column.to_pylist() for column in batch.slice(start, step).columns)
        )
    release_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Any, Iterator[tuple]]]:
    """Group a partition's rows by the first column. The input must be sorted by that column."""
    return groupby(
        (row for batch in batches for row in iter_rows(batch)), key=itemgetter(0)
    )


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.record_batch(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
    )
