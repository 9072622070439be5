"""Bounded pieces of Arrow batches, so that long texts never fill a worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 8 << 20
_held: dict[tuple, Any] = {}


def held(make: Callable, *args) -> Any:
    """``make(*args)``, which this worker process keeps for its later tasks.

    It keeps one thing at a time: workers serve one job after the other, and
    what an earlier job has learned would fill the memory of the next.
    """
    key = (make.__module__, make.__qualname__, *args)
    if key not in _held:
        let_go()
        _held[key] = make(*args)
    return _held[key]


def let_go() -> None:
    """Drop what this worker process keeps; steps that need memory and keep nothing begin with this."""
    if _held:
        _held.clear()
        pa.default_memory_pool().release_unused()


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``limit`` bytes, one row at least.

    After the last one, Arrow gives unused memory back, which a waiting worker would hold on to.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, base + limit, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
    batch = None
    pa.default_memory_pool().release_unused()


def array_pieces(arrays: Iterable[pa.Array], limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Slices of the arrays with about ``limit`` bytes each, one value at least."""
    for batch in pieces((pa.record_batch([array], names=["value"]) for array in arrays), "value", limit):
        yield batch.column(0)
