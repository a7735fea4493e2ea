"""Helps functions that run in Spark's Python processes, which live on from task to task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(function: ArrowFunction) -> ArrowFunction:
    """``function`` for ``mapInArrow``; after each task the process gives back Arrow's unused memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run
