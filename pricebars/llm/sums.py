"""Adding up matrices that tasks compute, on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = 16


def summed(frame: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the float32 arrays of ``shape`` that ``part`` makes of each partition of ``frame``.

    Each array travels in blocks, and every block is added up in one task. So a single array
    reaches the driver, however many partitions there are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.array_split(part(batches).ravel(), BLOCKS)
        yield pa.record_batch([pa.array(range(BLOCKS), pa.int32()), pa.array([each.tobytes() for each in blocks])], ["block", "entries"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, entries in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[block] = totals.get(block, 0) + np.frombuffer(entries.as_py(), np.float32)
        if totals:
            yield pa.record_batch([pa.array(totals, pa.int32()), pa.array([each.tobytes() for each in totals.values()])], ["block", "entries"])

    kind = "block int, entries binary"
    rows = frame.mapInArrow(cut, kind).repartition("block").mapInArrow(added, kind).collect()
    entries = b"".join(row.entries for row in sorted(rows, key=lambda row: row.block))
    return np.frombuffer(entries, np.float32).reshape(shape) if entries else np.zeros(shape, np.float32)
