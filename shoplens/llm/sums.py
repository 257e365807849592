"""Small vectors summed over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tasks that add up the other tasks' sums before the driver adds theirs.
ADDING_TASKS = 8


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int, whole: bool = False) -> np.ndarray:
    """The sum over all rows of ``part``, which turns some rows into a vector of ``size`` numbers, integers if ``whole``."""

    def add(batches: Iterator[pa.RecordBatch], one: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(one(batch) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.record_batch({"sums": [total]})

    schema = f"sums array<{'bigint' if whole else 'double'}>"
    parts = rows.mapInArrow(lambda batches: add(batches, part), schema)
    parts = parts.repartition(ADDING_TASKS).mapInArrow(lambda batches: add(batches, lambda batch: matrix(batch.column(0)).sum(0)), schema)
    return sum((np.array(row.sums) for row in parts.collect()), np.zeros(size, np.int64 if whole else float))
