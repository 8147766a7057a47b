"""Sum small matrices over any number of rows.

A model's information matrix has hundreds of entries. As aggregate columns they would be too wide
for code generation, so each task multiplies its Arrow batches in NumPy and Spark merges the partial sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kernel = Callable[[int, np.ndarray], Iterable[tuple[int, np.ndarray]]]


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of numeric columns to a float matrix, with NaN for null."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], dtype=float
    ).T


def iter_group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct group ids, each with the indices where it occurs."""
    order = np.argsort(group_ids, kind="stable")
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    return zip(map(int, unique_ids), np.split(order, starts[1:]))


def sum_vectors(df: DataFrame, kernel: Kernel) -> dict[int, np.ndarray]:
    """Apply `kernel` to blocks of rows and sum the resulting vectors by key.

    The first column of `df` is the group id, and the rest are numeric. `kernel` takes a group id and
    a block of that group's rows, and yields (key, vector) pairs. Groups may span any number of partitions.
    The amount of data collected to the driver is independent of the row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums: dict[int, np.ndarray] = {}
        for matrix in map(as_matrix, batches):
            for group_id, indices in iter_group_indices(matrix[:, 0]):
                for key, vector in kernel(group_id, matrix[indices, 1:]):
                    partial_sums[key] = partial_sums.get(key, 0.0) + vector
        for key, total in partial_sums.items():
            yield pa.record_batch(
                {
                    "key": np.full(total.size, key),
                    "slot": np.arange(total.size),
                    "value": total,
                }
            )

    totals = (
        df.mapInArrow(sum_partition, "key long, slot long, value double")
        .groupBy("key", "slot")
        .sum("value")
    )
    keys, slots, values = (column.to_numpy() for column in totals.toArrow().columns)
    return {
        key: np.bincount(slots[indices], values[indices])
        for key, indices in iter_group_indices(keys)
    }
