"""Deterministic shuffling into shards, with an invertible mapping from row number to shard position.

Rows are numbered in id order. A keyed Feistel network permutes the row numbers, and the permuted
numbers are assigned to shards round-robin, so shard sizes differ by at most one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from rollcall.llm.rows import assign_row_numbers, unwrap_rows
from rollcall.llm.text import splitmix64_finalize


@dataclass(frozen=True)
class Permutation:
    """A permutation of the integers in [0, `size`) using cycle walking (Black and Rogaway, 2002).

    The Feistel network permutes all integers of an even bit width. A result of `size` or more is
    re-encrypted until it is in range, which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(indices, self._encipher)

    def backward(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, self._decipher)

    @property
    def _half(self) -> np.uint64:
        """The number of possible values in each half of a Feistel block."""
        return np.uint64(1 << ((max(self.size, 2) - 1).bit_length() + 1) // 2)

    def _keys(self) -> np.ndarray:
        base = splitmix64_finalize(np.array([self.seed % (1 << 64)], np.uint64))
        return splitmix64_finalize(
            base + np.arange(1, self.rounds + 1, dtype=np.uint64)
        )

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys():
            left, right = right, left ^ splitmix64_finalize(right ^ key) % self._half
        return left * self._half + right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys()[::-1]:
            left, right = right ^ splitmix64_finalize(left ^ key) % self._half, left
        return left * self._half + right

    def _walk(
        self,
        indices: Sequence[int] | np.ndarray,
        cipher_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher_fn(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard, both zero-based and contiguous.

    Row n in the given `order` gets position `Permutation(row_count, seed).forward([n])`, which equals
    `slot * shards + shard`, so the result doesn't depend on the input partitioning. Nulls sort first.
    Rows that tie on `order`, including duplicates, get distinct positions, with ties broken by input
    order. If there are fewer rows than shards, the last shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, row_count = assign_row_numbers(df, [col(name) for name in order])
    permutation = Permutation(row_count, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted_df = numbered_df.select(
        "row", arrow_udf(permute, "bigint")("number").alias("position")
    )
    sharded_df = permuted_df.selectExpr(
        "row", f"int(position % {shards}) AS shard", f"position div {shards} AS slot"
    )
    return unwrap_rows(sharded_df, "shard", "slot")


def write_shards(
    sharded_df: DataFrame, location: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=S/part=P` and sorted by slot.

    Part P starts at slot `P * rows_per_file`, so large shards are written in parallel, and a reader
    can resume at a slot without scanning earlier parts. An existing `part` column is overwritten.
    """
    partitioned_df = sharded_df.withColumn(
        "part", expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(str(location))
