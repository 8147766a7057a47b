"""Shard vectors into overlapping clusters of bounded size using hierarchical k-means."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.frames import union_all
from rollcall.llm.rows import cogroup_in_blocks, with_join_hint, uniform
from rollcall.llm.text import splitmix64_finalize
from rollcall.operators.joins import join_to_parent
from rollcall.sources.scratch import materialize

# Maximum number of child clusters per split, and the approximate sample size used to fit their centers.
MAX_BRANCHES = 128
CENTER_SAMPLE = 8192

_ROWS_PER_BLOCK = 8192
_LLOYD_STEPS = 6


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-zero vectors to a float64 matrix with L2-normalized rows."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_overlapping_shards(
    points: DataFrame, shard_size: int, overlap: int, seed: int
) -> DataFrame:
    """Return one row per point and assigned `shard`, with `home` marking the point's primary shard.

    Points have a `node`, a `vector` and a `group`, and each group starts as one shard. Shards are split
    recursively until none exceeds `shard_size`. At each split, a primary member is assigned to its
    `overlap` nearest centers, and a replica only to the nearest one.
    """
    assignments = points.withColumnRenamed("group", "shard").withColumn(
        "home", lit(True)
    )
    schema = assignments.schema.toNullable()

    def fit_centers(sample: pa.Table) -> pa.Table:
        shard = sample["shard"][0].as_py()
        size = sample["count"][0].as_py()
        num_centers = int(
            np.clip(
                np.ceil(1.5 * overlap * size / shard_size), 2 * overlap, MAX_BRANCHES
            )
        )
        centers = _k_means(
            to_unit_vectors(sample.sort_by("node")["vector"]), num_centers, abs(shard)
        )
        return pa.table(
            {
                "shard": [shard] * num_centers,
                "branch": np.arange(num_centers),
                "center": list(centers),
            }
        )

    def assign_to_child_shards(block: pa.Table, centers: pa.Table) -> pa.Table:
        block = block.select(schema.names).cast(to_arrow_schema(schema))
        if not len(block):
            return block
        parent_hash = splitmix64_finalize(centers["shard"].to_numpy().view(np.uint64))
        child_ids = splitmix64_finalize(
            parent_hash + np.arange(len(centers), dtype=np.uint64)
        )
        similarities = (
            to_unit_vectors(block["vector"])
            @ to_unit_vectors(centers.sort_by("branch")["center"]).T
        )
        # Break ties between equally close centers with a tiny jitter, so every split makes progress.
        similarities += (
            splitmix64_finalize(
                block["node"].to_numpy().view(np.uint64)[:, None] ^ child_ids
            )
            * 2.0**-94
        )
        is_primary = block["home"].to_numpy()
        row_idx, ranks = np.nonzero(
            np.arange(overlap) < np.where(is_primary, overlap, 1)[:, None]
        )
        shard_ids = child_ids.view(np.int64)[
            np.argsort(-similarities, axis=1)[row_idx, ranks]
        ]
        columns = dict(zip(schema.names, block.take(row_idx).columns))
        return pa.table(
            columns | {"shard": shard_ids, "home": is_primary[row_idx] & (ranks == 0)}
        )

    finalized = []
    while True:
        oversized_shards = materialize(
            assignments.groupBy("shard").count().where(col("count") > shard_size),
            "crowded",
        )
        if oversized_shards.isEmpty():
            return union_all([*finalized, assignments])
        oversized_shards = with_join_hint(oversized_shards)
        finalized.append(
            join_to_parent(assignments, oversized_shards, ["shard"], "left_anti")
        )
        to_reassign = join_to_parent(assignments, oversized_shards, ["shard"])
        sample = to_reassign.where(
            uniform(seed, "shard", "node") * col("count") < CENTER_SAMPLE
        )
        centers = sample.groupBy("shard").applyInArrow(
            fit_centers, "shard bigint, branch bigint, center array<double>"
        )
        blocks = cogroup_in_blocks(
            to_reassign,
            materialize(centers, "centers"),
            "shard",
            "node",
            _ROWS_PER_BLOCK,
        )
        assignments = materialize(
            blocks.applyInArrow(assign_to_child_shards, schema), "members"
        )


def _k_means(vectors: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Run spherical k-means, initialized from random points. The center of an empty cluster is left unchanged."""
    centers = vectors[
        np.random.default_rng(seed).choice(len(vectors), k, replace=k > len(vectors))
    ]
    for _ in range(_LLOYD_STEPS):
        closest = (vectors @ centers.T).argmax(axis=1)
        sums = (closest == np.arange(k)[:, None]).astype(np.float64) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.divide(sums, norms, out=centers, where=norms > 1e-9)
    return centers
