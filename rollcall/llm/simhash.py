"""Near-duplicate text detection using SimHash (Manku, Jain and Das Sarma, 2007).

If 64 bits are split into b blocks, two fingerprints within Hamming distance k match on at least
b - k whole blocks. Fingerprints are therefore bucketed on every combination of b - k blocks, and
only those that share a bucket are compared. No pair within the distance threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rollcall.llm.components import EDGE_SCHEMA, reduce_to_stars, connected_components
from rollcall.llm.rows import doc_id, apply_dedup_decisions, text_hash
from rollcall.llm.text import limit_arrow_batch_size, map_texts
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.sources.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(shingle_size: int = 3) -> Column:
    """Compute the SimHash of `text` as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts.
    A text with fewer than `shingle_size` words is a single shingle, and one with no words has fingerprint 0.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        length = min(shingle_size, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_simhash, texts.cast(pa.binary()).to_pylist())),
                np.int64,
            )
        )

    return map_texts(compute_fingerprints, "bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    shared_blocks: int = 2,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint`, `component_id` (the component's smallest id), `kept` and `text_hash`
    for every row. Texts without words are linked like any others. The row with the smallest id is kept,
    along with its exact duplicates; ties between different texts with the same id are broken by text hash.
    Null ids sort last. `shared_blocks` and `tile_size` only affect performance: see `build_similarity_edges`.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints_df = materialize(
        docs.select(
            doc_id(), text_hash(), fingerprint(shingle_size).alias("fingerprint")
        ),
        "prints",
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("leader")),
        "distinct",
    )

    roots_df = connected_components(
        build_similarity_edges(distinct_df, max_distance, shared_blocks, tile_size)
    )
    components_df = sort_merge_join(
        distinct_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    canonical_df = components_df.groupBy("root").agg(F.min("leader").alias("leader"))
    canonical_lookup_df = join_to_parent(
        components_df.drop("leader"), canonical_df, ["root"]
    )
    return join_to_parent(fingerprints_df, canonical_lookup_df, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one unmodified row for each component found by `find_near_duplicates`."""
    return apply_dedup_decisions(
        docs, find_near_duplicates(docs, shingle_size, max_distance)
    )


def build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, shared_blocks: int, tile_size: int
) -> DataFrame:
    """Build a sparse edge list over distinct fingerprints with the same connectivity as all near-duplicate pairs.

    Fingerprints share a bucket if they match on `shared_blocks` blocks; higher values replicate each
    fingerprint more but give smaller buckets. Each bucket is split into parts of about `tile_size`,
    and each pair of parts forms a tile, so a skewed bucket is verified exhaustively across many tasks.
    """
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
        for mask in _block_masks(max_distance + shared_blocks, shared_blocks)
    ]
    bucketed_df = fingerprints_df.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    candidate_buckets_df = bucketed_df.groupBy("bucket").count().filter("count > 1")
    bucketed_df = join_to_parent(
        bucketed_df,
        candidate_buckets_df.select(
            "bucket", ceil(col("count") / tile_size).alias("parts")
        ),
        ["bucket"],
    )
    bucketed_df = bucketed_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0L, parts - 1)) AS other",
    )
    tiles = bucketed_df.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    )
    tiles = tiles.agg(collect_list("fingerprint").alias("tile")).select("tile")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_stars(
            edges
            for batch in batches
            for edges in _find_close_pairs(batch["tile"], max_distance)
        )

    # Materialize before shuffling, since a retried task may emit different edges for the same components.
    return materialize(tiles.mapInArrow(verify_candidates, EDGE_SCHEMA), "links")


def _block_masks(num_blocks: int, blocks_per_mask: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks. Bit i belongs to block `i % num_blocks`."""
    if not 0 < blocks_per_mask <= num_blocks <= 64:
        raise ValueError(
            "max_distance can't be negative, and with shared_blocks it must come to between 1 and 64"
        )
    block_combinations = combinations(range(num_blocks), blocks_per_mask)
    masks = (
        sum(1 << bit for bit in range(64) if bit % num_blocks in blocks)
        for blocks in block_combinations
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _find_close_pairs(
    tiles: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's fingerprint pairs within `max_distance`, one offset at a time, vectorized across tiles."""
    fingerprints = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    indices = np.arange(len(fingerprints))
    remaining_in_tile = np.repeat(np.cumsum(sizes), sizes) - indices - 1
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[remaining_in_tile[indices] >= offset]
        left = fingerprints[indices]
        right = fingerprints[indices + offset]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield left[is_close], right[is_close]
