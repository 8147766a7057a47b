"""Skew-tolerant helpers for sampling, numbering, filtering and cogrouping rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from rollcall.frames import create_local_dataframe
from rollcall.llm.text import sanitized_text
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.sources.scratch import materialize

# A lookup table with this many narrow rows uses tens of megabytes per executor.
BROADCAST_ROW_LIMIT = 500_000


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) derived from the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def with_join_hint(
    lookup_df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table of at most `row_limit` rows; leave larger ones to shuffle."""
    return broadcast(lookup_df) if lookup_df.count() <= row_limit else lookup_df


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct so that the added helper columns can't collide with the caller's columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the `row` struct and append `extra_cols`, which replace any original columns of the same name."""
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def assign_row_numbers(
    rows: DataFrame, order_by: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Return each `row` with its zero-based `number` in the given order, along with the total row count.

    Only the keys are range-partitioned and sorted. A row's number is its index within its partition
    plus the sizes of all preceding partitions. Ties keep their input order, which also lets a skewed key
    span several partitions. Both steps are materialized so that task retries can't change the numbering.
    """
    key_cols = [f"key_{i}" for i in range(len(order_by))]
    keyed_df = materialize(
        wrap_rows(
            rows, serial=monotonically_increasing_id(), **dict(zip(key_cols, order_by))
        ),
        "rows",
    )
    sorted_df = (
        keyed_df.select(*key_cols, "serial")
        .repartitionByRange(*key_cols, "serial")
        .sortWithinPartitions(*key_cols, "serial")
    )
    positions_df = sorted_df.selectExpr(
        "serial",
        "spark_partition_id() AS range",
        "monotonically_increasing_id() AS place",
    )
    positions_df = materialize(positions_df, "ranges")

    partition_stats = sorted(
        positions_df.groupBy("range").agg(F.min("place"), count("*")).collect()
    )
    offsets = [0, *accumulate(size for _, _, size in partition_stats)]
    shifts = [
        (partition_id, offset - first_id)
        for (partition_id, first_id, _), offset in zip(partition_stats, offsets)
    ]
    numbers_df = positions_df.join(
        broadcast(
            create_local_dataframe(rows.sparkSession, shifts, "range int, shift bigint")
        ),
        "range",
    )
    numbers_df = numbers_df.selectExpr("serial", "place + shift AS number")
    return (
        sort_merge_join(keyed_df, numbers_df, ["serial"]).select("row", "number"),
        offsets[-1],
    )


def doc_id() -> Column:
    """Cast `doc_id` to long so that its hash doesn't depend on the stored integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish rows that have the same or a null `doc_id` but different text."""
    return xxhash64(sanitized_text()).alias("text_hash")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` to the rows marked `kept` in `decisions`, which has the `doc_id` and `text_hash` of every row.

    The result is deduplicated on those two columns. Only dropped or duplicate keys are joined, so the
    texts aren't shuffled as long as those keys are few enough to broadcast.
    """
    key = struct(doc_id(), "text_hash").alias("key")
    key_stats_df = decisions.groupBy(key).agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    dropped_or_duplicate_df = materialize(
        key_stats_df.where("rows > 1 OR NOT kept"), "exceptions"
    )
    keyed_df = wrap_rows(docs, key=struct(doc_id(), text_hash()))

    deduped_df = keyed_df.join(
        with_join_hint(dropped_or_duplicate_df.select("key")), "key", "left_anti"
    )
    duplicate_keys_df = dropped_or_duplicate_df.where("kept").select("key")
    if not duplicate_keys_df.isEmpty():
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduped_df = deduped_df.unionByName(
            keyed_df.join(with_join_hint(duplicate_keys_df), "key", "left_semi")
            .groupBy("key")
            .agg(canonical_row)
        )
    return unwrap_rows(deduped_df)


def cogroup_in_blocks(
    rows: DataFrame, shared_df: DataFrame, key: str, salt_by: str, rows_per_block: int
) -> PandasCogroupedOps:
    """Cogroup each key's `rows` in salted blocks of about `rows_per_block` with all its `shared_df` rows, which must be few."""
    block_counts_df = rows.groupBy(key).agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    block_counts_df = with_join_hint(materialize(block_counts_df, "blocks"))
    salted_df = join_to_parent(rows, block_counts_df, [key]).withColumn(
        "block", pmod(xxhash64(salt_by), col("blocks"))
    )
    replicated_df = join_to_parent(shared_df, block_counts_df, [key]).withColumn(
        "block", explode(expr("sequence(0L, blocks - 1)"))
    )
    left, right = (
        df.select(*(col(name).alias(name) for name in df.columns))
        for df in (salted_df, replicated_df)
    )
    return left.groupBy(key, "block").cogroup(right.groupBy(key, "block"))
