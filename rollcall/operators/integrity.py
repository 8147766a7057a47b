"""Constraint checks. Parquet does not enforce constraints, so each check returns the violations it finds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    xxhash64,
    zeroifnull,
)

from rollcall.frames import union_all
from rollcall.operators.joins import join_to_parent
from rollcall.sources.scratch import materialize

# Target number of keys each task aggregates in memory, and how many of them are sampled to detect hot keys.
KEYS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 100


def count_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per `column_name`, with the table's `row_count` and the column's `null_rows`."""
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    return df.agg(count("*").alias("row_count"), *null_counts).unpivot(
        "row_count", columns, "column_name", "null_rows"
    )


def count_rows_per_key(
    df: DataFrame, key_cols: list[str], keys_per_task: int = KEYS_PER_TASK
) -> DataFrame:
    """Count the rows per key as `copies`, keeping partition size independent of table size.

    Map-side aggregation would hold every key of an input split in memory and barely reduce the shuffle,
    so it is used only for hot keys that could overload a task. Hot keys are detected by sampling, which
    affects where a key is aggregated but never its count.
    """
    keys_df = df.select(key_cols)
    key_hash = xxhash64(*key_cols)
    num_tasks = keys_df.count() // keys_per_task + 1
    sample_counts = (
        keys_df.sample(min(_SAMPLES_PER_TASK / keys_per_task, 1.0), seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_hashes = (
        [
            h
            for h, _ in sample_counts.filter(
                col("count") > _SAMPLES_PER_TASK / 2
            ).collect()
        ]
        if num_tasks > 1
        else []
    )
    is_hot_key = key_hash.isin(hot_hashes) if hot_hashes else lit(False)
    subsets = keys_df.filter(~is_hot_key).repartition(
        num_tasks, *key_cols
    ), keys_df.filter(is_hot_key)
    return union_all(
        subset.groupBy(key_cols).agg(count("*").alias("copies")) for subset in subsets
    )


def summarize_key_counts(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return a single row with the row count, distinct and duplicate key counts, and maximum rows per key."""
    return count_rows_per_key(df, key_cols).agg(
        zeroifnull(F.sum("copies")).alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        zeroifnull(F.max("copies")).alias("max_copies"),
    )


def find_duplicate_key_lines(lines: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the `line_id` of every line whose key occurs more than once."""
    duplicate_keys = lines.groupBy(key_cols).count().filter("count > 1")
    return join_to_parent(lines, duplicate_keys, key_cols, "left_semi").select(
        "line_id"
    )


def count_key_versions(
    lines: DataFrame, key_cols: list[str], columns: list[str]
) -> DataFrame:
    """Count each key's lines and its `versions`, the distinct combinations of `columns`."""
    versions = lines.groupBy(columns).agg(
        count("*").alias("copies"), F.min("line_id").alias("line_id")
    )
    return versions.groupBy(key_cols).agg(
        F.sum("copies").alias("line_count"),
        count("*").alias("versions"),
        F.min("line_id").alias("first_line_id"),
    )


def find_missing_parent_keys(
    parent_df: DataFrame, children: Mapping[str, DataFrame], key_cols: list[str]
) -> DataFrame:
    """Return each `child_table`'s foreign keys that are missing from `parent_df`, with their `orphan_rows`.

    `in_other_year` flags identifiers that exist as a parent in another wave. The missing keys are
    materialized first, so the second lookup needs no shuffle as long as there are few of them.
    """
    orphan_dfs = []
    for table_name, child_df in children.items():
        key_counts = child_df.groupBy(key_cols).agg(count("*").alias("orphan_rows"))
        orphan_dfs.append(
            key_counts.join(parent_df, key_cols, "left_anti").withColumn(
                "child_table", lit(table_name)
            )
        )
    missing_keys = materialize(union_all(orphan_dfs), "orphans")
    id_cols = [name for name in key_cols if name != "anio"]
    other_year_ids = (
        parent_df.select(id_cols).join(missing_keys, id_cols, "left_semi").distinct()
    )
    flagged_df = missing_keys.join(
        other_year_ids.withColumn("in_other_year", lit(True)), id_cols, "left"
    )
    return flagged_df.fillna({"in_other_year": False})


def summarize_duplicate_records(df: DataFrame, amount: Column) -> DataFrame:
    """Summarize a keyless table's exact duplicates per year, including the amount they contribute."""
    copies = col("copies")
    distinct_df = df.groupBy(df.columns).agg(count("*").alias("copies"))
    return distinct_df.groupBy("anio").agg(
        F.sum(copies).alias("row_count"),
        count("*").alias("distinct_rows"),
        F.max(copies).alias("max_copies"),
        F.sum(amount * copies).alias("total_amount"),
        F.sum(amount * (copies - 1)).alias("surplus_amount"),
        (F.min(copies) > 1).alias("looks_reloaded"),
    )
