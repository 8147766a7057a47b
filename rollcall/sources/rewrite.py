"""Copy-on-write table updates that rewrite only the affected files."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.frames import union_all
from rollcall.operators.joins import split_by_bloom_filter
from rollcall.sources.store import CatalogEntry, Store, wave_of


def stage_row_replacement(
    store: Store,
    entry: CatalogEntry,
    keys_df: DataFrame,
    *insert_dfs: DataFrame,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> CatalogEntry:
    """Stage an update that deletes rows matching `keys_df` on all its columns and inserts `insert_dfs`.

    A single scan of the key columns finds the files with matching rows, and only those are rewritten.
    A Bloom filter splits their rows so that definite non-matches are copied without a shuffle.

    If `merge` is given, matching rows are passed to it along with the new rows instead of being deleted.
    It may also receive Bloom filter false positives, which it must return unchanged.
    """
    if entry.folders:
        join_keys = keys_df.columns
        df = store.scan(entry, file_column="_file")
        candidates, _ = split_by_bloom_filter(df, keys_df)
        files_df = (
            candidates.join(keys_df, join_keys, "left_semi").select("_file").distinct()
        )
        if affected := sorted(name for (name,) in files_df.collect()):
            candidates, unmatched = split_by_bloom_filter(
                df.filter(col("_file").isin(affected)).drop("_file"), keys_df
            )
            if merge:
                insert_dfs = (merge(union_all([candidates, *insert_dfs])), unmatched)
            else:
                insert_dfs += (
                    candidates.join(keys_df, join_keys, "left_anti"),
                    unmatched,
                )
            entry = replace(entry, retired=entry.retired + affected)
    return (
        entry.plus(store.stage(entry.name, union_all(insert_dfs)))
        if insert_dfs
        else entry
    )


def stage_year_overwrite(
    store: Store, entry: CatalogEntry, years: Collection[int], df: DataFrame
) -> CatalogEntry:
    """Stage an overwrite of the given years with `df`, or of the whole table if it has no year column."""
    affected = [folder for folder in entry.folders if wave_of(folder) in (*years, None)]
    unpartitioned = [folder for folder in affected if wave_of(folder) is None]
    if unpartitioned and "anio" in df.columns:
        df = union_all(
            [
                df,
                store.scan(entry.holding(unpartitioned)).filter(
                    ~col("anio").isin(*years)
                ),
            ]
        )
    retired = [
        name
        for name in entry.retired
        if wave_of(f"/{name}".rpartition("/")[0]) not in (*years, None)
    ]
    return (
        replace(entry, retired=retired)
        .without(affected)
        .plus(store.stage(entry.name, df))
    )
