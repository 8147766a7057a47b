from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from rollcall.plans.loading import describe_store, reset_base_tables
from rollcall.session import together
from rollcall.sources import scratch
from rollcall.sources.rewrite import stage_row_replacement, stage_year_overwrite
from rollcall.sources.store import Store, wave_of
from rollcall.tables import BASE_TABLES, DWELLING_KEY, DWELLINGS, PERSONS, SCHOOL_SUPPLY
from tests.support import assert_same_rows, run_reference_query, count_shuffled_rows


@pytest.fixture
def dwellings(spark, awkward):
    return Store(spark, awkward).read(DWELLINGS)


def test_round_trip_with_special_characters_in_path(spark, dwellings, tmp_path):
    location = tmp_path / "año 2024 [copia] {1} 100%"

    Store(spark, location).save({DWELLINGS: dwellings})

    store = Store(spark, location)
    assert store.read(DWELLINGS).dtypes == list(DWELLINGS.types.items())
    assert_same_rows(store.read(DWELLINGS), dwellings)
    assert list(map(wave_of, store.entry(DWELLINGS).folders)) == [2018, 2022, 2024]
    assert all(
        "anio=2018" in path
        for path in store.read(DWELLINGS).filter("anio = 2018").inputFiles()
    )


def test_store_is_readable_after_move(spark, dwellings, tmp_path):
    Store(spark, tmp_path / "here").save({DWELLINGS: dwellings})

    (tmp_path / "here").rename(tmp_path / "there")

    assert_same_rows(Store(spark, tmp_path / "there").read(DWELLINGS), dwellings)


def test_staged_rows_are_invisible_until_published_and_readers_keep_their_snapshot(
    spark, dwellings, tmp_path
):
    store = Store(spark, tmp_path)
    store.save({DWELLINGS: dwellings})
    snapshot_df = store.read(DWELLINGS)
    snapshot_folders = store.entry(DWELLINGS).folders

    staged_entry = store.stage(DWELLINGS, dwellings.limit(1))
    assert Store(spark, tmp_path).read(DWELLINGS).count() == dwellings.count()

    store.publish(staged_entry)
    assert Store(spark, tmp_path).read(DWELLINGS).count() == 1
    assert snapshot_df.count() == dwellings.count()
    assert store.unused_folders() == snapshot_folders


def test_rejects_conflicting_concurrent_write(spark, dwellings, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.save({DWELLINGS: dwellings})

    with pytest.raises(FileExistsError):
        second_writer.save({DWELLINGS: dwellings.limit(1)})
    assert Store(spark, tmp_path).read(DWELLINGS).count() == dwellings.count()


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="poblacion"):
        Store(spark, tmp_path).read(PERSONS)


def test_year_overwrite_preserves_other_partitions(spark, dwellings, tmp_path):
    store = Store(spark, tmp_path)
    entry = store.stage(DWELLINGS, dwellings)
    replacement_df = dwellings.filter("anio = 2022").orderBy("folioviv").limit(1)

    rewritten_entry = stage_year_overwrite(store, entry, [2022], replacement_df)

    assert_same_rows(
        store.scan(rewritten_entry),
        dwellings.filter("anio != 2022").union(replacement_df),
    )
    assert [
        wave_of(folder) for folder in entry.folders if folder in rewritten_entry.folders
    ] == [2018, 2024]


def test_replacing_one_row_rewrites_one_file(spark, dwellings, tmp_path):
    store = Store(spark, tmp_path / "año 100%")
    entry = store.stage(DWELLINGS, dwellings.repartition(10))
    updates_df = (
        dwellings.filter("anio = 2024")
        .orderBy("folioviv")
        .limit(1)
        .withColumn("upm", lit("corrected"))
    )

    for _ in range(2):
        entry = stage_row_replacement(
            store, entry, updates_df.select(DWELLING_KEY), updates_df
        )
    store.publish(entry)

    assert len(entry.retired) == 2
    assert (
        store.scan(entry.holding(entry.folders[-1:])).count()
        < dwellings.filter("anio = 2024").count() / 5
    )
    next((tmp_path / "año 100%").rglob(entry.retired[0])).write_text(
        "a retired file is not even opened"
    )
    moved_store = Store(spark, (tmp_path / "año 100%").rename(tmp_path / "moved"))
    expected_df = dwellings.join(updates_df, DWELLING_KEY, "left_anti").unionByName(
        updates_df
    )
    assert_same_rows(moved_store.read(DWELLINGS), expected_df)


def test_row_replacement_does_not_shuffle_unchanged_rows(spark, tmp_path, as_if_large):
    store = Store(spark, tmp_path)
    df = spark.range(5000).selectExpr(
        "string(id) AS folioviv", "2024 AS anio", "'old' AS upm"
    )
    entry = store.stage("places", df)
    updates_df = df.filter("folioviv LIKE '%500'").withColumn("upm", lit("corrected"))

    with patch.object(store, "stage", wraps=store.stage) as stage_spy:
        entry = stage_row_replacement(
            store, entry, updates_df.select(DWELLING_KEY), updates_df
        )

    assert dict(store.scan(entry).groupBy("upm").count().collect()) == {
        "old": 4995,
        "corrected": 5,
    }
    assert count_shuffled_rows(stage_spy.call_args.args[1]) < 100


def test_reset_truncates_only_base_tables(spark, awkward, tmp_path):
    expected = run_reference_query(awkward, "empty_catalog")

    assert_same_rows(reset_base_tables(spark, awkward, tmp_path / "used"), expected)
    assert_same_rows(
        reset_base_tables(spark, tmp_path / "used", tmp_path / "used"), expected
    )
    assert_same_rows(
        reset_base_tables(spark, tmp_path / "new", tmp_path / "new"), expected
    )

    store = Store(spark, tmp_path / "used")
    assert all(store.read(table).isEmpty() for table in BASE_TABLES)
    assert not store.read(SCHOOL_SUPPLY).isEmpty()
    assert describe_store(spark, awkward).filter("row_count = 0").isEmpty()


def test_materialize_writes_to_session_checkpoint_folder(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()

    assert files and all(
        path.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for path in files
    )


def test_scratch_scope_deletes_only_files_materialized_by_scope_and_its_threads(spark):
    def write_scratch_file() -> Path:
        return Path(
            scratch.materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file:")
        )

    existing_path = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_paths = [write_scratch_file(), *together(spark, write_scratch_file)]
        assert all(path.exists() for path in scoped_paths)

    assert (
        existing_path.exists()
        and write_scratch_file().exists()
        and not any(path.exists() for path in scoped_paths)
    )


def test_cluster_requires_shared_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
