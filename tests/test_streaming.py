"""Streaming results match batch results regardless of arrival order, batch size and restarts."""

from __future__ import annotations

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rollcall import tables
from rollcall.sources.store import Store
from rollcall.streaming import aggregates, loading
from rollcall.streaming.arrivals import Pace
from tests.support import assert_same_rows, run_reference_query, stop_before_publishing

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)
PIECES = 3


class Inbox:
    """A source directory where static tables are copied in full and streamed tables arrive in shuffled chunks."""

    def __init__(self, source: str, folder: Path, streamed: list[tables.Table]):
        self.source = Path(source)
        self.folder = folder
        self.streamed = streamed
        folder.mkdir()
        for table in tables.ALL_TABLES:
            name = f"{table.name}.parquet"
            if table in streamed:
                (folder / name).mkdir()
            else:
                shutil.copy(self.source / name, folder)

    def deliver(self, *chunk_ids: int, of: int = PIECES) -> None:
        """Write each chunk to a staging file and rename it, so a running stream never reads a partial file."""
        for table in self.streamed:
            name = f"{table.name}.parquet"
            staging_path = self.folder / "draft"
            rows = pq.read_table(self.source / name)
            shuffled_indices = np.random.default_rng(0).permutation(rows.num_rows)
            for chunk_id in chunk_ids:
                pq.write_table(rows.take(shuffled_indices[chunk_id::of]), staging_path)
                staging_path.rename(self.folder / name / f"{chunk_id}.parquet")


def delete_last_commit(target: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = {path.parent for path in target.glob("_streams/*/commits/[0-9]*")}
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def test_load_recovers_from_mid_batch_failure(spark, awkward, tmp_path):
    inbox = Inbox(awkward, tmp_path / "inbox", [tables.RAW_LINES])
    target = tmp_path / "store"
    inbox.deliver(2)
    loading.stream_load_survey(spark, inbox.folder, target)
    inbox.deliver(0, 1)

    with stop_before_publishing():
        loading.stream_load_survey(spark, inbox.folder, target)
    loading.stream_load_survey(spark, inbox.folder, target)

    store = Store(spark, target)
    for table, query_name in zip(
        tables.PERSONS.lineage,
        ["loaded_dwellings", "loaded_households", "loaded_persons"],
    ):
        assert_same_rows(store.read(table), run_reference_query(awkward, query_name))
    expected_rejects = (
        run_reference_query(awkward, "rejected_lines")
        .to_pandas()
        .query("table_name in ('viviendas', 'hogares', 'poblacion')")
    )
    assert_same_rows(
        store.read(f"{loading.SURVEY_LOAD}_quarantine").select(
            *expected_rejects.columns
        ),
        expected_rejects.to_dict("records"),
    )


def test_correct_census_file_loads_when_another_arrives_first(spark, awkward, tmp_path):
    inbox = Inbox(awkward, tmp_path / "inbox", [tables.RAW_LINES])
    target = tmp_path / "store"
    path = run_reference_query(awkward, "census_file_preview")["file_path"][0].as_py()
    file_id = pq.read_table(f"{awkward}/raw_files.parquet").filter(
        pc.field("file_path") == path
    )["file_id"][0]
    lines = pq.read_table(f"{awkward}/raw_lines.parquet")
    is_census_file = pc.field("file_id") == file_id

    pq.write_table(
        lines.filter(~is_census_file),
        inbox.folder / "raw_lines.parquet" / "others.parquet",
    )
    assert not loading.stream_load_census(spark, inbox.folder, target).isEmpty()
    assert loading.stream_load_census(
        spark, inbox.folder, target, census_file=path
    ).isEmpty()
    assert not loading.stream_load_census(spark, inbox.folder, target).isEmpty()

    pq.write_table(
        lines.filter(is_census_file),
        inbox.folder / "raw_lines.parquet" / "real.parquet",
    )
    assert_same_rows(
        loading.stream_load_census(spark, inbox.folder, target),
        run_reference_query(awkward, "loaded_census_lines"),
    )
    with pytest.raises(ValueError, match="census_file"):
        loading.stream_load_census(spark, inbox.folder, target, Pace(every="1 second"))


def test_many_micro_batches_limit_write_amplification_and_clean_up_checkpoints(
    spark, typical, tmp_path
):
    inbox = Inbox(typical, tmp_path / "inbox", [tables.RAW_LINES])
    target = tmp_path / "store"
    inbox.deliver(*range(16), of=16)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))

    result = loading.stream_load_census(spark, inbox.folder, target, ONE_FILE_AT_A_TIME)

    assert_same_rows(result, run_reference_query(typical, "loaded_census_lines"))
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in target.glob("censo_2020/*/*.parquet")
    )
    assert rows_written < 2 * result.count()
    assert set(checkpoint_dir.glob("*/*")) == existing_checkpoints


def test_continuous_load_publishes_pending_rows_when_idle(spark, awkward, tmp_path):
    inbox = Inbox(awkward, tmp_path / "inbox", [tables.RAW_LINES])
    target = tmp_path / "store"
    inbox.deliver(0, 1, of=2)
    path = run_reference_query(awkward, "census_file_preview")["file_path"][0]
    expected = run_reference_query(awkward, "loaded_census_lines")

    def is_caught_up() -> bool:
        store = Store(spark, target)
        table_names = [
            f"{loading.CENSUS_LOAD}_{suffix}" for suffix in ("lines", "unsettled")
        ]
        return store.has(table_names[0]) and [
            len(store.entry(name).folders) for name in table_names
        ] == [2, 0]

    with ThreadPoolExecutor(1) as pool:
        pace = Pace(1, "1 second")
        deadline = time.monotonic() + 180
        future = pool.submit(
            loading.stream_load_census, spark, inbox.folder, target, pace, path.as_py()
        )
        while not (future.done() or is_caught_up() or time.monotonic() > deadline):
            time.sleep(0.5)
        snapshot = Store(spark, target)
        for query in spark.streams.active:
            query.stop()

    assert_same_rows(future.result(), expected)
    assert_same_rows(snapshot.read(tables.CENSUS.name), expected)


def test_late_file_with_old_timestamp_is_processed(spark, awkward, tmp_path):
    inbox = Inbox(awkward, tmp_path / "inbox", [tables.CENSUS])
    target = tmp_path / "store"
    inbox.deliver(0, 1)
    aggregates.stream_state_indicators(spark, inbox.folder, target)

    inbox.deliver(2)
    os.utime(inbox.folder / "censo_2020.parquet" / "2.parquet", (1e9, 1e9))
    result = aggregates.stream_state_indicators(spark, inbox.folder, target)

    assert_same_rows(
        result, run_reference_query(awkward, "state_indicators_with_persons")
    )


def test_continuous_stream_publishes_while_running(spark, awkward, tmp_path):
    inbox = Inbox(awkward, tmp_path / "inbox", [tables.CENSUS])
    target = tmp_path / "store"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            aggregates.stream_state_indicators,
            spark,
            inbox.folder,
            target,
            Pace(every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            inbox.deliver(*range(PIECES))
            query.processAllAvailable()
            published_df = Store(spark, target).read(aggregates.STATE_INDICATORS)
        finally:
            query.stop()

    assert_same_rows(
        published_df, run_reference_query(awkward, "state_indicators_with_persons")
    )
    assert_same_rows(future.result(), published_df)
