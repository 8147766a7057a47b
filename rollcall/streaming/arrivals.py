"""Read incoming files as a stream and run streaming queries against a store."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollcall.sources.files import HadoopFileSystem, escape_glob
from rollcall.sources.store import CatalogEntry, Store
from rollcall.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options. If `every` is set (e.g. '1 minute'), the stream polls for files until stopped."""

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Pace()

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_POLL_SECONDS = 1

_start_lock = threading.Lock()


def arrivals(spark: SparkSession, inbox: str, table: Table, pace: Pace) -> DataFrame:
    """Read a table from the inbox as a streaming DataFrame with its declared schema."""
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _MAX_FILE_AGE)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    name = f"{table.name}.parquet"
    # The file source requires a folder or a glob, so wrap a single file name in a glob pattern.
    pattern = (
        name if HadoopFileSystem(spark).is_folder(f"{inbox}/{name}") else f"{{{name}}}"
    )
    return reader.parquet(f"{escape_glob(str(inbox))}/{pattern}")


def run(
    writer: DataStreamWriter,
    store: Store,
    name: str,
    pace: Pace,
    settings: Mapping[str, str] | None = None,
    when_idle: Callable[[], None] | None = None,
) -> None:
    """Run a streaming query from its checkpoint in the store until it has caught up or is stopped.

    A query captures the session configuration at startup, so `settings` apply only to this query.
    `when_idle` is called periodically while a query with a processing-time trigger has no new data.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    with _start_lock, _override_settings(store.spark, settings or {}):
        query = (
            writer.option("checkpointLocation", _checkpoint_location(store, name))
            .trigger(**trigger)
            .start()
        )
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if when_idle and pace.every and not query.status["isDataAvailable"]:
                when_idle()
    finally:
        query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _checkpoint_location(store: Store, name: str) -> str:
    return f"{store.location}/_streams/{name}"


def can_resume(store: Store, name: str) -> bool:
    """Return whether a stream has a checkpoint. If not, it reprocesses all files and must not add to prior results."""
    return HadoopFileSystem(store.spark).exists(_checkpoint_location(store, name))


def init_stream_table(store: Store, empty_entry: CatalogEntry) -> None:
    """Publish an empty output table, unless it exists and the stream of the same name can resume from a checkpoint."""
    if not (store.has(empty_entry.name) and can_resume(store, empty_entry.name)):
        store.publish(empty_entry)


def exactly_once_sink(
    store: Store, name: str, stage: Callable[[DataFrame], Sequence[CatalogEntry]]
) -> Callable[[DataFrame, int], None]:
    """Build a `foreachBatch` sink that publishes the entries returned by `stage` exactly once per batch.

    The batch ID is recorded in the same commit on the table `name`, which must be among those staged.
    If Spark replays the batch after a restart, the sink finds that marker and skips it.
    """

    def sink(df: DataFrame, batch_id: int) -> None:
        marker = [f"batch {batch_id}"]
        if store.entry(name).applied != marker:
            store.publish(
                *(
                    replace(entry, applied=marker) if entry.name == name else entry
                    for entry in stage(df)
                )
            )

    return sink
