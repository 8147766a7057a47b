"""Run checkpointed pipeline stages over a corpus, so an interrupted run resumes after its last completed stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.jobs import read_table
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.scratch import scratch_scope
from rollcall.sources.store import Store

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The corpus tables that stages read.
_INPUT_TABLES = ("documents", "labels")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    location: str,
    target: str | None = None,
) -> DataFrame:
    """Run named stages on the `documents` at `location`, passing each stage's persisted output to the next.

    Each output is a table named after its stage in the `target` store, or in scratch space if none is given.
    A stage's intermediate data is released as soon as it completes. A stage is skipped if the target
    already has its output for the same input, so all stages rerun when the size or modification time of
    the documents or labels changes. Changes to a stage's code or config aren't detected: use a new target.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("Every stage needs a name of its own")
    store = Store.at(spark, target)
    docs = read_table(spark, location, "documents")
    input_version = _version(spark, location)
    for name, stage in stages:
        if store.is_current(name, input_version):
            log.info("Stage %s was finished by an earlier run", name)
        else:
            with scratch_scope(spark):
                store.publish(
                    store.stage(name, stage(spark, docs, location)).after(
                        *input_version
                    )
                )
        docs = store.read(name)
        input_version = store.entry(name).folders
        log.info("Stage %s left %d rows", name, docs.count())
    return docs


def _version(spark: SparkSession, location: str) -> list[str]:
    fs = HadoopFileSystem(spark)
    paths = (fs.absolute(f"{location}/{name}.parquet") for name in _INPUT_TABLES)
    return [f"{path} {fs.stamp(path)}" for path in paths if fs.exists(path)]
