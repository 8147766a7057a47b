"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.files import HadoopFileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Key of a thread-local Spark property, which Spark propagates to the threads it starts.
_SCOPE = "rollcall.scratch"

_application_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        HadoopFileSystem(spark).temporary_folder(f"file:{tempfile.gettempdir()}")
    )
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the enclosing `scratch_scope` or the application exits."""
    return f"{spark.sparkContext.getLocalProperty(_SCOPE) or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder and delete it on exit. Data materialized in it can't be read afterwards."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE)
    with HadoopFileSystem(spark).passing_folder(_application_folder(spark)) as folder:
        sc.setLocalProperty(_SCOPE, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


def _application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = HadoopFileSystem(spark).temporary_folder(
            parent
        )
    return _application_folders[cache_key]


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, enables column pruning in later
    reads, and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    location = scratch_location(spark, prefix)
    df.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(df.schema).parquet(escape_glob(location))
