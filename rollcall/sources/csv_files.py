"""Find CSV files in a folder, and read them in parallel as numbered lines of text.

A large CSV may be a folder of `part-*` files that each start with the header, as written by Spark.
Such a folder is treated as a single logical file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, length, make_valid_utf8, zeroifnull

from rollcall.frames import materialize_if_small, create_local_dataframe, union_all
from rollcall.functions.cells import BYTE_ORDER_MARK
from rollcall.sources.files import HadoopFileSystem, FileStatus, is_hidden, escape_glob
from rollcall.sources.scratch import materialize

_SPLIT_KEY = ["file_id", "piece", "split_start"]

# An input split holds up to 128 MB of text, so a million splits cover more than 100 TB.
_BROADCAST_SPLIT_LIMIT = 1_000_000


@dataclass(frozen=True)
class CsvFile:
    """Metadata for a logical CSV file: relative path, header line, part file paths and size in bytes."""

    path: str
    header: str
    pieces: tuple[str, ...]
    size: int


def is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


def describe_csv(
    fs: HadoopFileSystem, folder: str, path: str, entry: FileStatus
) -> CsvFile | None:
    """Return metadata for the CSV at `path` under `folder`, or None if it is a folder with no non-empty part files."""
    location = f"{folder}/{path}"
    sizes = {location: entry.size}
    if entry.is_folder:
        parts = (
            part
            for part in fs.listing(location)
            if part.name.startswith("part-") and not part.is_folder
        )
        sizes = {f"{location}/{part.name}": part.size for part in parts if part.size}
    if not sizes:
        return None
    part_paths = tuple(sorted(sizes, key=lambda part_path: (len(part_path), part_path)))
    header = next(fs.lines(part_paths[0]), "")
    duplicate_header_bytes = (len(part_paths) - 1) * (len(header.encode()) + 1)
    return CsvFile(
        path, header, part_paths, sum(sizes.values()) - duplicate_header_bytes
    )


def find_csv_files(
    fs: HadoopFileSystem, folder: str, subfolder: str
) -> Iterator[CsvFile]:
    """Recursively yield every CSV under `folder/subfolder`."""
    for entry in fs.listing(f"{folder}/{subfolder}"):
        path = f"{subfolder}/{entry.name}"
        if is_csv(path) and (csv := describe_csv(fs, folder, path, entry)):
            yield csv
        elif entry.is_folder:
            yield from find_csv_files(fs, folder, path)


def read_first_lines(spark: SparkSession, csv: CsvFile, count: int) -> list[str]:
    """Return the first `count` non-blank data lines without reading the rest of the file."""
    fs = HadoopFileSystem(spark)
    lines = (
        line
        for part_path in csv.pieces
        for line in islice(fs.lines(part_path), 1, None)
        if line.strip(" ")
    )
    return list(islice(lines, count))


def read_numbered_lines(
    spark: SparkSession, csvs_by_id: Mapping[int, CsvFile]
) -> DataFrame:
    """Read the files' data lines as `file_id`, `line_number` (the header is line 1) and `line_text`.

    A line number is the line's position in its input split plus the line count of the file's preceding splits.
    The text is materialized first, because a second read could be split differently if executors are added or removed.
    """
    if not csvs_by_id:
        return create_local_dataframe(
            spark, [], "file_id bigint, line_number bigint, line_text string"
        )
    scans = union_all(_scan(spark, file_id, csv) for file_id, csv in csvs_by_id.items())
    raw_lines = materialize(scans, "landed", partition_by=["file_id"])
    splits = _split_offsets(raw_lines)
    broadcastable_splits = materialize_if_small(splits, _BROADCAST_SPLIT_LIMIT)
    if (
        header_mismatch := (broadcastable_splits or splits)
        .filter("split_start = 0 AND NOT starts_with_header")
        .first()
    ):
        raise ValueError(
            f"The pieces of {csvs_by_id[header_mismatch.file_id].path} differ in their header: see {header_mismatch.piece}"
        )
    return (
        raw_lines.join(
            broadcast(broadcastable_splits) if broadcastable_splits else splits,
            _SPLIT_KEY,
        )
        .filter("position >= data_start")
        .selectExpr(
            "file_id",
            "2 + lines_before + position - data_start AS line_number",
            "line_text",
        )
    )


def _split_offsets(raw_lines: DataFrame) -> DataFrame:
    """Compute the position of each split's first data line and the number of preceding data lines in its file."""
    header_lines = "int(split_start = 0)"
    splits = raw_lines.groupBy(_SPLIT_KEY).agg(
        expr(f"min(position) + {header_lines} AS data_start"),
        expr(f"count(*) - {header_lines} AS data_lines"),
        expr("min_by(is_header, position) AS starts_with_header"),
    )
    file_window = Window.partitionBy("file_id").orderBy(
        length("piece"), "piece", "split_start"
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn(
        "lines_before", zeroifnull(F.sum("data_lines").over(preceding_window))
    )


def _scan(spark: SparkSession, file_id: int, csv: CsvFile) -> DataFrame:
    if is_hidden(csv.pieces[0]):
        raise ValueError(f"Spark would skip {csv.path} as a hidden file; rename it")
    return spark.read.text([escape_glob(part_path) for part_path in csv.pieces]).select(
        expr(f"{file_id}L AS file_id"),
        expr("_metadata.file_name AS piece"),
        expr("_metadata.file_block_start AS split_start"),
        expr("monotonically_increasing_id() AS position"),
        expr("value AS line_text"),
        (make_valid_utf8("value") == csv.header.removeprefix(BYTE_ORDER_MARK)).alias(
            "is_header"
        ),
    )
