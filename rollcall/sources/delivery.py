"""Read a delivery (the input CSV files for a load) as numbered lines of text.

A delivery is either a folder of files or the landing tables `raw_files` and `raw_lines`.
In both cases, survey files are named `<module>_<year>.csv`, the census is the largest CSV anywhere
under `censo_2020/`, and all other files are ignored.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, xxhash64

from rollcall.frames import create_local_dataframe
from rollcall.functions.cells import parse_header, is_blank
from rollcall.sources import csv_files
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.store import Store
from rollcall.tables import (
    BASE_TABLES,
    CENSUS,
    CENSUS_YEAR,
    RAW_FILES,
    RAW_LINES,
    WAVES,
    Table,
)

log = logging.getLogger(__name__)

# For folder deliveries, line_id = file_id * LINE_IDS_PER_FILE + line_number.
LINE_IDS_PER_FILE = 10**13


class _AvailableFile(NamedTuple):
    file_id: int
    header: str


@dataclass(frozen=True)
class DeliveredFile:
    """An input file with its target table, year and normalized column names."""

    file_id: int
    path: str
    table: Table
    anio: int
    header: tuple[str, ...]


@dataclass(frozen=True)
class Delivery:
    """The files found for `tables`, and their non-blank data lines: `line_id`, `file_id`, `line_text`."""

    location: str
    tables: tuple[Table, ...]
    files: tuple[DeliveredFile, ...]
    missing: tuple[tuple[Table, int], ...]
    lines: DataFrame

    def files_of(self, table: Table) -> list[DeliveredFile]:
        return [file for file in self.files if file.table is table]

    def manifest(self) -> DataFrame:
        """Return one row per expected file. `file_id` and `file_path` are null for missing files."""
        rows = [
            (file.table.name, file.anio, file.file_id, file.path) for file in self.files
        ]
        rows += [(table.name, anio, None, None) for table, anio in self.missing]
        schema = "table_name string, anio int, file_id bigint, file_path string"
        return create_local_dataframe(self.lines.sparkSession, rows, schema)

    def only(self, files: Collection[DeliveredFile]) -> Delivery:
        """Return a copy of the delivery filtered to the given files."""
        return replace(self, files=tuple(files), lines=data_lines(self.lines, files))

    def receipts(self) -> dict[DeliveredFile, str]:
        """Fingerprint each file by year, path and content, independent of the delivery's location and format."""

        def fingerprint(file: DeliveredFile) -> str:
            content = repr((file.path, file.header, self._digests.get(file.file_id)))
            return (
                f"{file.anio} file {hashlib.sha256(content.encode()).hexdigest()[:24]}"
            )

        return {file: fingerprint(file) for file in self.files}

    def lines_in(self, file: DeliveredFile) -> int:
        return self._digests.get(file.file_id, [0])[0]

    @cached_property
    def _digests(self) -> dict[int, list[int]]:
        """Line count and line hash sums per `file_id`. Hashes are summed in 24-bit chunks to avoid overflow."""
        hashed_df = self.lines.select("file_id", xxhash64("line_text").alias("hash"))
        sums = [
            expr(f"sum(shiftrightunsigned(hash, {shift}) & {2**24 - 1})")
            for shift in (0, 24, 48)
        ]
        return {
            file_id: digest
            for file_id, *digest in hashed_df.groupBy("file_id")
            .agg(count("*"), *sums)
            .collect()
        }


class Preview(NamedTuple):
    """A file's path within the delivery, size in bytes, header and first non-blank data lines."""

    path: str
    size: int
    header: str
    lines: list[str]


def read_delivery(
    spark: SparkSession,
    location: str,
    tables: Sequence[Table] = BASE_TABLES,
    waves: Sequence[int] = WAVES,
) -> Delivery:
    """Read the given tables and waves from a delivery, detecting whether it is a folder or landing tables."""
    reader = read_landed if Store(spark, location).has(RAW_FILES) else read_folder
    return reader(spark, str(location), tables, waves)


def read_folder(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table] = BASE_TABLES,
    waves: Sequence[int] = WAVES,
) -> Delivery:
    """Read a delivery from a folder of CSV files."""
    fs = HadoopFileSystem(spark)
    if not fs.is_folder(folder):
        raise FileNotFoundError(f"No delivery folder {folder}")
    expected = _survey_files(tables, waves)
    csvs = {}
    for entry in fs.listing(folder):
        if entry.name in expected and (
            csv := csv_files.describe_csv(fs, folder, entry.name, entry)
        ):
            csvs[folder_file_id(*expected[entry.name])] = csv
    census_file = find_census_file(spark, folder) if CENSUS in tables else None
    if census_file:
        csvs[folder_file_id(CENSUS, CENSUS_YEAR)] = census_file
    lines_df = csv_files.read_numbered_lines(spark, csvs).selectExpr(
        f"file_id * {LINE_IDS_PER_FILE} + line_number AS line_id",
        "file_id",
        "line_text",
    )
    available = {
        csv.path: _AvailableFile(file_id, csv.header) for file_id, csv in csvs.items()
    }
    return _build_delivery(
        folder, tables, waves, available, census_file and census_file.path, lines_df
    )


def folder_file_id(table: Table, anio: int) -> int:
    """Build the `file_id` for a file in a folder delivery: the table number followed by the year."""
    return (BASE_TABLES.index(table) + 1) * 10_000 + anio


def read_landed(
    spark: SparkSession,
    location: str,
    tables: Sequence[Table] = BASE_TABLES,
    waves: Sequence[int] = WAVES,
    census_path: str | None = None,
) -> Delivery:
    """Read a delivery from `raw_files` and `raw_lines`. `census_path` overrides selecting the census by size."""
    store = Store(spark, location)
    lines_df = store.read(RAW_LINES)
    available = _landed_files(store, _survey_files(tables, waves))
    if census_path and census_path not in available:
        raise FileNotFoundError(f"The delivery in {location} has no file {census_path}")
    if CENSUS in tables and not census_path:
        matches = _census_candidates(available)
        census_path = _largest_file(
            _landed_sizes(matches, lines_df)
            if len(matches) > 1
            else dict.fromkeys(matches, 0)
        )
    return _build_delivery(location, tables, waves, available, census_path, lines_df)


def preview_census(
    spark: SparkSession, location: str, num_lines: int
) -> Preview | None:
    """Preview the first `num_lines` lines of the census file `read_delivery` would select, or None if absent."""
    store = Store(spark, location)
    if not store.has(RAW_FILES):
        csv = find_census_file(spark, str(location))
        return csv and Preview(
            csv.path,
            csv.size,
            csv.header,
            csv_files.read_first_lines(spark, csv, num_lines),
        )
    lines_df = store.read(RAW_LINES)
    candidates = _census_candidates(_landed_files(store, []))
    sizes = _landed_sizes(candidates, lines_df)
    if not (path := _largest_file(sizes)):
        return None
    census_df = lines_df.filter(
        (col("file_id") == candidates[path].file_id) & ~is_blank(col("line_text"))
    )
    first_lines = [
        row.line_text for row in census_df.orderBy("line_id").take(num_lines)
    ]
    return Preview(path, sizes[path], candidates[path].header, first_lines)


def data_lines(lines_df: DataFrame, files: Iterable[DeliveredFile]) -> DataFrame:
    """Return the non-blank lines of the given files."""
    return lines_df.filter(
        col("file_id").isin([file.file_id for file in files])
        & ~is_blank(col("line_text"))
    )


def find_census_file(spark: SparkSession, folder: str) -> csv_files.CsvFile | None:
    """Return the largest CSV under the delivery's census folder; the others are catalogs and extracts."""
    candidates = {
        csv.path: csv
        for csv in csv_files.find_csv_files(
            HadoopFileSystem(spark), folder, CENSUS.name
        )
    }
    return candidates.get(
        _largest_file({path: csv.size for path, csv in candidates.items()})
    )


def _survey_files(
    tables: Sequence[Table], waves: Sequence[int]
) -> dict[str, tuple[Table, int]]:
    return {
        f"{table.module}_{wave}.csv": (table, wave)
        for table in tables
        if table.module
        for wave in waves
    }


def _largest_file(sizes: Mapping[str, int]) -> str | None:
    return min(sizes, key=lambda path: (-sizes[path], path), default=None)


def _build_delivery(
    location: str,
    tables: Sequence[Table],
    waves: Sequence[int],
    available: Mapping[str, _AvailableFile],
    census_path: str | None,
    lines_df: DataFrame,
) -> Delivery:
    """Match expected files against available files, logging a warning for each missing one."""
    expected = _survey_files(tables, waves) | (
        {census_path: (CENSUS, CENSUS_YEAR)} if CENSUS in tables else {}
    )
    found, missing = [], []
    for path, (table, anio) in expected.items():
        if path in available:
            file_id, header = available[path]
            found.append(
                DeliveredFile(file_id, path, table, anio, parse_header(header))
            )
        else:
            log.warning(
                "The delivery has no %s; going on without it",
                path or f"CSV file under {CENSUS.name}/",
            )
            missing.append((table, anio))
    return Delivery(
        location,
        tuple(tables),
        tuple(found),
        tuple(missing),
        data_lines(lines_df, found),
    )


def _landed_files(
    store: Store, survey_files: Iterable[str]
) -> dict[str, _AvailableFile]:
    path_col = col("file_path")
    files_df = store.read(RAW_FILES).filter(
        path_col.isin(list(survey_files)) | path_col.startswith(f"{CENSUS.name}/")
    )
    return {
        row.file_path: _AvailableFile(row.file_id, row.header_text)
        for row in files_df.collect()
    }


def _census_candidates(
    files: Mapping[str, _AvailableFile],
) -> dict[str, _AvailableFile]:
    return {
        path: files[path]
        for path in files
        if path.startswith(f"{CENSUS.name}/") and csv_files.is_csv(path)
    }


def _landed_sizes(
    files: Mapping[str, _AvailableFile], lines_df: DataFrame
) -> dict[str, int]:
    filtered_df = lines_df.filter(
        col("file_id").isin([file.file_id for file in files.values()])
    )
    data_bytes = dict(
        filtered_df.groupBy("file_id")
        .agg(F.sum(octet_length("line_text") + 1))
        .collect()
    )
    return {
        path: len(file.header.encode()) + 1 + data_bytes.get(file.file_id, 0)
        for path, file in files.items()
    }
