"""Tests for loading CSV folders from disk. All file contents are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pandas as pd
import pytest

from rollcall import tables
from rollcall.plans import loading, models, study
from rollcall.plans.attendance import REPORT
from rollcall.plans.bookkeeping import QUARANTINE
from rollcall.sources.delivery import LINE_IDS_PER_FILE, find_census_file, read_folder
from rollcall.sources.store import Store
from tests.awkward_data import delivery_files, write_csv_files
from tests.support import (
    assert_same_rows,
    run_reference_query,
    records,
    stop_before_publishing,
    write_tables,
)


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> str:
    """Write CSV files for the same delivery that the ``awkward`` fixture holds in its landing tables."""
    return write_csv_files(tmp_path_factory.mktemp("raw"), delivery_files())


def test_interrupted_load_publishes_nothing_and_rerun_loads_exactly_once(
    spark, raw, awkward, tmp_path, caplog
):
    with stop_before_publishing():
        loading.load_all_files(spark, raw, tmp_path)
    assert not Store(spark, tmp_path).has(tables.DWELLINGS)

    loading.load_money_records(spark, raw, tmp_path)
    report_df = loading.load_all_files(spark, raw, tmp_path)

    store = Store(spark, tmp_path)
    assert "gastospersona_2018.csv" in caplog.text
    assert_same_rows(report_df, run_reference_query(awkward, "load_report"))
    assert_same_rows(
        store.read(tables.PERSONS), run_reference_query(awkward, "loaded_persons")
    )
    assert_same_rows(
        store.read(tables.CENSUS), run_reference_query(awkward, "loaded_census")
    )
    quarantine_df = store.read(QUARANTINE)
    files = delivery_files()
    compared_columns = ["file_path", "table_name", "reason", "line_text"]
    assert_same_rows(
        quarantine_df.select(compared_columns),
        run_reference_query(awkward, "rejected_lines").select(compared_columns),
    )
    assert all(
        files[row.file_path][row.line_id % LINE_IDS_PER_FILE - 1] == row.line_text
        for row in quarantine_df.collect()
    )


def test_overlapping_incremental_loads_match_full_load(spark, raw, awkward, tmp_path):
    def write_partial_delivery(*prefixes: str) -> str:
        files = {
            path: lines
            for path, lines in delivery_files().items()
            if path.startswith(prefixes)
        }
        return write_csv_files(tmp_path / prefixes[0], files)

    folders = [
        write_partial_delivery("viviendas", "concentradohogar", "poblacion"),
        write_partial_delivery("ingresos"),
        raw,
    ]
    reports = pd.concat(
        loading.load_incremental(spark, folder, tmp_path / "store").toPandas()
        for folder in folders
    )

    reports_by_file = reports.groupby(["table_name", "anio"])
    full_report = run_reference_query(awkward, "load_report").to_pandas()
    full_report = full_report.set_index(["table_name", "anio"]).sort_index()
    assert reports_by_file.status.agg(list)["ingresos", 2024] == [
        "missing",
        "loaded",
        "already_loaded",
    ]
    assert list(reports_by_file.rows_added.sum()) == list(full_report.rows_loaded)
    assert list(reports_by_file.rows_rejected.sum()) == list(full_report.rows_rejected)
    assert list(reports_by_file.rows_added.cumsum()) == list(reports.rows_stored)
    assert list(reports_by_file.rows_rejected.cumsum()) == list(
        reports.lines_quarantined
    )
    assert_same_rows(
        Store(spark, tmp_path / "store").read(tables.PERSONS),
        run_reference_query(awkward, "loaded_persons"),
    )


def test_money_record_line_ids_encode_source_line_numbers(spark, raw, awkward):
    loaded = loading.load_money_records(spark, raw).toArrow()
    files = delivery_files()

    assert_same_rows(
        loaded.drop_columns("line_id"),
        run_reference_query(awkward, "loaded_money_records").drop_columns("line_id"),
    )
    income_rows = [row for row in records(loaded) if row["table_name"] == "ingresos"]
    source_lines = [
        files[f"ingresos_{row['anio']}.csv"][row["line_id"] % LINE_IDS_PER_FILE - 1]
        for row in income_rows
    ]
    assert income_rows and all(
        row["folioviv"].lstrip("0") in line
        for row, line in zip(income_rows, source_lines)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_correct_across_input_splits_and_part_files(
    spark, configure, tmp_path, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        (
            ""
            if number % 17 == 0
            else f"{number},{'ñ' * (number % 23 if number != 50 else 900)}"
        )
        for number in range(2, 402)
    ]
    files = {"viviendas_2018.csv": lines} | {
        f"viviendas_2024.csv/part-{i:05d}": lines[i : i + 150]
        for i in range(0, 400, 150)
    }
    (tmp_path / "viviendas_2024.csv").mkdir()
    for path, file_lines in files.items():
        (tmp_path / path).write_bytes(
            line_end.join(["folioviv,notas", *file_lines]).encode()
        )

    delivery = read_folder(spark, str(tmp_path), [tables.DWELLINGS])

    numbered_lines = sorted(
        (row.line_id % LINE_IDS_PER_FILE, row.line_text)
        for row in delivery.lines.collect()
    )
    assert numbered_lines == sorted(
        [(number, line) for number, line in enumerate(lines, start=2) if line] * 2
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    part_files = {
        "viviendas_2018.csv/part-0": ["folioviv,upm", "1,7"],
        "viviendas_2018.csv/part-1": ["upm,folioviv", "7,2"],
    }

    with pytest.raises(ValueError, match="viviendas_2018.csv"):
        read_folder(spark, write_csv_files(tmp_path, part_files), [tables.DWELLINGS])


def test_load_tolerates_empty_file_and_latin_1_text(spark, tmp_path):
    (tmp_path / "viviendas_2018.csv").write_bytes(
        "folioviv,descripción,factor\n7,cabaña,12\n".encode("latin-1")
    )
    (tmp_path / "viviendas_2024.csv").touch()

    loaded_df = loading.load_dwellings(spark, tmp_path)

    assert loaded_df.select("folioviv", "anio", "factor").collect() == [
        ("0000000007", 2018, 12)
    ]


def test_spark_csv_output_round_trips(spark, tiny, tmp_path):
    census_df = Store(spark, tiny).read(tables.CENSUS)
    census_df.repartition(3).write.csv(
        str(tmp_path / "censo_2020" / "personas.csv"), header=True
    )

    assert_same_rows(loading.load_census(spark, tmp_path), census_df)


def test_census_preview(spark, raw, awkward, caplog):
    assert_same_rows(
        loading.inspect_census_file(spark, raw),
        run_reference_query(awkward, "census_file_preview"),
    )
    assert "lacks the columns sittra" in caplog.text


def test_find_census_file_breaks_size_ties_by_path(spark, tmp_path):
    files = {
        f"censo_2020/{name}": ["id_viv", "1"] for name in ("b.csv", "a/z.Csv", "c.csv")
    } | {"grande.csv": ["x" * 99]}

    assert (
        find_census_file(spark, write_csv_files(tmp_path, files)).path
        == "censo_2020/a/z.Csv"
    )


def test_missing_census_file_returns_no_rows_and_logs_warning(spark, tmp_path, caplog):
    assert loading.inspect_census_file(spark, tmp_path).isEmpty()
    assert loading.load_census(spark, tmp_path).isEmpty()
    assert caplog.text.count("CSV file under") == 2


def test_missing_source_folder_raises_instead_of_emptying_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.load_all_files(spark, tmp_path / "no such folder", tmp_path / "store")


def test_interrupted_study_resumes_from_loaded_tables(spark, raw, awkward, tmp_path):
    with patch.object(study, "together", side_effect=OSError("stopped")), pytest.raises(
        OSError, match="stopped"
    ):
        study.study_from_raw_files(
            spark, raw, tmp_path / "study", school_supply=awkward
        )
    persons_entry = Store(spark, tmp_path / "study").entry(tables.PERSONS)

    summary_df = study.study_from_raw_files(
        spark, raw, tmp_path / "study", school_supply=awkward
    )

    store = Store(spark, tmp_path / "study")
    assert store.entry(tables.PERSONS) == persons_entry
    rows_by_table = {
        table: records(store.read(table))
        for table in (*tables.BASE_TABLES, tables.SCHOOL_SUPPLY)
    }
    copy_location = write_tables(tmp_path / "copy", rows_by_table)
    assert (
        len(rows_by_table[tables.PERSONS])
        == run_reference_query(awkward, "loaded_persons").num_rows
    )
    assert_same_rows(summary_df, run_reference_query(copy_location, "study_summary"))
    assert_same_rows(
        store.read(REPORT), run_reference_query(copy_location, "attendance_report")
    )
    assert store.read(models.MODEL_STATUS).count() == 4
    assert (
        sum(row.n_rows for row in store.read(models.FIT_STATISTICS).collect())
        == run_reference_query(copy_location, "model_samples").num_rows
    )
