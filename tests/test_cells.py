"""Tests for splitting and cleaning CSV text. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rollcall.functions import cells
from tests.support import evaluate


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\ñ#\t', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    assert (
        evaluate(
            spark,
            cells.split_cells(col("cell")),
            "cell string",
            buffer.getvalue().splitlines(),
        )
        == rows
    )


def test_split_keeps_trailing_empty_cells_and_handles_long_or_malformed_quoted_cells(
    spark,
):
    long_text = 'dijo "sí", ' * 20_000
    escaped = long_text.replace('"', '""')
    cases = {
        "a,,": ["a", "", ""],
        f'1,"{escaped}",2': ["1", long_text, "2"],
        ' "a,b" ,c': ["a,b", "c"],
        '5" de alto,"sin cerrar,x': ['5" de alto', '"sin cerrar', "x"],
    }

    assert evaluate(
        spark, cells.split_cells(col("cell")), "cell string", cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    "read, cases",
    [
        (
            cells.as_text,
            {
                "0012": "0012",
                "": None,
                "NA": None,
                "nan": None,
                "NaN": "NaN",
                "&": "&",
                None: None,
            },
        ),
        (
            cells.as_int,
            {
                "4": 4,
                "4.0": 4,
                "+4.": 4,
                "-007": -7,
                "1e2": 100,
                "150e-1": 15,
                ".0": 0,
                "2147483647": 2147483647,
            },
        ),
        (
            cells.as_int,
            dict.fromkeys(
                [
                    "",
                    "2.5",
                    "2147483648",
                    "1e400",
                    "nan",
                    "&",
                    "4d",
                    "0x4",
                    "4 4",
                    "\t4",
                    "-",
                    ".",
                    None,
                ]
            ),
        ),
        (cells.as_double, {"1250.50": 1250.5, ".5": 0.5, "-3E2": -300.0, "7": 7.0}),
        (
            cells.as_double,
            dict.fromkeys(
                [
                    "",
                    "1,250.50",
                    "$300",
                    "inf",
                    "Infinity",
                    "NaN",
                    "1e400",
                    "1f",
                    "0x1p3",
                    "e5",
                    None,
                ]
            ),
        ),
    ],
)
def test_casts_cells_to_target_type_or_null(spark, read, cases):
    assert evaluate(spark, read(col("cell")), "cell string", cases) == list(
        cases.values()
    )


def test_normalize_identifier_strips_decimals_and_zero_pads_without_truncating(spark):
    cases = {
        "1": "01",
        "1.0": "01",
        "123": "123",
        "7.5.1": "07",
        ".0": None,
        None: None,
    }

    assert evaluate(
        spark, cells.normalize_identifier(col("cell"), 2), "cell string", cases
    ) == list(cases.values())


def test_parse_header_normalizes_column_names():
    assert cells.parse_header('\N{BYTE ORDER MARK}"FolioViv", UPM ,"a,b"') == (
        "folioviv",
        "upm",
        "a,b",
    )
    assert cells.parse_header("") == ("",)
