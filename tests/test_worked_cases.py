"""Check job output against hand-calculated results for a synthetic two-household dataset."""

from __future__ import annotations

import math

import pytest

from rollcall import tables
from rollcall.plans import census, quality
from tests.awkward_data import write_csv_files
from tests.support import write_tables

# The 2018 household weights are 10 (urban) and 30 (rural). In 2024 the rural ID is reused for a student living alone.
URBAN_HOUSEHOLD = {"folioviv": "0000000001", "foliohog": "1", "anio": 2018}
RURAL_HOUSEHOLD = URBAN_HOUSEHOLD | {"folioviv": "0000000002"}
RURAL_HOUSEHOLD_2024 = RURAL_HOUSEHOLD | {"anio": 2024}

DWELLING_DEFAULTS = {"ubica_geo": "09002", "est_dis": "s"}
HEAD = {
    "numren": "01",
    "parentesco": 101,
    "edad": 45,
    "asis_esc": 2,
    "nivelaprob": 4,
    "gradoaprob": 3,
}
GIRL = {
    "numren": "02",
    "parentesco": 301,
    "sexo": 2,
    "edad": 16,
    "asis_esc": 1,
    "tipoesc": 1,
}
SON = {
    "numren": "03",
    "parentesco": 301,
    "sexo": 1,
    "edad": 20,
    "asis_esc": 2,
    "gradoaprob": 3,
}
RESIDENT = {"id_viv": "1", "ent": "09", "cobertura": 1, "asisten": 3, "factor": 1.0}

EXAMPLE_TABLES = {
    tables.DWELLINGS: [
        URBAN_HOUSEHOLD
        | DWELLING_DEFAULTS
        | {"tam_loc": "1", "upm": "u1", "factor": 10.0},
        RURAL_HOUSEHOLD
        | DWELLING_DEFAULTS
        | {"tam_loc": "4", "upm": "u2", "factor": 20.0},
        RURAL_HOUSEHOLD_2024 | DWELLING_DEFAULTS | {"tam_loc": "4", "upm": "u2"},
    ],
    tables.HOUSEHOLDS: [
        URBAN_HOUSEHOLD
        | {"factor": 10.0, "ing_cor": 900.0, "tot_integ": 3, "est_socio": 1},
        RURAL_HOUSEHOLD
        | {"factor": 30.0, "ing_cor": 100.0, "tot_integ": 5, "est_socio": 1},
        RURAL_HOUSEHOLD_2024 | {"factor": 5.0, "ing_cor": 0.0, "tot_integ": 1},
    ],
    tables.PERSONS: [
        URBAN_HOUSEHOLD | HEAD | {"sexo": 1},
        URBAN_HOUSEHOLD
        | GIRL
        | {"tiene_b": 1, "otorg_b": "1", "trabajo_mp": 2, "hor_1": 2, "min_1": 30},
        URBAN_HOUSEHOLD | SON | {"nivelaprob": 4, "no_asisb": "01", "trabajo_mp": 1},
        RURAL_HOUSEHOLD | HEAD | {"sexo": 2},
        RURAL_HOUSEHOLD | GIRL | {"tiene_b": 2, "trabajo_mp": 1},
        RURAL_HOUSEHOLD | SON | {"nivelaprob": 3, "no_asisb": "02", "trabajo_mp": 2},
        RURAL_HOUSEHOLD
        | GIRL
        | {
            "numren": "04",
            "asis_esc": 2,
            "nivelaprob": 3,
            "gradoaprob": 3,
            "no_asisb": " ",
        },
        RURAL_HOUSEHOLD_2024 | GIRL | {"parentesco": 101},
    ],
    tables.INCOMES: [
        URBAN_HOUSEHOLD | HEAD | {"clave": "P001", "ing_tri": 600.0},
        *[URBAN_HOUSEHOLD | SON | {"clave": "P001", "ing_tri": 150.0}] * 2,
        RURAL_HOUSEHOLD | HEAD | {"clave": "P040", "ing_tri": 400.0},
        RURAL_HOUSEHOLD | {"numren": "04", "clave": "P001", "ing_tri": 120.0},
        RURAL_HOUSEHOLD
        | HEAD
        | {"folioviv": "0000000009", "clave": "P001", "ing_tri": 7.0},
    ],
    tables.PERSONAL_EXPENSES: [URBAN_HOUSEHOLD | GIRL | {"gas_nm_tri": 50.0}],
    tables.HOUSEHOLD_EXPENSES: [
        URBAN_HOUSEHOLD | {"clave": "R008", "gasto_tri": 30.0},
        URBAN_HOUSEHOLD | {"clave": "a001", "gasto_tri": 60.0, "gas_nm_tri": 10.0},
        RURAL_HOUSEHOLD | {"clave": "A002", "gasto_tri": 100.0},
        RURAL_HOUSEHOLD_2024 | {"clave": "R010"},
    ],
    tables.CENSUS: [
        RESIDENT
        | {
            "id_persona": "0",
            "edad": 40,
            "nivacad": 12,
            "escolari": 4,
            "ingtrmen": 9000.0,
        },
        RESIDENT | {"id_persona": "1", "edad": 16, "asisten": 1, "factor": 60.0},
        RESIDENT | {"id_persona": "2", "edad": 16, "id_viv": "2", "factor": 40.0},
        RESIDENT | {"id_persona": "3", "edad": 20, "ingtrmen": 100.0},
        RESIDENT | {"id_persona": "4", "edad": 20, "ingtrmen": 300.0, "factor": 3.0},
    ],
}

EARLY, TEENS = "anio = 2018", "cohort = '15-17'"


def test_quality_checks_count_nulls_and_duplicate_keys(spark, tmp_path):
    rows = {
        tables.DWELLINGS: [
            URBAN_HOUSEHOLD,
            URBAN_HOUSEHOLD | {"upm": "other"},
            URBAN_HOUSEHOLD,
            RURAL_HOUSEHOLD,
            RURAL_HOUSEHOLD,
            RURAL_HOUSEHOLD_2024,
        ],
        tables.PERSONS: [URBAN_HOUSEHOLD, RURAL_HOUSEHOLD, URBAN_HOUSEHOLD | HEAD],
        tables.INCOMES: [URBAN_HOUSEHOLD | HEAD | {"anio": None}],
    }
    location = write_tables(tmp_path, rows)

    null_counts_df = quality.check_not_null(spark, location).filter("null_rows > 0")
    key_counts_df = quality.check_unique_key(spark, location).filter("row_count > 0")

    assert sorted(
        null_counts_df.select(
            "table_name", "column_name", "null_rows", "row_count"
        ).collect()
    ) == [
        ("ingresos", "anio", 1, 1),
        ("ingresos", "clave", 1, 1),
        ("poblacion", "numren", 2, 3),
    ]
    assert sorted(key_counts_df.collect()) == [
        ("poblacion", 3, 3, 0, 1),
        ("viviendas", 6, 3, 2, 3),
    ]


def test_file_checks_profile_columns_and_distinguish_duplicates_from_conflicts(
    spark, tmp_path
):
    lines = ["FOLIOVIV,factor,notas", "1,5", "1.0,5.0,again", "2,7", "2,&", ",NA"]
    raw_dir = write_csv_files(tmp_path, {"viviendas_2018.csv": lines})

    column_profile_df = quality.check_file_columns(spark, raw_dir).filter(
        "column_name IN ('folioviv', 'factor', 'upm', 'notas')"
    )
    duplicate_keys_df = quality.check_repeated_keys(spark, raw_dir).select(
        "key_text", "line_count", "versions"
    )

    assert sorted(column_profile_df.drop("file_path", "line_count").collect()) == [
        ("factor", "present", 2, 1, 0),
        ("folioviv", "present", 1, 0, 1),
        ("notas", "extra", None, None, 0),
        ("upm", "absent", 5, 0, 0),
    ]
    assert sorted(duplicate_keys_df.collect()) == [
        ("0000000001|2018", 2, 1),
        ("0000000002|2018", 2, 2),
    ]
