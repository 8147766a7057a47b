"""Updates are applied exactly once, regardless of what happens between runs. All test data is synthetic."""

from __future__ import annotations

import pytest

from rollcall import tables
from rollcall.plans import loading
from rollcall.sources.store import Store
from tests.awkward_data import write_csv_files
from tests.support import write_tables

HOUSEHOLD = {"folioviv": "0000000001", "foliohog": "1", "anio": 2024}
EARNER = HOUSEHOLD | {"numren": "01"}
DEPENDANT = HOUSEHOLD | {"numren": "02"}
INCOME_HEADER = "folioviv,foliohog,numren,clave,ing_tri"
TO_2018_PRICES = 100 / 133.543876114864


@pytest.fixture
def location(tmp_path) -> str:
    rows = {
        tables.DWELLINGS: [
            HOUSEHOLD | {"upm": "old", "factor": 5.0},
            HOUSEHOLD | {"anio": 2018},
        ],
        tables.HOUSEHOLDS: [HOUSEHOLD],
        tables.PERSONS: [EARNER, DEPENDANT],
        tables.INCOMES: [EARNER | {"clave": "P001", "ing_tri": 100.0}],
        tables.PERSONAL_EXPENSES: [DEPENDANT | {"gas_nm_tri": 40.0}],
        tables.CENSUS: [{"id_viv": "1", "id_persona": "1"}],
    }
    return write_tables(tmp_path / "store", rows)


@pytest.fixture
def raw(tmp_path) -> str:
    files = {
        "viviendas_2024.csv": ["folioviv,upm", "1,first", "1.0,last", "2,new"],
        "concentradohogar_2024.csv": ["folioviv,foliohog", "2,1", "3,1"],
        "ingresos_2024.csv": [
            INCOME_HEADER,
            "1,1,1,P001,100",
            "1,1,2,P040,7",
            "1,1,2,P040,7",
            "1,1,3,P001,9",
        ],
    }
    return write_csv_files(tmp_path / "raw", files)


@pytest.fixture
def whole_wave(tmp_path) -> str:
    files = {
        "viviendas_2024.csv": ["folioviv", "1"],
        "concentradohogar_2024.csv": ["folioviv,foliohog", "1,1"],
        "poblacion_2024.csv": ["folioviv,foliohog,numren", "1,1,1"],
        "ingresos_2024.csv": [INCOME_HEADER, "1,1,1,P001,5000"],
    }
    return write_csv_files(tmp_path / "wave", files)


def read_stored_rows(spark, location: str, table, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, Store(spark, location).read(table).select(*columns).collect()),
        key=str,
    )


def test_partial_load_uses_stored_parent_rows_and_leaves_other_tables_unchanged(
    spark, location, tmp_path
):
    other_tables = [
        table for table in tables.BASE_TABLES if table is not tables.INCOMES
    ]
    versions_before = Store(spark, location).versions(other_tables)
    raw_dir = write_csv_files(
        tmp_path / "one",
        {"ingresos_2024.csv": [INCOME_HEADER, "1,1,2,P001,1", "1,1,3,P001,2"]},
    )

    loading.load_money_records(spark, raw_dir, location)

    assert loading.load_census(spark, raw_dir, location).count() == 1
    assert read_stored_rows(spark, location, tables.INCOMES, "ing_tri") == [(1,)]
    assert Store(spark, location).versions(other_tables) == versions_before
