"""Tests that derived tables reflect changes to the base tables. All file contents are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from rollcall import tables
from rollcall.operators import samples
from rollcall.plans import models
from rollcall.sources.store import Store
from tests.awkward_data import write_csv_files
from tests.support import assert_same_rows, write_tables

HOUSEHOLD = {"folioviv": "0000000001", "foliohog": "1", "anio": 2018}
OTHER_HOUSEHOLD = HOUSEHOLD | {"folioviv": "0000000002"}
SCHOOL_LEAVER = {
    "numren": "01",
    "edad": 16,
    "asis_esc": 2,
    "nivelaprob": 3,
    "gradoaprob": 3,
}

ROWS = {
    tables.DWELLINGS: [
        HOUSEHOLD | {"ubica_geo": "09002"},
        OTHER_HOUSEHOLD | {"ubica_geo": "15001"},
    ],
    tables.HOUSEHOLDS: [HOUSEHOLD | {"factor": 1.0}, OTHER_HOUSEHOLD | {"factor": 1.0}],
    tables.PERSONS: [
        HOUSEHOLD | SCHOOL_LEAVER,
        HOUSEHOLD | {"numren": "02", "asis_esc": 1},
        OTHER_HOUSEHOLD | SCHOOL_LEAVER,
        OTHER_HOUSEHOLD | {"foliohog": "2", "numren": "01", "asis_esc": 1},
    ],
}


@pytest.fixture
def location(tmp_path) -> str:
    return write_tables(tmp_path / "store", ROWS)


@pytest.fixture
def raw(tmp_path) -> str:
    files = {
        "concentradohogar_2018.csv": ["folioviv,foliohog,factor", "2,2,1"],
        "ingresos_2018.csv": [
            "folioviv,foliohog,numren,clave,ing_tri",
            "1,1,1,P001,100",
        ],
    }
    return write_csv_files(tmp_path / "raw", files)


def test_downstream_jobs_reuse_stored_estimation_until_inputs_change(
    spark, typical, tmp_path
):
    store = Store(spark, typical).writing_to(tmp_path)
    models.write_models(store, store)
    stored_df = store.read(models.FIT_STATISTICS)

    with patch.object(samples, "trimmed_rows", side_effect=OSError("sampled again")):
        refitted_df = models.probit_fit_statistics(spark, tmp_path)
        assert_same_rows(
            refitted_df.drop("iterations"), stored_df.drop("iterations"), 1e-6
        )
        assert {row.iterations for row in refitted_df.collect()} == {2}

        store.save({tables.SCHOOL_SUPPLY: store.read(tables.SCHOOL_SUPPLY).limit(60)})
        with pytest.raises(OSError, match="sampled again"):
            models.probit_fit_statistics(spark, tmp_path)
