"""Table definitions: schemas, required columns, primary keys and parent tables.

Column names match the public microdata. Identifiers and most codes are strings, because
their leading zeros are significant.
"""

from __future__ import annotations

from dataclasses import dataclass, field

WAVES = (2018, 2024)
CENSUS_YEAR = 2020

DWELLING_KEY = ["folioviv", "anio"]
HOUSEHOLD_KEY = ["folioviv", "foliohog", "anio"]
PERSON_KEY = ["folioviv", "foliohog", "numren", "anio"]
CENSUS_KEY = ["id_viv", "id_persona"]

# Identifier columns and their zero-padded widths (0 means no padding).
IDENTIFIER_WIDTHS = {
    "folioviv": 10,
    "foliohog": 0,
    "numren": 2,
    "id_viv": 0,
    "id_persona": 0,
    "ent": 2,
}

# The time-use activities, and the difficulty items of the 2024 questionnaire.
ACTIVITIES = (1, 2, 3, 4, 5, 6, 7)
DIFFICULTY_ITEMS = (
    "disc_ver",
    "disc_oir",
    "disc_brazo",
    "disc_camin",
    "disc_apren",
    "disc_vest",
    "disc_habla",
    "disc_acti",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `module` is the survey module name used in its source file names."""

    name: str
    schema: str
    required: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    parent: Table | None = None
    module: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column names to data types, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def years(self) -> tuple[int, ...]:
        """The years that a delivery is expected to cover."""
        return WAVES if self.module else (CENSUS_YEAR,)

    @property
    def lineage(self) -> tuple[Table, ...]:
        """The table's ancestors, root first, followed by the table itself."""
        return (*self.parent.lineage, self) if self.parent else (self,)


DWELLINGS = Table(
    name="viviendas",
    schema=(
        "folioviv string, anio int, ubica_geo string, entidad string, tam_loc string, est_dis string, "
        "upm string, factor double"
    ),
    required=DWELLING_KEY,
    key=DWELLING_KEY,
    module="viviendas",
)

HOUSEHOLDS = Table(
    name="hogares",
    schema=(
        "folioviv string, foliohog string, anio int, ing_cor double, tot_integ int, educa_jefe string, "
        "factor double, est_socio int"
    ),
    required=HOUSEHOLD_KEY,
    key=HOUSEHOLD_KEY,
    parent=DWELLINGS,
    module="concentradohogar",
)

PERSONS = Table(
    name="poblacion",
    schema=", ".join(
        [
            "folioviv string, foliohog string, numren string, anio int",
            "parentesco int, sexo int, edad int, etnia int, hablaind int, edo_conyug int",
            "asis_esc int, nivelaprob int, gradoaprob int, tipoesc int, tiene_b int",
            "otorg_b string, no_asisb string, trabajo_mp int",
            *(f"hor_{activity} int, min_{activity} int" for activity in ACTIVITIES),
            "disc1 int",
            *(f"{item} string" for item in DIFFICULTY_ITEMS),
        ]
    ),
    required=PERSON_KEY,
    key=PERSON_KEY,
    parent=HOUSEHOLDS,
    module="poblacion",
)

INCOMES = Table(
    name="ingresos",
    schema="folioviv string, foliohog string, numren string, anio int, clave string, ing_tri double",
    required=[*PERSON_KEY, "clave"],
    parent=PERSONS,
    module="ingresos",
)

PERSONAL_EXPENSES = Table(
    name="gastos_persona",
    schema="folioviv string, foliohog string, numren string, anio int, clave string, gas_nm_tri double",
    required=PERSON_KEY,
    parent=PERSONS,
    module="gastospersona",
)

HOUSEHOLD_EXPENSES = Table(
    name="gastos_hogar",
    schema="folioviv string, foliohog string, anio int, clave string, gasto_tri double, gas_nm_tri double",
    required=HOUSEHOLD_KEY,
    parent=HOUSEHOLDS,
    module="gastoshogar",
)

CENSUS = Table(
    name="censo_2020",
    schema=(
        "id_viv string, id_persona string, ent string, edad int, ingtrmen double, factor double, "
        "cobertura int, asisten int, nivacad int, escolari int, conact int, sittra int"
    ),
    required=CENSUS_KEY,
    key=CENSUS_KEY,
)

# Maintained manually by the analyst, so a (state, year) pair may be missing or duplicated.
SCHOOL_SUPPLY = Table(
    name="oferta_educativa",
    schema="entidad string, anio int, razon_alumnos_escuelas double, ratio_ems_ent double, ratio_superior_ent double",
)

# Raw landing tables for a delivery: one row per file, and one row per data line.
RAW_FILES = Table(
    name="raw_files", schema="file_id bigint, file_path string, header_text string"
)
RAW_LINES = Table(
    name="raw_lines", schema="line_id bigint, file_id bigint, line_text string"
)

PERSON_MONEY_TABLES = (INCOMES, PERSONAL_EXPENSES)
MONEY_TABLES = (*PERSON_MONEY_TABLES, HOUSEHOLD_EXPENSES)
SURVEY_TABLES = (DWELLINGS, HOUSEHOLDS, PERSONS, *MONEY_TABLES)
BASE_TABLES = (*SURVEY_TABLES, CENSUS)
KEYED_TABLES = tuple(table for table in BASE_TABLES if table.key)
ALL_TABLES = (*BASE_TABLES, SCHOOL_SUPPLY, RAW_FILES, RAW_LINES)
