"""Small survey, census and delivery datasets covering the edge cases that the schemas allow.

All data here, including the malformed CSV text, is synthetic test data. The tables are heavily
skewed toward one household, one sampling unit and one census dwelling; there is a third survey wave;
and nullable columns contain nulls.
"""

from __future__ import annotations

import random
from pathlib import Path

from rollcall import tables
from rollcall.tables import Table
from tests.support import write_tables

LOCATIONS = [
    "01001",
    "1002",
    "02004",
    "9005",
    "150330001",
    "15002",
    "15002",
    "25006",
    "30001",
    "99001",
    "7",
    "",
    " 9005",
]
DIRTY_NUMBERS = [
    "&",
    "2.5",
    "$300",
    '"1,250.50"',
    "inf",
    "-Infinity",
    "NaN",
    "1e400",
    "3e9",
    "1e1",
    "+7",
    "4.",
    ".5",
    "1d",
    "0x10",
]
MISSING = ["", " ", "NA", "nan", '""', '" "']


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return None if self.random.random() < 0.03 else self.random.choice(values)

    def amount(self) -> float | None:
        return self.pick(
            0.0,
            -250.5,
            3000.0,
            3000.0,
            *(self.random.randrange(100, 4_000_000) / 100 for _ in range(6)),
        )

    def weight(self) -> float | None:
        return self.pick(
            0.0, -3.0, *(self.random.randrange(4, 2000) / 4 for _ in range(28))
        )

    def person(self, household_key: dict, member_number: int) -> dict:
        is_parent = member_number <= 2
        level, grade = self.random.choice(
            [
                (2, 6),
                (3, 3),
                (3, 3),
                (4, 3),
                (4, 3),
                (4, 2),
                (7, 4),
                (7, 3),
                (9, None),
                (None, 3),
            ]
        )
        row = household_key | {
            "numren": f"{member_number:02d}",
            "parentesco": (
                self.pick(101, 101, 201)
                if is_parent
                else self.pick(301, 301, 301, 302, 304, 305)
            ),
            "sexo": self.pick(1, 1, 2, 2, 9),
            "edad": (
                self.pick(22, 40, 55, 70, 999)
                if is_parent
                else self.pick(-1, *range(14, 26), 15, 16, 17)
            ),
            "etnia": self.pick(1, 2),
            "asis_esc": self.pick(1, 1, 1, 2, 2, 9),
            "nivelaprob": level,
            "gradoaprob": grade,
            "tipoesc": self.pick(1, 2),
            "tiene_b": self.pick(1, 2, 9),
            "otorg_b": self.pick("1", "2", " 2 ", " ", "&"),
            "no_asisb": self.pick("01", "02", "02 ", " ", "&", "sin_dato"),
            "trabajo_mp": self.pick(1, 2),
            "disc1": self.pick(1, 7, 8, 8, 9),
            self.random.choice(tables.DIFFICULTY_ITEMS): self.pick(
                "1", "2", "3", "4", " ", "3 "
            ),
        }
        for activity in tables.ACTIVITIES:
            row |= {
                f"hor_{activity}": self.pick(None, *range(40)),
                f"min_{activity}": self.pick(None, 0, 15, 30),
            }
        return row

    def survey(self, dwelling_ids: range, crowd: int) -> dict[Table, list[dict]]:
        rows_by_table = {table: [] for table in tables.SURVEY_TABLES}

        def add_row(table: Table, row: dict) -> None:
            if table.key and self.random.random() < 0.02:
                return
            rows_by_table[table] += [row] * (
                1 if table.key else self.random.choice([1, 1, 1, 1, 2])
            )

        for dwelling_id in dwelling_ids:
            for year in self.random.choice(
                [(2018,), (2024,), (2018, 2024), (2018, 2024), (2022, 2024)]
            ):
                dwelling_key = {"folioviv": f"{dwelling_id:010d}", "anio": year}
                psu = self.random.choice(
                    [0, self.random.randrange(150), self.random.randrange(150)]
                )
                design = {
                    "upm": self.pick(f"{psu:03d}"),
                    "est_dis": self.pick(*[str(psu % 12)] * 20, f"solo{psu}"),
                }
                location = {
                    "ubica_geo": self.pick(*LOCATIONS),
                    "entidad": self.pick("1", "09"),
                    "tam_loc": self.pick("1", "4", "4.0"),
                }
                add_row(
                    tables.DWELLINGS,
                    dwelling_key | design | location | {"factor": self.weight()},
                )
                for household_id in self.random.choice(["1", "1", "1", "12"]):
                    household_key = dwelling_key | {"foliohog": household_id}
                    household_size = (
                        crowd
                        if dwelling_id == dwelling_ids[0]
                        else self.random.randrange(8)
                    )
                    attributes = {
                        "tot_integ": self.pick(household_size, household_size, 0, 14),
                        "est_socio": self.pick(1, 2),
                        "educa_jefe": "03",
                    }
                    add_row(
                        tables.HOUSEHOLDS,
                        household_key
                        | attributes
                        | {"ing_cor": self.amount(), "factor": self.weight()},
                    )
                    for _ in range(household_size):
                        item_code = self.pick(
                            "A001",
                            "A001",
                            "b002",
                            "R008",
                            "R010",
                            "R011",
                            "r008",
                            "R008 ",
                            " C003",
                            "Ñ001",
                            "",
                            "7",
                        )
                        add_row(
                            tables.HOUSEHOLD_EXPENSES,
                            household_key
                            | {
                                "clave": item_code,
                                "gasto_tri": self.amount(),
                                "gas_nm_tri": self.amount(),
                            },
                        )
                    for member_number in range(1, household_size + 1):
                        person = self.person(household_key, member_number)
                        add_row(tables.PERSONS, person)
                        person_key = {
                            column: person[column] for column in tables.PERSON_KEY
                        }
                        for _ in range(self.random.randrange(3)):
                            item_code = self.random.choice(
                                ["P001", "P001", "P022", "p001", "P001 "]
                            )
                            add_row(
                                tables.INCOMES,
                                person_key
                                | {"clave": item_code, "ing_tri": self.amount()},
                            )
                        if self.random.random() < 0.4:
                            add_row(
                                tables.PERSONAL_EXPENSES,
                                person_key
                                | {
                                    "clave": self.pick("E001"),
                                    "gas_nm_tri": self.amount(),
                                },
                            )
        return rows_by_table

    def census(self, person_ids: range) -> list[dict]:
        return [
            {
                "id_viv": f"{0 if person_id % 3 == 0 else person_id // 4:012d}",
                "id_persona": f"{person_id:017d}",
                "ent": self.pick(
                    *["01", "02", "09", "15", "15", "25"] * 20,
                    "1",
                    " 9 ",
                    "x",
                    "123",
                    "30",
                ),
                "edad": self.pick(*range(14, 27), 3, 30, 47, 65, 66, 999),
                "ingtrmen": self.pick(
                    0.0,
                    0.5,
                    1.0,
                    4000.0,
                    4000.0,
                    200000.0,
                    888887.0,
                    999999.0,
                    self.amount(),
                    self.amount(),
                ),
                "factor": self.weight(),
                "cobertura": self.pick(1, 1, 2, 2, 3),
                "asisten": self.pick(1, 3, 3, 9),
                "nivacad": self.pick(*range(15), 99),
                "escolari": self.pick(1, 2, 3, 4, 6, 99),
                "conact": self.pick(10, 11, 13, 20, 30, 50, 99),
                "sittra": self.pick(1, 5, 9, 99),
            }
            for person_id in person_ids
        ]

    def cell(self, column: str, value) -> str:
        random_draw = self.random.random()
        if value is None or random_draw < 0.005:
            return self.random.choice(MISSING)
        if column in tables.IDENTIFIER_WIDTHS or column == "ubica_geo":
            unpadded = (
                value.lstrip("0") if tables.IDENTIFIER_WIDTHS.get(column) else value
            )
            return (
                ".0"
                if random_draw < 0.01
                else self.random.choice(
                    [value, f"{unpadded}.0", f" {value} ", f'"{value}"']
                )
            )
        if random_draw < 0.02:
            return self.random.choice(DIRTY_NUMBERS)
        return (
            f"{value}.0" if isinstance(value, int) and random_draw < 0.2 else str(value)
        )

    def csv(
        self, table: Table, rows: list[dict], omitted_columns: tuple[str, ...] = ()
    ) -> list[str]:
        """Return the lines of a dirty CSV file, starting with the header."""
        columns = [
            column
            for column in [*table.columns, "notas"]
            if column not in omitted_columns
        ]
        self.random.shuffle(columns)
        header = ",".join(
            self.random.choice([column, column.upper(), f" {column} ", f'"{column}"'])
            for column in columns
        )
        notes = [
            "",
            "sin novedad",
            '"dijo ""sí, mañana"", y se fue"',
            "C:\\notas\\",
            f'"{"ñ, " * 40}"',
        ]
        lines = []
        for row in rows:
            for _ in range(self.random.choice([1] * 12 + [2, 3])):
                cells = [
                    (
                        self.random.choice(notes)
                        if column == "notas"
                        else self.cell(column, row.get(column))
                    )
                    for column in columns
                ]
                lines.append(
                    ",".join(
                        self.random.choice(
                            [cells] * 60
                            + [cells[:-2], [*cells, ""], [*cells, "x"], [""], ["  "]]
                        )
                    )
                )
        self.random.shuffle(lines)
        return [
            self.random.choice(["", "\N{BYTE ORDER MARK}"]) + header,
            *lines,
            *lines[:1] * (len(lines) // 2),
        ]


def delivery_files(seed: int = 2) -> dict[str, list[str]]:
    """Return lines by path for a delivery that overlaps the stored dwellings, lacks one file and has unexpected files."""
    generator = _DataGenerator(seed)
    survey = generator.survey(range(380, 520), crowd=60)
    omitted_columns = {
        2018: ("entidad", "anio", *tables.DIFFICULTY_ITEMS),
        2024: ("disc1",),
        2022: (),
    }
    files = {
        f"{table.module}_{year}.csv": generator.csv(
            table, [row for row in rows if row["anio"] == year], omitted_columns[year]
        )
        for table, rows in survey.items()
        for year in omitted_columns
    }
    files["gastospersona_2018.csv.tmp"] = files.pop("gastospersona_2018.csv")
    files["censo_2020/datos [final]/Población {1}.CSV"] = generator.csv(
        tables.CENSUS, generator.census(range(2900, 3700)), ("sittra",)
    )
    files["censo_2020/avance.csv"] = generator.csv(
        tables.CENSUS, generator.census(range(30))
    )
    files["censo_2020/viejo.csv/notas.txt"] = ["notas", *["x" * 1000] * 200]
    files["censo_2020/campos.csv"] = ["campo,tipo"]
    return files


def landed(files: dict[str, list[str]]) -> dict[Table, list[dict]]:
    """Convert a delivery to rows of the two landing tables, with shuffled lines and non-contiguous line ids."""
    rng = random.Random(0)
    file_rows, line_rows, line_id = [], [], 0
    for file_id, (path, (header, *lines)) in enumerate(files.items(), start=1):
        file_rows.append({"file_id": file_id, "file_path": path, "header_text": header})
        for line in lines:
            line_id += rng.choice([1, 1, 7])
            line_rows.append(
                {"line_id": line_id, "file_id": file_id, "line_text": line}
            )
    line_rows.append(
        {"line_id": line_id + 1, "file_id": -1, "line_text": "a line of no file"}
    )
    rng.shuffle(line_rows)
    return {tables.RAW_FILES: file_rows, tables.RAW_LINES: line_rows}


def write_csv_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for path, lines in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _DataGenerator(seed)
    supply_rows = [
        {"entidad": state, "anio": year}
        | {
            column: generator.random.uniform(1, 9)
            for column in tables.SCHOOL_SUPPLY.columns[2:]
        }
        for state in ["01", "02", "09", "15", "15", "25", "30", None]
        for year in tables.WAVES
    ]
    supply_rows.append({"entidad": "09", "anio": 2018})
    rows_by_table = generator.survey(range(1, 450), crowd=450) | {
        tables.CENSUS: generator.census(range(3000)),
        tables.SCHOOL_SUPPLY: supply_rows,
    }
    return write_tables(output_dir, rows_by_table | landed(delivery_files(seed + 1)))
