"""Reference SQL definitions of the job outputs.

The `.sql` files next to the jobs define what each one computes from the base tables, favoring
clarity over scalability. They are written for DuckDB, and the tests validate the jobs against them.
A file declares its dependencies in a line of the form `-- uses: first, second`.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = (
        files("rollcall") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as common table expressions."""
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
