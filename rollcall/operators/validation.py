"""Validate conformed lines to determine which ones a load rejects, and why.

Only keys and line ids are shuffled here. The result is a list of rejected line ids, usually small
enough for the planner to broadcast, which avoids shuffling the full rows and their raw text.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rollcall.frames import union_all
from rollcall.operators.conform import conform, conform_all
from rollcall.operators.joins import join_to_parent, split_by_bloom_filter
from rollcall.sources.delivery import Delivery
from rollcall.sources.scratch import materialize
from rollcall.tables import Table

REPEATED_KEY = "repeated_key"
STORED_KEY = "stored_key"
ORPHAN = "orphan"

QUARANTINE_SCHEMA = (
    "line_id bigint, file_id bigint, file_path string, table_name string, anio int, "
    "reason string, line_text string, delivered_in string"
)


@dataclass(frozen=True)
class ValidatedDelivery:
    """A delivery, its rejected lines (`refused`), and the tables that were fully `parsed` during validation."""

    delivery: Delivery
    refused: DataFrame
    parsed: Mapping[Table, DataFrame] = field(default_factory=dict)

    def accepted_lines(self, table: Table) -> DataFrame:
        """Return the rows to load, each with its `line_id`. Tables not yet `parsed` are parsed during the load."""
        if table in self.parsed:
            df = self.parsed[table].filter(
                col("anio").isin([file.anio for file in self.delivery.files_of(table)])
            )
            return df.join(self.refused, "line_id", "left_anti").select(
                *table.columns, "line_id"
            )
        valid_lines = self.delivery.lines.join(self.refused, "line_id", "left_anti")
        return conform(replace(self.delivery, lines=valid_lines), table).drop("fault")

    def accepted(self, table: Table) -> DataFrame:
        """Return the rows to load, with only the table's declared columns."""
        return self.accepted_lines(table).select(table.columns)

    def quarantine(self) -> DataFrame:
        return quarantine(self.delivery, self.refused)


def validate_delivery(
    delivery: Delivery,
    stored: Mapping[Table, DataFrame] | None = None,
    only_tables: Collection[Table] = (),
) -> ValidatedDelivery:
    """Validate required values, unique keys and foreign keys, within the delivery and against `stored` rows.

    `only_tables` limits the result to those tables' files. Lines of other tables still count as parents.
    """
    conformed = conform_all(delivery, keys_only=True)
    delivered_tables = [table for table in conformed if delivery.files_of(table)]
    relevant_stored = {}
    for table, stored_df in (stored or {}).items():
        # A stored row is valid regardless of its parent, so no line needs a lookup beyond its direct parent.
        if referencing := {
            other: conformed[other]
            for other in delivered_tables
            if table in (other, other.parent)
        }:
            relevant_stored[table] = filter_relevant_stored_rows(
                stored_df, table, referencing
            )
    rejected_df = materialize(
        find_rejected_lines(conformed, relevant_stored, only_tables), "refused"
    )
    if only_tables:
        delivery = delivery.only(
            [file for file in delivery.files if file.table in only_tables]
        )
    return ValidatedDelivery(
        delivery,
        rejected_df,
        {table: conformed[table] for table in delivered_tables if not table.key},
    )


def compute_key_status(
    conformed: Mapping[Table, DataFrame], stored: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """For each keyed table, return one row per key that is stored or appears on a line with no `fault`.

    Parent tables must precede their children in `conformed`. Each key has `first_line`, `last_line`
    and `is_stored`. It is valid (`stands`) if it is stored, needs no parent or has a valid parent, so
    rejecting a dwelling cascades to its households and their persons.
    """
    key_status: dict[Table, DataFrame] = {}
    for table in (table for table in conformed if table.key):
        occurrences = (
            conformed[table].filter("fault IS NULL").select(*table.key, "line_id")
        )
        if table in stored:
            occurrences = union_all([occurrences, stored[table].select(table.key)])
        keys_df = occurrences.groupBy(table.key).agg(
            expr("min(line_id) AS first_line"),
            expr("max(line_id) AS last_line"),
            expr("bool_or(line_id IS NULL) AS is_stored"),
        )
        if table.parent:
            valid_parents = (
                key_status[table.parent]
                .filter("stands")
                .selectExpr(*table.parent.key, "true AS has_parent")
            )
            keys_df = join_to_parent(keys_df, valid_parents, table.parent.key, "left")
        is_valid_sql = "is_stored OR has_parent IS TRUE" if table.parent else "true"
        key_status[table] = keys_df.selectExpr(
            *table.key,
            "first_line",
            "last_line",
            "is_stored",
            f"{is_valid_sql} AS stands",
        )
    return key_status


def find_rejected_lines(
    conformed: Mapping[Table, DataFrame],
    stored: Mapping[Table, DataFrame] | None = None,
    only_tables: Collection[Table] = (),
) -> DataFrame:
    """Return the `line_id` and `reason` of every rejected line, optionally limited to `only_tables`.

    The reason is the first that applies: the line's own `fault`, an earlier fault-free line with the same
    key, a key already in `stored`, or a parent that is neither accepted nor stored. Income and expense
    records have no primary key and are validated by their parent's key.
    """
    status_dfs = []
    for keyed_table, keys_df in compute_key_status(conformed, stored or {}).items():
        line_dfs = [
            conformed[table].selectExpr(
                *keyed_table.key,
                "line_id",
                "fault",
                f"{table is keyed_table} AS owns_key",
            )
            for table in only_tables or conformed
            if table is keyed_table or (table.parent is keyed_table and not table.key)
        ]
        if line_dfs:
            status_dfs.append(
                join_to_parent(
                    union_all(line_dfs), keys_df, keyed_table.key, "left"
                ).drop(*keyed_table.key)
            )
    reason = (
        when(expr("owns_key AND line_id > first_line"), REPEATED_KEY)
        .when(expr("owns_key AND is_stored"), STORED_KEY)
        .when(expr("stands IS NOT TRUE"), ORPHAN)
    )
    return (
        union_all(status_dfs)
        .select("line_id", coalesce("fault", reason).alias("reason"))
        .dropna()
    )


def filter_relevant_stored_rows(
    stored_df: DataFrame, table: Table, conformed: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the stored rows that a delivery resends or references as ancestors.

    The store is only scanned and Bloom-filtered, so shuffle volume scales with the size of the delivery.
    """
    referenced_keys = union_all(
        df.select(table.key)
        for other, df in conformed.items()
        if other.parent is table or (other.key and table in other.lineage)
    )
    candidates, _ = split_by_bloom_filter(stored_df, referenced_keys)
    return candidates.join(referenced_keys.distinct(), table.key, "left_semi")


def quarantine(delivery: Delivery, rejected_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source file, table and rejection reason."""
    return (
        delivery.lines.join(rejected_df, "line_id")
        .join(delivery.manifest(), "file_id")
        .select(
            "line_id",
            "file_id",
            "file_path",
            "table_name",
            "anio",
            "reason",
            "line_text",
        )
        .withColumn("delivered_in", lit(delivery.location))
    )
