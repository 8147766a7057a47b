"""Data-quality checks on a delivery before it is loaded, and on a store before it is analyzed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    grouping,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from rollcall import tables
from rollcall.frames import create_local_dataframe, union_with_table_name, union_all
from rollcall.functions.person import HEAD
from rollcall.functions.weighted import has_positive_weight
from rollcall.operators import census, households, integrity, money
from rollcall.operators.conform import conform, conform_all, count_cells
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.session import run_concurrently
from rollcall.sources.delivery import read_delivery
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.tables import (
    BASE_TABLES,
    HOUSEHOLD_KEY,
    KEYED_TABLES,
    MONEY_TABLES,
    PERSON_KEY,
    PERSONS,
    WAVES,
    Table,
)

# Recorded income may exceed declared income by this much, to allow for rounding to cents.
INCOME_TOLERANCE = 0.005

# Categorical columns, which hold codes rather than identifiers or amounts.
CODED_COLUMNS = {
    tables.DWELLINGS: ["tam_loc"],
    tables.HOUSEHOLDS: ["educa_jefe", "est_socio"],
    PERSONS: [
        name
        for name in PERSONS.columns
        if not name.startswith((*PERSON_KEY, "edad", "hor_", "min_"))
    ],
    **dict.fromkeys(MONEY_TABLES, ["clave"]),
}


def check_file_columns(spark: SparkSession, raw: str) -> DataFrame:
    """Check each delivered file against its schema for missing or extra columns and null or unparseable values."""
    delivery = read_delivery(spark, raw)
    columns = []
    for file in delivery.files:
        expected_columns = [name for name in file.table.columns if name != "anio"]
        for name in dict.fromkeys([*expected_columns, *file.header]):
            status = (
                "extra"
                if name not in expected_columns
                else "present" if name in file.header else "absent"
            )
            position = file.header.index(name) if name in file.header else None
            columns.append(
                (
                    file.file_id,
                    file.path,
                    name,
                    status,
                    name in file.table.required,
                    position,
                )
            )
    schema = "file_id bigint, file_path string, column_name string, status string, required boolean, position int"

    # Every line has at least one cell, so the maximum cell count across positions is the line count.
    file_counts = (
        count_cells(delivery)
        .groupBy("file_id")
        .agg(
            expr("max(cells) AS lines"),
            expr(
                "map_from_entries(collect_list((position, (filled, usable)))) AS counts"
            ),
        )
    )
    column_counts = (
        create_local_dataframe(spark, columns, schema)
        .join(file_counts, "file_id", "left")
        .selectExpr(
            "*",
            "zeroifnull(lines) AS line_count",
            "zeroifnull(counts[position].filled) AS filled",
            "zeroifnull(counts[position].usable) AS usable",
        )
    )
    return column_counts.selectExpr(
        *("file_path", "column_name", "status", "line_count"),
        "if(status = 'extra', NULL, line_count - usable) AS null_cells",
        "if(status = 'extra', NULL, filled - usable) AS unreadable_cells",
        "if(status != 'extra' AND required, line_count - usable, 0) AS violations",
    )


def check_repeated_keys(spark: SparkSession, raw: str) -> DataFrame:
    """Find duplicate keys in a delivery. One version means exact duplicates; several mean conflicting records.

    Keys are compared first, so only lines with a duplicate key are fully parsed.
    """
    delivery = read_delivery(spark, raw, KEYED_TABLES)
    keys_by_table = conform_all(delivery, keys_only=True)
    duplicate_line_ids = [
        integrity.find_duplicate_key_lines(df.filter("fault IS NULL"), table.key)
        for table, df in keys_by_table.items()
    ]
    duplicate_lines = delivery.lines.join(
        materialize(union_all(duplicate_line_ids), "repeats"), "line_id", "left_semi"
    )
    filtered_delivery = replace(delivery, lines=duplicate_lines)
    duplicates_by_table = {}
    for table in KEYED_TABLES:
        version_counts = integrity.count_key_versions(
            conform(filtered_delivery, table), table.key, table.columns
        )
        duplicates_by_table[table.name] = version_counts.withColumn(
            "key_text", concat_ws("|", *table.key)
        )
    return union_with_table_name(duplicates_by_table).select(
        "table_name", "key_text", "line_count", "versions", "first_line_id"
    )


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count the nulls in every required column of the stored tables."""
    data = Microdata.at(spark, location)
    return union_with_table_name(
        {
            table.name: integrity.count_nulls(data.read(table), table.required)
            for table in BASE_TABLES
        }
    )


def check_unique_key(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct and duplicate keys in every stored table that has a primary key."""
    data = Microdata.at(spark, location)
    counts = run_concurrently(
        spark,
        lambda table: integrity.summarize_key_counts(data.read(table), table.key),
        KEYED_TABLES,
    )
    return union_with_table_name({table.name: df for table, df in counts.items()})


def check_orphans(spark: SparkSession, location: str) -> DataFrame:
    """List foreign keys in the stored survey tables that have no parent row. Only direct parents are checked."""
    data = Microdata.at(spark, location)

    def find_orphan_keys(parent: Table) -> DataFrame:
        children = {
            table.name: data.read(table)
            for table in BASE_TABLES
            if table.parent is parent
        }
        missing_keys = integrity.find_missing_parent_keys(
            data.read(parent), children, parent.key
        )
        return missing_keys.withColumn("parent_table", lit(parent.name))

    orphan_keys = union_all(
        run_concurrently(spark, find_orphan_keys, PERSONS.lineage).values()
    )
    return orphan_keys.select(
        "child_table", "parent_table", *PERSON_KEY, "orphan_rows", "in_other_year"
    )


def check_repeated_money_records(spark: SparkSession, location: str) -> DataFrame:
    """Summarize exact duplicates in the income and expense tables, which have no primary key to catch them."""
    data = Microdata.at(spark, location)
    reports = {}
    for table in MONEY_TABLES:
        amount = sum(
            zeroifnull(name) for name, dtype in table.types.items() if dtype == "double"
        )
        reports[table.name] = integrity.summarize_duplicate_records(
            data.read(table), amount
        )
    return union_with_table_name(reports)


def check_household_totals(spark: SparkSession, location: str) -> DataFrame:
    """List households whose declared size or income conflicts with their records, or that don't have exactly one head."""
    data = Microdata.at(spark, location)
    members = data.persons.selectExpr(
        *HOUSEHOLD_KEY, "true AS is_member", f"parentesco = {HEAD} AS is_head"
    )
    recorded_totals = (
        union_all([members, data.incomes.select(*HOUSEHOLD_KEY, "ing_tri")])
        .groupBy(HOUSEHOLD_KEY)
        .agg(
            count_if("is_member").alias("members"),
            count_if("is_head").alias("heads"),
            F.sum("ing_tri").alias("recorded_income"),
        )
    )
    return (
        data.households.join(recorded_totals, HOUSEHOLD_KEY, "left")
        .fillna(0, subset=["members", "heads", "recorded_income"])
        .selectExpr(
            *HOUSEHOLD_KEY,
            *("tot_integ", "members", "heads", "ing_cor", "recorded_income"),
            "tot_integ IS DISTINCT FROM members AS size_differs",
            "heads != 1 AS head_wrong",
            f"ing_cor IS NULL OR recorded_income - ing_cor > {INCOME_TOLERANCE} AS income_short",
        )
        .filter("size_differs OR head_wrong OR income_short")
    )


def compare_wave_codes(spark: SparkSession, location: str) -> DataFrame:
    """Compare categorical frequencies between waves to detect added or removed codes and distribution drift.

    A column's `drift` is the total variation distance: the share of rows that must change code for the waves to match.
    """
    data, (first_wave, last_wave) = Microdata.at(spark, location), (WAVES[0], WAVES[-1])
    counts_by_table = {}
    for table, columns in CODED_COLUMNS.items():
        codes = array(*(col(name).cast("string") for name in columns))
        responses = data.read(table).filter(col("anio").isin(first_wave, last_wave))
        code_counts = responses.select(
            "anio", posexplode(codes).alias("position", "code")
        ).groupBy("position", "code")
        code_counts = code_counts.agg(
            *(
                count_if(col("anio") == wave).alias(f"rows_{wave}")
                for wave in (first_wave, last_wave)
            )
        )
        counts_by_table[table.name] = code_counts.select(
            lit(columns)[col("position")].alias("column_name"), "*"
        )

    def compute_share(wave: int) -> Column:
        return try_divide(f"rows_{wave}", F.sum(f"rows_{wave}").over(column_window))

    column_window = Window.partitionBy("table_name", "column_name")
    shares = union_with_table_name(counts_by_table).withColumns(
        {f"share_{wave}": compute_share(wave) for wave in (first_wave, last_wave)}
    )
    drift = (
        F.sum(expr(f"abs(share_{first_wave} - share_{last_wave})")).over(column_window)
        / 2
    )
    return shares.withColumn("drift", drift).drop("position")


def analytic_coverage_audit(spark: SparkSession, location: str) -> DataFrame:
    """Show per year what the analytic table drops or borrows without saying so.

    It drops persons without a household or dwelling, and the in-kind spending of those without an
    income record; and its internet flag may come from an unrelated household of another wave.
    """
    data = Microdata.at(spark, location)
    has_only_expenses = expr("expense_records > 0 AND income_records IS NULL")
    household_totals = (
        sort_merge_join(
            data.persons,
            money.build_person_ledger(data.incomes, data.personal_expenses),
            PERSON_KEY,
            "left",
        )
        .groupBy(HOUSEHOLD_KEY)
        .agg(
            count("*").alias("persons"),
            count_if(has_only_expenses).alias("in_kind_persons"),
            F.sum(when(has_only_expenses, col("gasto_no_monetario"))).alias(
                "in_kind_lost"
            ),
        )
    )
    matched_households = households.household_geography(
        data.households, data.dwellings, data.household_expenses
    )
    matched_households = households.flag_internet(
        matched_households, data.household_expenses, HOUSEHOLD_KEY, "same_year"
    ).select(
        *HOUSEHOLD_KEY,
        "entidad",
        lit(True).alias("kept"),
        has_positive_weight().alias("weighted"),
        expr("tiene_internet > same_year AS borrowed"),
    )
    coverage_totals = (
        household_totals.join(matched_households, HOUSEHOLD_KEY, "left")
        .groupBy("anio", "entidad", "kept", "weighted", "borrowed")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("persons", "in_kind_persons", "in_kind_lost")
            )
        )
    )
    census_states = census.state_indicators(data.census).selectExpr(
        "entidad", "true AS in_census"
    )

    def sum_where(column: str, condition: str) -> Column:
        return expr(f"zeroifnull(sum({column}) FILTER (WHERE {condition}))")

    return (
        join_to_parent(coverage_totals, census_states, ["entidad"], "left")
        .groupBy("anio")
        .agg(
            F.sum("persons").alias("persons"),
            sum_where("persons", condition="kept IS NULL").alias("dropped_persons"),
            sum_where("persons", condition="kept AND in_census IS NULL").alias(
                "without_census"
            ),
            sum_where("persons", condition="kept AND weighted IS NOT TRUE").alias(
                "without_weight"
            ),
            sum_where("in_kind_persons", condition="kept").alias("in_kind_persons"),
            sum_where("in_kind_lost", condition="kept").alias("in_kind_lost"),
            sum_where("persons", condition="borrowed").alias("borrowed_internet"),
        )
    )


def weight_diagnostics(spark: SparkSession, location: str) -> DataFrame:
    """Profile the survey design by state and year: sampling units, strata, invalid weights and effective sample size."""
    data = Microdata.at(spark, location)
    group_cols = ["anio", "entidad"]
    weight = when(has_positive_weight(), col("factor"))
    additive_aggs = {
        "households": count("*"),
        "unusable_weights": count_if(weight.isNull()),
        "differing_weights": count_if(col("factor") != col("dwelling_factor")),
        "weight_sum": F.sum(weight),
        "square_sum": F.sum(weight * weight),
    }
    cells = (
        households.join_dwellings(data.households, data.dwellings)
        .groupBy(*group_cols, "est_dis", "upm")
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in additive_aggs.items()),
            F.max(weight).alias("weight_max"),
        )
    )
    # A sampling unit can span several strata, so count units and strata in separate grouping sets.
    subtotals = cells.groupingSets(
        [[*group_cols, "est_dis"], [*group_cols, "upm"]], *group_cols, "est_dis", "upm"
    ).agg(
        (grouping("upm") == 1).alias("is_stratum"),
        count("upm").alias("unit_cells"),
        F.max("weight_max").alias("weight_max"),
        *(F.sum(name).alias(name) for name in additive_aggs),
    )
    totals = subtotals.groupBy(group_cols).agg(
        count("upm").alias("units"),
        count("est_dis").alias("strata"),
        expr("count_if(est_dis IS NOT NULL AND unit_cells = 1) AS single_unit_strata"),
        F.max("weight_max").alias("weight_max"),
        *(
            expr(f"sum({name}) FILTER (WHERE is_stratum) AS {name}")
            for name in additive_aggs
        ),
    )
    return totals.selectExpr(
        *group_cols,
        *(
            "households",
            "units",
            "strata",
            "single_unit_strata",
            "unusable_weights",
            "differing_weights",
        ),
        *(
            "weight_sum",
            "weight_max",
            "try_divide(weight_sum * weight_sum, square_sum) AS effective_size",
        ),
    )
