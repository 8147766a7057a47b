"""End-to-end study pipeline, from raw files to results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rollcall.functions import person
from rollcall.functions.weighted import (
    has_positive_weight,
    sum_weights_where,
    weighted_mean,
    weighted_share,
)
from rollcall.operators.analytic import materialize_shared_inputs
from rollcall.plans.attendance import write_attendance_report
from rollcall.plans.bookkeeping import is_delivery_current, overwrite_files
from rollcall.plans.models import write_models
from rollcall.plans.transform import write_analytic_table
from rollcall.session import together
from rollcall.sources.delivery import read_delivery
from rollcall.sources.microdata import Microdata
from rollcall.sources.store import Store
from rollcall.tables import SCHOOL_SUPPLY, WAVES


def study_from_raw_files(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    school_supply: str | None = None,
    year: int = WAVES[0],
) -> DataFrame:
    """Run the load, transform, report and model steps against one store, and return a summary by year and region.

    `school_supply` is the location of the optional user-provided `oferta_educativa` table, which is copied
    into the store. Every step fully overwrites its tables, so an interrupted run is safe to retry. The
    load step is skipped if it already completed.
    """
    store = Store.at(spark, target)
    if school_supply:
        store.save({SCHOOL_SUPPLY: Store(spark, school_supply).read(SCHOOL_SUPPLY)})
    delivery = read_delivery(spark, raw)
    if not is_delivery_current(store, delivery):
        overwrite_files(store, delivery)
    shared_inputs = materialize_shared_inputs(Microdata(store.read))

    def write_table_and_report() -> DataFrame:
        analytic_df = write_analytic_table(store, store, shared_inputs)
        write_attendance_report(analytic_df, store, year)
        return analytic_df

    return _summarize_study(
        *together(
            spark,
            write_table_and_report,
            lambda: write_models(store, store, shared_inputs).rows,
        )
    )


def _summarize_study(analytic_df: DataFrame, design_df: DataFrame) -> DataFrame:
    group_cols = ["anio", "region"]
    attends = col("asistencia_escolar") == person.ATTENDANCE_LABELS[person.YES]
    totals = analytic_df.groupBy(group_cols).agg(
        count("*").alias("persons"),
        sum_weights_where(has_positive_weight()).alias("population"),
        weighted_share(attends, has_positive_weight()).alias("attendance_rate"),
        weighted_mean(col("ingreso_total_bruto"), has_positive_weight()).alias(
            "mean_income"
        ),
        weighted_mean(col("censo_pct_prepa"), has_positive_weight()).alias(
            "mean_pct_prepa"
        ),
    )
    model_row_counts = design_df.groupBy(group_cols).agg(count("*").alias("model_rows"))
    return totals.join(model_row_counts, group_cols, "left").fillna({"model_rows": 0})
