"""Weighted least squares per group, for low-cardinality regressors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def regress_by_group(
    df: DataFrame,
    group_cols: list[str],
    response_col: str,
    regressors: list[str],
    weight_col: str,
) -> DataFrame:
    """Fit a regression per group, returning `n_rows`, `intercept`, a `coef_*` per regressor, and `r2`.

    Rows are pre-aggregated to one cell per combination of regressor values, since regressing the cell
    means gives the same coefficients. Each task therefore gets only a few cells, regardless of group size.
    Estimates are null if there is no unique solution; `r2` is also null for a constant response.
    """
    y, w = col(response_col), col(weight_col)
    cells = df.groupBy(*group_cols, *regressors).agg(
        count("*").alias("n"),
        F.sum(w).alias("w"),
        F.sum(w * y).alias("wy"),
        F.sum(w * y * y).alias("wyy"),
        F.min(y).alias("lowest"),
        F.max(y).alias("highest"),
    )
    estimate_cols = ["intercept", *(f"coef_{name}" for name in regressors), "r2"]

    def fit_group(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.column_stack([np.ones(len(pdf)), pdf[regressors].to_numpy(float)])
        estimates = (
            _solve_cells(x, pdf)
            if np.linalg.matrix_rank(x) == x.shape[1]
            else [np.nan] * len(estimate_cols)
        )
        return pd.DataFrame(
            [(*group_key, pdf.n.sum(), *estimates)],
            columns=[*group_cols, "n_rows", *estimate_cols],
        )

    group_schema = cells.select(group_cols).schema.toNullable().toDDL()
    return cells.groupBy(group_cols).applyInPandas(
        fit_group,
        ", ".join(
            [
                group_schema,
                "n_rows bigint",
                *(f"{name} double" for name in estimate_cols),
            ]
        ),
    )


def _solve_cells(x: np.ndarray, cells: pd.DataFrame) -> list[float]:
    w = cells.w.to_numpy()
    means = (cells.wy / cells.w).to_numpy()
    coef = np.linalg.lstsq(x * np.sqrt(w)[:, None], means * np.sqrt(w), rcond=None)[0]
    if cells.lowest.min() == cells.highest.max():
        return [*coef, np.nan]
    ss_within = (
        (cells.wyy - cells.wy * means)[cells.lowest < cells.highest].clip(lower=0).sum()
    )
    ss_residual = ss_within + w @ (means - x @ coef) ** 2
    ss_total = ss_within + w @ (means - np.average(means, weights=w)) ** 2
    return [*coef, 1 - ss_residual / ss_total]
