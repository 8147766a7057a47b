"""Raking: iterative proportional fitting of cell weights to known margins (Deming and Stephan 1940)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def rake(
    cells: DataFrame,
    group_cols: list[str],
    margin_cols: list[str],
    weight_col: str,
    target_col: str,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Scale `weight_col` within each group until all its marginal totals match those of `target_col`.

    Adds `raked_weight`, `iterations` and `converged`. `cells` must already be aggregated to one row
    per combination of the margins, so group size depends on their cardinality and not on data volume.
    """

    def rake_group(pdf: pd.DataFrame) -> pd.DataFrame:
        margin_codes = [pd.factorize(pdf[name])[0] for name in margin_cols]
        targets = [
            (codes, np.bincount(codes, pdf[target_col])) for codes in margin_codes
        ]
        weights, iterations, converged = pdf[weight_col].to_numpy(), 0, False
        while not converged and iterations < max_iterations:
            for codes, target in targets:
                weights = weights * (target / np.bincount(codes, weights))[codes]
            iterations += 1
            converged = all(
                np.allclose(np.bincount(codes, weights), target, rtol=tolerance, atol=0)
                for codes, target in targets
            )
        return pdf.assign(
            raked_weight=weights, iterations=iterations, converged=converged
        )

    schema = f"{cells.schema.toNullable().toDDL()}, raked_weight double, iterations int, converged boolean"
    return cells.groupBy(group_cols).applyInPandas(rake_group, schema)
