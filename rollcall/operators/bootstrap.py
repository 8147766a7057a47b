"""The rescaled survey bootstrap (Rao, Wu and Yue 1992).

Each replicate samples m - 1 units with replacement from a stratum of m units. A stratum may be too
large for one task, so its units are partitioned into blocks. Each block derives its draw count by
bisecting the stratum with seeded binomial splits, which all blocks compute identically without
coordination. The result is exactly multinomial, and deterministic across runs and retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from rollcall.operators.ranking import with_row_positions
from rollcall.operators.survey_design import STRATUM_KEY, SAMPLING_UNIT_KEY
from rollcall.operators.vector_sums import iter_group_indices


def replicate_multipliers(
    units: DataFrame, replicates: int, seed: int, block_size: int = 1024
) -> DataFrame:
    """Return each distinct sampling unit with an array of weight `multipliers`, one per replicate."""

    def draw_multipliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, sizes, positions = (
                batch[name].to_numpy() for name in ("seed", "group_size", "position")
            )
            blocks, block_ids = np.unique(
                [seeds, sizes, positions // block_size], axis=1, return_inverse=True
            )
            multipliers = np.empty((batch.num_rows, replicates))
            for block_id, row_indices in iter_group_indices(block_ids.ravel()):
                block_multipliers = _block_multipliers(
                    *blocks[:, block_id].tolist(), block_size, replicates
                )
                multipliers[row_indices] = block_multipliers[
                    positions[row_indices] % block_size
                ]
            arrays = pa.FixedSizeListArray.from_arrays(
                multipliers.ravel(), replicates
            ).cast(pa.list_(pa.float64()))
            yield batch.select(SAMPLING_UNIT_KEY).append_column("multipliers", arrays)

    indexed_units = with_row_positions(
        units.select(SAMPLING_UNIT_KEY).distinct(), STRATUM_KEY, SAMPLING_UNIT_KEY[-1]
    )
    seeded_units = indexed_units.withColumn(
        "seed", shiftrightunsigned(xxhash64(lit(seed), *STRATUM_KEY), 1)
    )
    return seeded_units.mapInArrow(
        draw_multipliers,
        f"{units.select(SAMPLING_UNIT_KEY).schema.toNullable().toDDL()}, multipliers array<double>",
    )


def _block_multipliers(
    seed: int, n_units: int, block_index: int, block_size: int, replicates: int
) -> np.ndarray:
    """Return the multipliers for one block of a stratum, with a row per unit and a column per replicate."""
    if n_units == 1:
        return np.ones((1, replicates))

    def count_units(start: int, end: int) -> int:
        return min(end * block_size, n_units) - start * block_size

    start, end, draws = 0, -(-n_units // block_size), np.full(replicates, n_units - 1)
    while end - start > 1:
        middle = (start + end) // 2
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, count_units(start, middle) / count_units(start, end)
        )
        start, end, draws = (
            (start, middle, left_draws)
            if block_index < middle
            else (middle, end, draws - left_draws)
        )
    size = count_units(start, end)
    counts = np.random.default_rng([seed, start, end]).multinomial(
        draws, np.full(size, 1 / size)
    )
    return counts.T * (n_units / (n_units - 1))


def bootstrap_rates(
    totals: DataFrame, multipliers: DataFrame, domain: list[str]
) -> DataFrame:
    """Estimate `rate` per year and domain, with `std_err` from the replicates where the group has nonzero weight."""
    group_cols = ["anio", *domain]
    # Include the original weights as replicate 0.
    exploded_multipliers = posexplode(array_prepend("multipliers", 1.0)).alias(
        "replicate", "multiplier"
    )
    # Force a sort-merge join: the multipliers compress so well that the planner would otherwise broadcast them.
    rates = (
        totals.join(multipliers.hint("merge"), SAMPLING_UNIT_KEY)
        .select(*group_cols, "persons", "w", "y", exploded_multipliers)
        .groupBy(*group_cols, "replicate")
        .agg(
            F.sum("persons").alias("persons"),
            expr("try_divide(sum(y * multiplier), sum(w * multiplier)) AS rate"),
        )
    )
    moments = rates.groupBy(group_cols).agg(
        F.max("persons").alias("persons"),
        expr("max(rate) FILTER (WHERE replicate = 0) AS rate"),
        expr("avg(rate) FILTER (WHERE replicate > 0) AS center"),
        expr("var_pop(rate) FILTER (WHERE replicate > 0) AS spread"),
    )
    return moments.selectExpr(
        *group_cols,
        "persons",
        "rate",
        "zeroifnull(sqrt(spread + pow(center - rate, 2))) AS std_err",
    )
