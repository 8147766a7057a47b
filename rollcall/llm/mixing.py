"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rollcall.frames import create_local_dataframe
from rollcall.llm.rows import (
    doc_id,
    assign_row_numbers,
    with_join_hint,
    uniform,
    unwrap_rows,
    wrap_rows,
)
from rollcall.llm.text import sanitized_text
from rollcall.operators.joins import join_to_parent
from rollcall.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(sanitized_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def compute_source_rates(
    docs: DataFrame,
    weights: Weights,
    max_repeats: float = 3,
    budget: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `source_size`, `weight`, `target` size and sampling `rate` of each `source`.

    `weights` maps sources to weights, with missing sources defaulting to 0. If it is a sequence, its
    values are assigned round-robin to the sources in code point order, null last. A total of `budget`
    times the corpus size is allocated by weight, in units of `size` (default: words). Each target is capped
    at `max_repeats` times its source size, and the excess is redistributed by weight to the other sources,
    up to their caps. Null is treated as a regular source, and a source of size 0 has target and rate 0.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights) < 0
        or min(max_repeats, budget) < 0
    ):
        raise ValueError("Weights, max_repeats and budget can't be negative")
    sizes = docs.select(
        col("source").cast("string"), word_count() if size is None else size
    ).toDF("source", "size")
    sources = sizes.groupBy("source").agg(
        zeroifnull(F.sum("size")).alias("source_size")
    )
    sources = materialize(_with_source_weights(sources, weights), "sources")

    max_target = col("source_size") * float(max_repeats)
    target = least(
        max_target,
        col("weight") * _solve_target_per_weight(sources, max_target, budget),
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(float(max_repeats)))
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's `source_size`, `target` and `rate`, and the sampled number of `copies`, to each row.

    `copies` is the integer part of the rate, plus one with probability equal to the fractional part. The
    random draw is a hash of the seed and `doc_id`, so results are deterministic regardless of partitioning.
    Rows with the same id, including null, share a draw. Sources missing from `rates` get no copies.
    """
    return unwrap_rows(
        _sample_copy_counts(docs, rates, seed),
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row, unchanged, repeated the number of times given by `with_copy_counts`."""
    sampled = _sample_copy_counts(docs, rates, seed)
    return unwrap_rows(
        sampled.select("row", explode(array_repeat(lit(True), col("copies"))))
    )


def _sample_copy_counts(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(col("source").cast("string").alias("source"))
    rows = wrap_rows(docs, key=join_key, draw=uniform(seed, doc_id()))
    joined = join_to_parent(
        rows, with_join_hint(rates.withColumn("key", join_key)), ["key"], "left"
    )
    return joined.withColumn(
        "copies", expr("int(zeroifnull(floor(rate) + int(draw < rate - floor(rate))))")
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = create_local_dataframe(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(broadcast(lookup), expr("source <=> name"), "left")
            .drop("name")
            .fillna({"weight": 0.0})
        )
    ranked, _ = assign_row_numbers(sources, [isnull("source"), col("source")])
    round_robin_weight = lit([float(weight) for weight in weights])[
        (col("number") % len(weights)).cast("int")
    ]
    return ranked.select("row.*", round_robin_weight.alias("weight"))


def _solve_target_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Find the target size per unit of weight for uncapped sources, raising it until no more sources hit their cap."""
    unit_target, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * unit_target >= max_target
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, max_target))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return unit_target
        unit_target = max(
            unit_target, (total_size * budget - capped_size) / uncapped_weight
        )
        prev_num_capped = num_capped
