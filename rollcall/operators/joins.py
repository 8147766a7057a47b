"""Joins that stay balanced when one key holds a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from rollcall.frames import materialize_if_small

BROADCAST_ROW_LIMIT = 100_000

# A sieve has at most so many 64-bit words, however many keys it stands for.
BLOOM_FILTER_WORDS = 2**20


def join_to_parent(
    rows: DataFrame, parents: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join many rows to their one parent, so that a parent with very many rows is spread over tasks.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle and
    nothing downstream depends on the join's partitioning. Neither holds when `parents` was just
    aggregated on the key. Joining on a hash of the key as well makes both hold in every plan, and
    the sort then compares one number instead of several strings.
    """
    key_hash = xxhash64(*key)
    joined = rows.withColumn("_key_hash", key_hash).join(
        parents.withColumn("_key_hash", key_hash), ["_key_hash", *key], how
    )
    return joined.drop("_key_hash")


def sort_merge_join(
    rows: DataFrame, others: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join two tables of similar size that each have one row per key.

    Nothing can be skewed, and broadcasting one of them could only make a parallel join serial.
    """
    return rows.join(others.hint("merge"), key, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those that may match `keys` on all its columns and those that can't.

    Each key sets three bits of one word in a sieve of bounded size, which is broadcast. Only the
    first part then needs an exact join. A crowded sieve makes that part larger, but loses no match.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word = pmod("_hash", lit(words))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    sieve = (
        keys.select(key_hash.alias("_hash"))
        .groupBy(word.alias("_word"))
        .agg(bit_or(bits).alias("_bits"))
    )
    tested = (
        rows.withColumn("_hash", key_hash)
        .withColumn("_word", word)
        .join(broadcast(sieve), "_word", "left")
    )
    may_match = col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    return tested.filter(may_match).select(rows.columns), tested.filter(
        ~may_match
    ).select(rows.columns)


def broadcast_if_small(
    lookup: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Compute a narrow lookup table now, and broadcast it if it has at most `row_limit` rows.

    The planner can't tell that an aggregate of a large table is tiny, and would shuffle the other
    side before finding out. A lookup that is over the limit comes back as it is, for a shuffle join.
    """
    small = materialize_if_small(lookup, row_limit)
    return lookup if small is None else broadcast(small)
