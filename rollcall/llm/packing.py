"""Pack chunks into training sequences by shortest-pack-first histogram packing (Krell et al., 2021).

Packing is planned on the histogram of chunk lengths, whose size depends on the sequence length rather
than the corpus size. The plan consists of patterns such as "3000 + 2 x 500", each with a sequence
count. Chunks are then assigned to sequences by their rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from rollcall.frames import create_local_dataframe
from rollcall.llm.rows import assign_row_numbers, unwrap_rows
from rollcall.llm.token_ids import ID_TYPE

_RUN_SCHEMA = "length bigint, first bigint, stop bigint, times bigint, first_sequence bigint, first_offset bigint"


class PackingPattern(NamedTuple):
    """A layout of (chunk length, count) `parts` totaling `used` tokens, and the number of `sequences` that use it."""

    used: int
    parts: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, count: int, num_sequences: int) -> PackingPattern:
        """Return a pattern for `num_sequences` of these sequences, each extended by `count` chunks of `length`."""
        parts = dict(self.parts)
        parts[length] = parts.get(length, 0) + count
        return PackingPattern(
            self.used + length * count, tuple(parts.items()), num_sequences
        )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the shortest packs. New packs are opened only when none has room."""
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0].used + length <= capacity:
                shortest, count = heapq.heappop(packs), 1
            else:
                count = min(capacity // length, remaining)
                shortest = PackingPattern(0, (), remaining // count)
            num_extended = min(shortest.sequences, remaining)
            heapq.heappush(packs, shortest.plus(length, count, num_extended))
            if num_extended < shortest.sequences:
                heapq.heappush(
                    packs,
                    shortest._replace(sequences=shortest.sequences - num_extended),
                )
            remaining -= num_extended * count
    return sorted(packs, reverse=True)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, both zero-based and without gaps.

    `chunks` must have `doc_id`, `start` and a `length` from 1 to `capacity`, as produced by
    `tokenize_and_chunk`; any other length raises `ValueError`. Chunks of equal length are assigned in
    order of `doc_id` (nulls first) and `start`. Duplicate chunks each get their own position.
    """
    ranked, _ = assign_row_numbers(chunks, [col("length"), col("doc_id"), col("start")])
    ranked = ranked.withColumn("length", col("row.length").cast("long"))
    histogram = dict(ranked.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    # Safe to broadcast: a length adds at most two patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    runs = broadcast(
        create_local_dataframe(
            chunks.sparkSession, _runs(histogram, capacity), _RUN_SCHEMA
        )
    )
    assigned = ranked.join(runs, "length").filter("number >= first AND number < stop")
    # Assign consecutive ranks round-robin to spread copies of a document across sequences.
    assigned = assigned.withColumn(
        "sequences", expr("(stop - first) div times")
    ).selectExpr(
        "row",
        "first_sequence + (number - first) % sequences AS sequence_id",
        "first_offset + (number - first) div sequences * length AS offset",
    )
    return unwrap_rows(assigned, "sequence_id", "offset")


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Assemble packed chunks with `ids` into sequences: `sequence_id`, padded `input_ids`, and `segments`.

    The segments list each chunk's `offset`, `length`, `doc_id` and `start`, for building the attention mask.
    """

    def pad(buffers: pa.Array) -> pa.Array:
        ids = np.full((len(buffers), capacity), pad_id, np.int32)
        for row, buffer in zip(ids, buffers.to_pylist()):
            row[: len(buffer) // ID_TYPE.itemsize] = np.frombuffer(buffer, ID_TYPE)
        return pa.ListArray.from_arrays(
            np.arange(0, ids.size + 1, capacity, dtype=np.int32), ids.ravel()
        )

    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            arrow_udf(pad, "array<int>")(concatenated_ids).alias("input_ids"),
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def _runs(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks, ordered by length, that fills each part of each pattern."""
    lengths = sorted(histogram)
    next_rank = Counter(
        dict(
            zip(
                lengths,
                accumulate((histogram[length] for length in lengths), initial=0),
            )
        )
    )
    first_sequence = 0
    for pattern in plan_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.parts:
            first_rank = next_rank[length]
            next_rank[length] += count * pattern.sequences
            yield length, first_rank, next_rank[length], count, first_sequence, offset
            offset += length * count
        first_sequence += pattern.sequences
