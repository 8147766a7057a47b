"""Exact deduplication against a persistent index of previously seen texts.

The index is a Spark table of digests, bucketed and sorted by digest. Incoming data is checked against it
with a sort-merge anti-join that shuffles only the incoming digests, and unmatched digests are appended.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, sha2, translate, unhex

from rollcall.llm.rows import doc_id, apply_dedup_decisions, text_hash
from rollcall.llm.text import sanitized_text
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.scratch import materialize, scratch_location

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest() -> Column:
    """Return the SHA-256 of `text` with ASCII letters lowercased and no other normalization."""
    return unhex(
        sha2(
            translate(sanitized_text(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), 256
        )
    )


class DigestIndex:
    """An index mapping the digest of each ingested text to the `keep_id` of its retained row.

    Opens the index at `location`, or creates it with `buckets` buckets (default: the number of
    shuffle partitions). The index is a plain directory that any later session can open, and supports
    only one writer at a time. Without a location, it lasts for the lifetime of the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        fs = HadoopFileSystem(spark)
        self._spark = spark
        self.location = fs.absolute(
            str(location or scratch_location(spark, "digest-index"))
        )
        layout_path = f"{self.location}/_layout.json"
        if not fs.exists(layout_path):
            default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            fs.create(layout_path, json.dumps({"buckets": buckets or default_buckets}))
        self.buckets = json.loads("".join(fs.lines(layout_path)))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index at {self.location} has {self.buckets} buckets; use copy_to to change that"
            )

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        with self._as_table() as table_name:
            return self._spark.table(table_name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose `digest` is not in the index. The index is read by bucket and never shuffled."""
        return sort_merge_join(digests, self.entries(), ["digest"], "left_anti")

    def take_in(self, docs: DataFrame) -> DataFrame:
        """Add the new texts in `docs` to the index and return a deduplication decision for each row.

        Returns `doc_id`, `keep_id`, `group_size` (rows of `docs` with this text), `kept`,
        `text_sha256` and `text_hash`. An already indexed text keeps its existing `keep_id`.
        Among new duplicates the largest id is retained, and a null id only if there is no other.
        Repeats of the retained row are all marked as kept. The operation is idempotent: rerunning it,
        e.g. after an interruption, appends only missing digests and returns the same result.
        """
        hashed = materialize(
            docs.select(doc_id(), text_hash(), text_digest().alias("digest")), "digests"
        )
        groups = hashed.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = materialize(groups, "groups")
        self._append(self.unseen(groups.drop("group_size")))

        resolved_groups = sort_merge_join(
            groups.drop("keep_id"), self.entries(), ["digest"]
        )
        return join_to_parent(hashed, resolved_groups, ["digest"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Index `docs` with `take_in` and return the retained rows unchanged, at most one per text."""
        decisions = materialize(
            self.take_in(docs).drop("keep_id", "group_size"), "decisions"
        )
        # Break ties between rows that share the retained id but differ in letter case.
        min_hashes = (
            decisions.filter("kept")
            .groupBy("text_sha256")
            .agg(F.min("text_hash").alias("chosen"))
        )
        decisions = join_to_parent(decisions, min_hashes, ["text_sha256"], "left")
        return apply_dedup_decisions(
            docs, decisions.withColumn("kept", expr("kept AND text_hash = chosen"))
        )

    def copy_to(self, location: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index with one sorted file per bucket, to compact small files or change the bucket count."""
        target_index = DigestIndex(self._spark, location, buckets or self.buckets)
        target_index._append(target_index.unseen(self.entries()))
        return target_index

    def _append(self, entries: DataFrame) -> None:
        with self._as_table() as table_name:
            entries.select("digest", "keep_id").repartition(
                self.buckets, "digest"
            ).write.insertInto(table_name)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the directory as an external table, since Spark bucketing requires the catalog."""
        name = f"digest_index_{uuid.uuid4().hex}"
        escaped = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped}'"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")
