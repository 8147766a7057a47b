"""Incremental secret scanning across all file versions, applying each rule once per distinct content.

Each text is a blob identified by its SHA-256. A ledger records which rule versions have been applied to
each blob and where they matched, but never the secret itself. A run scans only the (blob, rule version)
pairs missing from the ledger, and then joins the findings back to every row with that content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from rollcall.llm.rows import with_join_hint, unwrap_rows
from rollcall.llm.text import limit_arrow_batch_size, sanitized_text
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.sources.scratch import materialize
from rollcall.sources.store import CatalogEntry, Store


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that matches `pattern` when capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier derived from the rule definition, so the ledger treats an edited rule as a new one."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the full code point spans of the leftmost non-overlapping matches, using `re.ASCII` semantics."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Password or token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credentials in well-known public formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\sA-Za-z0-9+/=]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

RULES = BASE_RULES + FORMAT_RULES

_FINDING_SCHEMA = "struct<rule: string, start: bigint, end: bigint>"
_LEDGER = CatalogEntry(
    "blob_scans", f"blob binary, rules array<string>, findings array<{_FINDING_SCHEMA}>"
)


class BlobLedger:
    """Scan history persisted in the store at `location`, or by default in an application-scoped temporary store."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self._store = Store.at(spark, location)

    def scans(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the versions of the `rules` applied and their `findings`."""
        return self._store.scan(self._store.extended(_LEDGER))

    def scan(
        self,
        versions_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan for secrets and return each row's `keys` (such as path and commit), hex `blob` hash and `findings`.

        A finding has a `kind`, and a `start` and exclusive `end` in code points. Findings are sorted by
        start offset, then by the order of `rules`; different kinds may overlap. Duplicate rows and rows
        with null keys are reported like any other row. Each run is committed to the ledger atomically.
        """
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("Give at least one rule, and each a kind of its own")
        limit_arrow_batch_size(versions_df.sparkSession)
        rule_versions = lit([rule.version for rule in rules])
        texts_df = versions_df.select(
            struct(*keys).alias("row"),
            unhex(sha2(sanitized_text(), 256)).alias("blob"),
            sanitized_text().alias("text"),
        )
        blob_refs_df = materialize(texts_df.drop("text"), "addresses")
        blobs_df = blob_refs_df.groupBy("blob").agg(
            count("*").alias("rows"), F.min(xxhash64("row")).alias("carrier")
        )
        scan_plan_df = sort_merge_join(
            blobs_df, self._by_blob("rules", self.scans()), ["blob"], "left"
        ).select(
            "blob",
            "rows",
            "carrier",
            array_except(rule_versions, coalesce("rules", array())).alias("rules"),
        )
        self._catch_up(texts_df, materialize(scan_plan_df, "work"), rules)

        findings_df = self._by_blob(
            "findings", self.scans().filter(size("findings") > 0)
        )
        report_df = join_to_parent(
            blob_refs_df,
            findings_df.withColumn("findings", _sorted_findings(rule_versions, rules)),
            ["blob"],
            "left",
        )
        report_df = report_df.withColumns(
            {"blob": lower(F.hex("blob")), "findings": coalesce("findings", array())}
        )
        return unwrap_rows(report_df, "blob", "findings")

    @staticmethod
    def _by_blob(column: str, scans_df: DataFrame) -> DataFrame:
        """Concatenate the `column` arrays across each blob's scans. A blob has at most one scan per rule version."""
        return scans_df.groupBy("blob").agg(flatten(collect_list(column)).alias(column))

    def _catch_up(
        self, texts_df: DataFrame, scan_plan_df: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Apply each blob's pending `rules` from `scan_plan_df`, reading the text from its representative (`carrier`) row.

        Most blobs occur once and need the same rules: all on the first run, none on later runs, or a newly
        added one. Only the other blobs are joined to the texts, which avoids a shuffle if they can be broadcast.
        """
        rule_set_counts = (
            scan_plan_df.groupBy("rules").agg(count("*").alias("blobs")).collect()
        )
        if not any(row.rules for row in rule_set_counts):
            return
        default_rules = lit(max(rule_set_counts, key=lambda row: row.blobs).rules).cast(
            "array<string>"
        )
        overrides_df = scan_plan_df.filter(
            (col("rows") > 1) | (col("rules") != default_rules)
        ).drop("rows")
        pending_df = join_to_parent(
            texts_df, with_join_hint(overrides_df), ["blob"], "left"
        ).withColumn("rules", coalesce("rules", default_rules))
        pending_df = pending_df.filter(
            "size(rules) > 0 AND coalesce(carrier = xxhash64(row), true)"
        ).select("blob", "rules", "text")
        rules_by_version = {rule.version: rule for rule in rules}
        findings_type = pa.list_(
            pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )

        def scan_text(
            content: pa.StringScalar, rule_versions: list[str]
        ) -> list[tuple[str, int, int]]:
            text = content.as_py()
            return [
                (version, *span)
                for version in rule_versions
                for span in rules_by_version[version].spans(text)
            ]

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                findings = list(
                    map(scan_text, batch["text"], batch["rules"].to_pylist())
                )
                yield batch.drop_columns("text").append_column(
                    "findings", pa.array(findings, findings_type)
                )

        scans_df = pending_df.mapInArrow(scan_batches, _LEDGER.schema).distinct()
        self._store.publish(
            self._store.extended(self._store.stage(_LEDGER.name, scans_df))
        )


def _sorted_findings(rule_versions: Column, rules: Sequence[Rule]) -> Column:
    """Filter `findings` to the current rule versions, sort them, and label each with its rule's kind."""
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(finding: Column) -> Column:
        rule_position = array_position(rule_versions, finding["rule"]).cast("int")
        return struct(
            finding["start"].alias("start"),
            rule_position.alias("place"),
            finding["end"].alias("end"),
        )

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["place"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    current_findings = F.filter(
        transform("findings", to_sort_key), lambda finding: finding["place"] > 0
    )
    return transform(sort_array(current_findings), resolve_kind)
