"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import replace

import pandas as pd

from rollcall.frames import create_local_dataframe
from rollcall.llm import jobs
from rollcall.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobLedger, Rule
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, row_multiset
from tests.support import stop_before_publishing

ACCESS_KEY = "AKIA" + "X7" * 8
HEX = "0123456789abcdef" * 2
SECRET_TEXTS = [
    f"😀é PassWord\"  =  '{HEX}' and {ACCESS_KEY} then apikey:12345678",
    f"token=short7c secret: {ACCESS_KEY[:15]} {HEX[:31]} toKen=12345678 api_key\t=12345678",
    "password=token=12345678 passwd = 'a b c d e f'",
    f"{LONG_TEXT} API_KEY={HEX}",
    "https://someone:made-up@example.org",
]

REFERENCE_RULES = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    digest = hashlib.sha256(",".join(span for _, _, span in spans).encode()).hexdigest()
    return doc_id, counts[0], counts[1], counts[2], digest


def test_job_matches_reference_scan(spark, tiny, tmp_path):
    corpus_texts = pd.read_parquet(f"{tiny}/documents.parquet").text
    rows = [
        *enumerate(SECRET_TEXTS * 2, start=100),
        *enumerate(corpus_texts, start=1000),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = jobs.secret_findings(spark, tmp_path).collect()

    assert Counter(row[:5] for row in actual) == Counter(
        reference_report(*row) for row in rows
    )
    spans = {row.doc_id: row.spans for row in actual}
    assert spans[100] == "assign:3:50,hex:18:50,access:56:76,assign:82:97"
    assert (spans[104], spans[1]) == ("url_password:5:24", "")


def test_format_rules_match_known_secret_formats_and_ignore_prose():
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    samples = {
        "private_key": f"{pem_boundary.format('BEGIN')}\nbWFkZSB1cA==\n{pem_boundary.format('END')}",
        "web_token": ".".join(["eyJ" + "a" * 9, "eyJ" + "b" * 9, "c" * 9]),
        "repository_token": "ghp_" + "Z" * 36,
        "url_password": "://someone:made-up@",
    }

    for rule in FORMAT_RULES:
        assert rule.spans(f"{samples[rule.kind]} and more") == [
            (0, len(samples[rule.kind]))
        ]
        assert rule.spans(f"{LONG_TEXT} https://example.org:8080/a@b") == []


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a.py", 1, ACCESS_KEY),
        ("a.py", 2, "cleaned"),
        ("copy.py", 2, ACCESS_KEY),
        ("b.py", 2, "pin 1234"),
    ]
    pin_rule = Rule("pin", r"pin (\d+)", group=1, min_length=4)

    def scan(rows: list[tuple], rules: list[Rule]) -> tuple[dict, int]:
        """Return the finding kinds per flagged file version and the cumulative count of scanned (blob, rule) pairs."""
        ledger = BlobLedger(spark, tmp_path)
        versions_df = create_local_dataframe(
            spark, rows, "path string, commit int, text string"
        )
        flagged_rows = (
            ledger.scan(versions_df.coalesce(2), ["path", "commit"], rules)
            .where("size(findings) > 0")
            .collect()
        )
        kinds_by_version = {
            (row.path, row.commit): [finding.kind for finding in row.findings]
            for row in flagged_rows
        }
        return kinds_by_version, sum(len(row.rules) for row in ledger.scans().collect())

    expected_findings = {("a.py", 1): ["access"], ("copy.py", 2): ["access"]}
    with stop_before_publishing():
        scan(history, BASE_RULES)
    assert scan(history, BASE_RULES) == (expected_findings, 3 * 3)

    history += [("moved.py", 3, ACCESS_KEY), ("c.py", 3, "new")]
    expected_findings[("moved.py", 3)] = ["access"]
    assert scan(history, [*BASE_RULES, pin_rule]) == (
        expected_findings | {("b.py", 2): ["pin"]},
        4 * 4,
    )

    updated_rules = [*BASE_RULES, replace(pin_rule, min_length=5)]
    assert (
        scan(history, updated_rules)
        == scan(history, updated_rules)
        == (expected_findings, 4 * 5)
    )


def test_handles_conflicting_columns_duplicate_rows_and_empty_input(
    spark, odd_docs, no_docs
):
    ledger = BlobLedger(spark)
    key_cols = ["doc_id", "row", "rules"]

    assert ledger.scan(no_docs).collect() == []
    assert row_multiset(ledger.scan(odd_docs, key_cols), *key_cols) == row_multiset(
        odd_docs, *key_cols
    )
    assert ledger.scans().count() == len({text or "" for _, text, _ in EDGE_CASE_ROWS})
