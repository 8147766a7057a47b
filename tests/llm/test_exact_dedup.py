from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from rollcall.llm import jobs
from rollcall.llm.exact_dedup import DigestIndex, text_digest
from tests.llm.corpus import EDGE_CASE_ROWS, documents, row_multiset
from tests.support import assert_same_rows


def test_job_matches_reference_sql(spark, typical):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{typical}/documents.parquet'"
        )
        expected = connection.sql(jobs.EXACT_DUPLICATES_SQL).to_arrow_table()

    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.exact_duplicates(spark, typical), expected)


def test_edge_case_groups_match_brute_force(spark, odd_docs):
    ids_by_digest = defaultdict(list)
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    expected = Counter()
    for digest, ids in ids_by_digest.items():
        keep_id = max(set(ids) - {None}, default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )

    assert (
        row_multiset(DigestIndex(spark).take_in(odd_docs).drop("text_hash")) == expected
    )


def test_dedup_keeps_one_unmodified_row_per_text(spark, odd_docs, no_docs):
    uppercase_df = odd_docs.filter("doc_id = 6").replace(
        "two words", "TWO WORDS", "text"
    )

    deduplicated = row_multiset(
        DigestIndex(spark).drop_copies(odd_docs.union(uppercase_df))
    )

    assert deduplicated <= row_multiset(odd_docs.union(uppercase_df))
    expected_ids = [2, 3, 6, 7, 8, 9, 10, 11, 11, None, -(2**63), 2**63 - 1]
    assert Counter(row[0] for row in deduplicated.elements()) == Counter(expected_ids)
    assert DigestIndex(spark).drop_copies(no_docs).collect() == []


def test_incremental_dedup_uses_stored_index_and_is_idempotent(
    spark, tmp_path, capsys, as_if_large
):
    DigestIndex(spark, tmp_path / "first", buckets=3).take_in(
        documents(spark, [(1, "one"), (2, "two"), (3, "Two")])
    )
    location = (tmp_path / "first").rename(tmp_path / "it's moved")
    index = DigestIndex(spark, location)
    batch_df = documents(spark, [(7, "TWO"), (8, "three"), (9, "three")])

    for _ in range(2):
        decisions_df = index.take_in(batch_df).select("doc_id", "keep_id", "kept")
        assert sorted(decisions_df.collect()) == [
            (7, 3, False),
            (8, 9, False),
            (9, 9, True),
        ]
        assert row_multiset(index.entries(), "keep_id") == {(1,): 1, (3,): 1, (9,): 1}

    index.unseen(batch_df.select(text_digest().alias("digest"))).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1, "only the new digests are shuffled"
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, location, buckets=4)


def test_copy_to_writes_one_sorted_file_per_bucket(spark, tmp_path):
    index = DigestIndex(spark, buckets=2)
    for start in (0, 50):
        index.take_in(
            documents(
                spark, [(doc_id, str(doc_id)) for doc_id in range(start, start + 60)]
            )
        )

    index.copy_to(tmp_path, buckets=4)

    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and sum(map(len, digests_per_file)) == 110
    assert all(digests == sorted(digests) for digests in digests_per_file)
