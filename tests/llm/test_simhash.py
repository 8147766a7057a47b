from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from rollcall.frames import create_local_dataframe
from rollcall.llm import jobs
from rollcall.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, components, documents, prose, row_multiset


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes) / 2
    )


def near_duplicate_components(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, set]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def brute_force_clusters(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    clusters = near_duplicate_components(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in clusters[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_job_matches_brute_force(spark, tiny):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    ]

    result = jobs.simhash_duplicates(spark, tiny).collect()

    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in result)
    assert Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in result
    ) == brute_force_clusters(rows)
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


def test_edge_cases_and_chained_edits_match_brute_force(spark):
    words = prose(99, 3000).split(" ")
    edited_rows = [
        (100 + step, " ".join(words[: -1 - 8 * step]), "a") for step in range(40)
    ]

    result = find_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + edited_rows), tile_size=4
    ).collect()

    unsigned_rows = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert unsigned_rows == brute_force_clusters(EDGE_CASE_ROWS + edited_rows)
    assert (
        len({row.component_id for row in result})
        < len({row.fingerprint for row in result}) - 10
    )


@pytest.mark.parametrize("distance, shared_blocks", [(3, 1), (3, 2), (2, 3)])
def test_edges_are_sparse_and_preserve_components_in_skewed_buckets(
    spark, distance, shared_blocks
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64)] * 300 + [rng.getrandbits(64) for _ in range(60)] * 3
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in centers
    ]
    fingerprints = {
        (center ^ mask) - 2**63 for center, mask in zip(centers, flip_masks)
    }

    edges = build_similarity_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        shared_blocks,
        16,
    ).collect()

    assert components(fingerprints, edges) == near_duplicate_components(
        fingerprints, distance
    )
    assert len(edges) < 2 * len(fingerprints)


def test_dedup_keeps_one_unmodified_row_per_cluster(odd_docs, no_docs):
    deduplicated = row_multiset(drop_near_duplicates(odd_docs))

    assert deduplicated <= row_multiset(odd_docs)
    assert Counter(row[0] for row in deduplicated.elements()) == Counter(
        [1, 4, 5, 7, 8, 9, 10, 11, 11, None, -(2**63)]
    )
    assert drop_near_duplicates(no_docs).collect() == []
