from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from rollcall.frames import create_local_dataframe
from rollcall.llm import embedding_dedup
from rollcall.llm.embedding_dedup import GraphIndexConfig, find_near_duplicate_vectors
from rollcall.llm.proximity_graph import SearchBatch, build_graph, medoid, robust_prune
from rollcall.llm.vector_shards import assign_overlapping_shards
from tests.llm.corpus import components, row_multiset, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"
THRESHOLD = 0.93


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosines(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Generate unit vectors with exactly the given cosine similarities to `vectors`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    """Isolated vectors, pairs above and below the threshold, a chain, and a loose cluster with a third of all rows."""
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(500, 32)))
    paired_vectors = vectors_at_cosines(
        rng, base_vectors[:200], rng.uniform(0.91, 0.97, 200)
    )
    cluster = vectors_at_cosines(
        rng, base_vectors[[499] * 350], rng.uniform(0.95, 0.999, 350)
    )
    chain = [base_vectors[498:499]]
    for _ in range(30):
        chain.append(vectors_at_cosines(rng, chain[-1], np.array([0.95])))
    return rng.permutation(
        np.vstack(
            [base_vectors, paired_vectors, cluster, *chain[1:], base_vectors[:20]]
        )
    )


def test_sharded_search_has_high_recall_and_no_false_positives(spark, cloud):
    adjacency = (cloud @ cloud.T >= THRESHOLD) & ~np.eye(len(cloud), dtype=bool)
    true_degrees = adjacency.sum(axis=1)
    true_components = components(range(len(cloud)), zip(*np.nonzero(adjacency)))
    rows = [
        (vec_id, (vector * (1 + vec_id % 3)).tolist(), 0)
        for vec_id, vector in enumerate(cloud)
    ]

    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, SCHEMA),
        THRESHOLD,
        GraphIndexConfig(shard_size=200),
    )

    actual = result_df.orderBy("vec_id").toPandas()
    recall = min(
        actual.n_links.sum() / true_degrees.sum(),
        (actual.n_links[true_degrees > 0] / true_degrees[true_degrees > 0]).mean(),
    )
    assert (actual.n_links <= true_degrees).all() and actual.n_links.sum() % 2 == 0
    assert recall > 0.97 and actual.audited_recall[0] == pytest.approx(recall)
    assert all(
        root in true_components[vec_id]
        for vec_id, root in enumerate(actual.component_id)
    )
    assert (
        np.mean(
            [
                root == min(true_components[vec_id])
                for vec_id, root in enumerate(actual.component_id)
            ]
        )
        > 0.97
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_handles_edge_case_vectors(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0, -math.inf],
    ]
    rows = [
        *((vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[
            (20, [1.0, 0.0], 0),
            (20, [1.0, 0.0], 0),
            (21, [1.0, -0.0], 0),
            (22, [1e300, 0.0], 0),
        ],
        *[
            (23, [1.0, 0.0], None),
            (24, [1.0, 0.0], None),
            (25, [1.0, 0.0, 0.0], 0),
            (None, [1.0, 0.0], 0),
        ],
        *[(30, [1.0, 0.0], 1), (31, make_unit_vector(THRESHOLD + 1e-9), 1)],
        *[(32, [1.0, 0.0], 2), (33, make_unit_vector(THRESHOLD - 1e-9), 2)],
    ]

    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).coalesce(1),
        THRESHOLD,
    )

    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(14), 23, 24, 25, None, 32, 33]
    ]
    expected_matches = [
        *[(20, 2, 20, True)] * 2,
        (21, 2, 20, False),
        (22, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert row_multiset(result_df.drop("audited_recall")) == Counter(
        expected_singletons + expected_matches
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_local_dataframe(spark, [], SCHEMA), THRESHOLD
        ).collect()
        == []
    )


def test_raises_when_index_fails_recall_audit(spark, cloud, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", 1)
    vectors_df = create_local_dataframe(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(cloud)],
        SCHEMA,
    )

    with pytest.raises(RuntimeError, match="recall"):
        find_near_duplicate_vectors(
            vectors_df, THRESHOLD, GraphIndexConfig(degree=1, effort=0)
        )


def test_shards_are_bounded_and_overlap_for_collinear_vectors(spark):
    vectors_df = spark.range(1, 601).selectExpr(
        "0L AS group", "id AS node", "array(double(id), 2D * id) AS vector"
    )

    assignments = assign_overlapping_shards(
        vectors_df, shard_size=100, overlap=2, seed=0
    ).toPandas()

    assert assignments.groupby("shard").size().max() <= 100
    assert assignments.groupby("node").shard.nunique().min() >= 2
    assert sorted(assignments.node[assignments.home]) == list(range(1, 601))


def test_greedy_search_from_medoid_has_high_recall_and_visits_few_nodes():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(1000, 12))).astype(
        np.float32
    )

    adjacency = build_graph(vectors, degree=16, effort=12, seed=0)

    similarities = (
        SearchBatch(
            adjacency,
            vectors,
            vectors,
            np.tile(np.arange(1000) == medoid(vectors), (1000, 1)),
        )
        .descend(12)
        .cosines
    )
    assert adjacency.sum(axis=1).max() <= 16 and not adjacency.diagonal().any()
    assert (
        np.isfinite(similarities.diagonal()).mean() > 0.98
        and np.isfinite(similarities).mean() < 0.2
    )


def test_robust_prune_drops_candidates_covered_by_closer_neighbor():
    angles = np.array([0, 0.1, 0.15, -0.3, 2.5])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])

    def get_neighbors(alpha: float) -> list[int]:
        return np.flatnonzero(
            robust_prune(
                vectors, np.array([0]), vectors[:1] @ vectors.T, alpha, degree=4
            )
        ).tolist()

    assert get_neighbors(alpha=1.0) == [1, 3]
    assert get_neighbors(alpha=1.2) == [1, 3, 4]
