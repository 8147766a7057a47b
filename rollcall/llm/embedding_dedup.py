"""Near-duplicate embedding detection using range search in a robust-pruned proximity graph.

The graph is built on overlapping cluster shards, and each vector's adjacency lists are merged. Every
vector is then used as a query, starting from its shards' medoids and its own node, and the search
expands while it finds vectors in range. If their lists point to another shard, the search continues
there in the next pass. Matches are verified in double precision. Tasks emit only per-vector edge counts
and enough edges to preserve connectivity, so large near-duplicate clusters are never output as all pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    flatten,
    forall,
    isnotnull,
    lit,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.frames import union_all
from rollcall.llm.components import connected_components, compute_stars_from_indices
from rollcall.llm.proximity_graph import (
    SearchBatch,
    build_graph,
    iter_batches,
    medoid,
    paired_cosines,
)
from rollcall.llm.rows import cogroup_in_blocks, with_join_hint, uniform
from rollcall.llm.vector_shards import assign_overlapping_shards, to_unit_vectors
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.operators.vector_sums import iter_group_indices
from rollcall.sources.scratch import materialize

log = logging.getLogger(__name__)

# The search traverses vectors within this multiple of the maximum match distance.
_DETOUR = 1.4

# Upper bound on the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-4

_ATTEMPTS = 3

# Each row holds a node's edge count (`links`), a `root` it is connected to, or the next `shard` and `entry` to search.
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["node", "links", "root", "shard", "entry"], pa.int64())
)


@dataclass(frozen=True)
class GraphIndexConfig:
    """Graph index parameters: `degree` edges per vector and shard, and `effort` greedy steps per search."""

    shard_size: int = 2048
    overlap: int = 2
    degree: int = 24
    effort: int = 16
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    config: GraphIndexConfig = GraphIndexConfig(),
    min_recall: float = 0.9,
    audit_size: int = 4096,
) -> DataFrame:
    """Match vectors with the same `label` and dimension whose `embedding` cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the connected component), `kept` and
    `audited_recall` for every row. There are no false positives, but matches may be missed, so recall is
    measured by brute force on up to `audit_size` random vectors. If it is below `min_recall`, the search
    is retried with a more accurate index. Raises RuntimeError after three failed attempts.

    A row has no matches if its id or label is null, or its vector is null, empty or zero or has a null
    or non-finite element. Identical vectors match each other. Rows that share an id are treated as one
    vector: if they differ, the representative is chosen by hash.
    """
    ids = vectors.select(col("vec_id").cast("long").alias("vec_id"))
    valid_vectors = _prepare_valid_vectors(vectors)
    join_keys = ["node", "content"]
    content_hashes = materialize(
        valid_vectors.groupBy("node").agg(F.min("content").alias("content")), "contents"
    )
    distinct_hashes = content_hashes.groupBy("content").agg(
        F.min("node").alias("node"), count("*").alias("copies")
    )
    points = materialize(
        sort_merge_join(
            valid_vectors.dropDuplicates(join_keys),
            distinct_hashes.repartition(*join_keys),
            join_keys,
        ),
        "points",
    )
    results, recall = _search_with_recall_check(
        points.drop("content"), threshold, config, min_recall, audit_size
    )

    roots = connected_components(results.where("root IS NOT NULL"))
    point_stats = sort_merge_join(
        sort_merge_join(points.drop("vector"), _count_edges(results), ["node"], "left"),
        roots,
        ["node"],
        "left",
    )
    stats_by_id = join_to_parent(
        content_hashes.toDF("vec_id", "content"), point_stats, ["content"]
    )
    component_id = coalesce("root", "node", "vec_id")
    return join_to_parent(ids, stats_by_id, ["vec_id"], "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows eligible for matching, with their `vector`, `group` key and 128-bit `content` hash."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    is_normalizable = is_finite & exists("embedding", lambda x: x != 0)
    return vectors.where(
        isnotnull("vec_id") & isnotnull("label") & is_normalizable
    ).selectExpr(
        "bigint(vec_id) AS node",
        "embedding AS vector",
        "xxhash64(label, size(embedding)) AS group",
        "struct(xxhash64(1, label, embedding) AS high, xxhash64(2, label, embedding) AS low) AS content",
    )


def _search_with_recall_check(
    points: DataFrame,
    threshold: float,
    config: GraphIndexConfig,
    min_recall: float,
    audit_size: int,
) -> tuple[DataFrame, float]:
    exact_counts = materialize(
        _sample_exact_edge_counts(points, threshold, audit_size, config.seed), "audit"
    )
    for _ in range(_ATTEMPTS):
        results = _range_search(
            points, _build_merged_graph(points, config), threshold, config
        )
        comparison = sort_merge_join(
            exact_counts, _count_edges(results), ["node"], "left"
        ).fillna(0)
        # Large clusters dominate micro-averaged recall, while isolated pairs dominate macro-averaged recall.
        (recall,) = comparison.selectExpr(
            "least(1.0D, sum(links) / sum(exact), avg(links / exact))"
        ).first()
        log.info("The audit found a recall of %.4f with %s", recall, config)
        if recall >= min_recall:
            return results, recall
        config = replace(
            config,
            overlap=config.overlap + 1,
            degree=2 * config.degree,
            effort=2 * config.effort + 1,
        )
    raise RuntimeError(
        f"The search reached a recall of only {recall:.3f}; use larger shards or a higher threshold"
    )


def _count_edges(results: DataFrame) -> DataFrame:
    return (
        results.where("links IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _build_merged_graph(points: DataFrame, config: GraphIndexConfig) -> DataFrame:
    """Return the members of every shard, each with all its `shards` and its `neighbors` merged across them."""
    members = assign_overlapping_shards(
        points, config.shard_size, config.overlap, config.seed
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        edges = build_graph(
            to_unit_vectors(shard["vector"]).astype(np.float32),
            config.degree,
            config.effort,
            config.seed,
        )
        neighbors = pa.array([nodes[row] for row in edges], pa.list_(pa.int64()))
        return pa.table(
            {"shard": shard["shard"], "node": nodes, "neighbors": neighbors}
        )

    adjacency_lists = members.groupBy("shard").applyInArrow(
        build_shard_graph, "shard bigint, node bigint, neighbors array<bigint>"
    )
    merged_lists = adjacency_lists.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbors"))).alias("neighbors"),
        collect_list("shard").alias("shards"),
    )
    return materialize(sort_merge_join(members, merged_lists, ["node"]), "graph")


def _range_search(
    points: DataFrame, graph: DataFrame, threshold: float, config: GraphIndexConfig
) -> DataFrame:
    """Run a range search for every vector. Each query visits a shard at most once, which guarantees termination."""

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            _search_shard(queries, shard.sort_by("node"), threshold, config.effort)
            if len(queries)
            else []
        )
        return pa.concat_tables(
            [_SEARCH_RESULT_SCHEMA.empty_table(), *map(pa.table, results)],
            promote_options="default",
        )

    def search_for_members(shard: pa.Table) -> pa.Table:
        return search(shard.append_column("entry", shard["node"]), shard)

    schema = from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    visit_keys = ["node", "shard"]
    results = [
        materialize(
            graph.groupBy("shard").applyInArrow(search_for_members, schema), "reports"
        )
    ]
    visited = [graph.select(visit_keys)]
    while True:
        frontier = (
            results[-1]
            .where("shard IS NOT NULL")
            .groupBy(visit_keys)
            .agg(F.min("entry").alias("entry"))
        )
        frontier = materialize(
            sort_merge_join(frontier, union_all(visited), visit_keys, "left_anti"),
            "onward",
        )
        if frontier.isEmpty():
            return union_all(results)
        visited.append(frontier.select(visit_keys))
        queries = materialize(
            points.drop("group").join(with_join_hint(frontier), "node"), "visitors"
        )
        blocks = cogroup_in_blocks(queries, graph, "shard", "node", config.shard_size)
        results.append(materialize(blocks.applyInArrow(search, schema), "reports"))


def _search_shard(
    queries: pa.Table, shard: pa.Table, threshold: float, effort: int
) -> Iterator[dict]:
    """Run queries against one shard. Each edge is counted once: by its larger node, in the smaller node's home shard."""
    nodes, copies, is_home = (
        shard[name].to_numpy() for name in ("node", "copies", "home")
    )
    query_nodes, query_copies, entry_nodes = (
        queries[name].to_numpy() for name in ("node", "copies", "entry")
    )
    shard_vectors = to_unit_vectors(shard["vector"])
    query_vectors = to_unit_vectors(queries["vector"])
    shard_vectors_f32 = shard_vectors.astype(np.float32)
    adjacency = _get_shard_edges(shard)
    medoid_node = nodes[medoid(shard_vectors)]
    member_idx, member_shards = _explode_lists(shard["shards"])
    target_shards, member_shards = np.unique(member_shards, return_inverse=True)
    all_nodes = np.append(nodes, query_nodes)
    min_cosine = 1 - _DETOUR**2 * (1 - threshold) - _ROUNDING_TOLERANCE

    for query_idx in iter_batches(np.arange(len(query_nodes))):
        start_mask = (nodes == medoid_node) | (nodes == entry_nodes[query_idx, None])
        searches = (
            SearchBatch(
                adjacency,
                shard_vectors_f32,
                query_vectors[query_idx].astype(np.float32),
                start_mask,
            )
            .descend(effort)
            .widen(min_cosine)
        )
        in_range = searches.cosines >= threshold - _ROUNDING_TOLERANCE

        rows, hits = np.nonzero(
            in_range & is_home & (nodes < query_nodes[query_idx, None])
        )
        is_match = (
            paired_cosines(query_vectors[query_idx], rows, shard_vectors, hits)
            >= threshold
        )
        rows = query_idx[rows[is_match]]
        hits = hits[is_match]
        endpoints = np.stack([len(nodes) + rows, hits])
        edge_counts = np.bincount(
            endpoints.ravel(),
            np.append(copies[hits], query_copies[rows]),
            len(all_nodes),
        )
        yield {
            "node": all_nodes[edge_counts > 0],
            "links": edge_counts[edge_counts > 0].astype(np.int64),
        }
        yield dict(
            zip(["node", "root"], compute_stars_from_indices(all_nodes, endpoints))
        )

        rows, cols = np.nonzero(
            in_range[:, member_idx]
            & (nodes[member_idx] != query_nodes[query_idx, None])
        )
        entry_idx = np.full((len(query_idx), len(target_shards)), -1)
        entry_idx[rows, member_shards[cols]] = member_idx[cols]
        rows, cols = np.nonzero(entry_idx >= 0)
        yield {
            "node": query_nodes[query_idx[rows]],
            "shard": target_shards[cols],
            "entry": nodes[entry_idx[rows, cols]],
        }


def _explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    return (
        np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def _get_shard_edges(shard: pa.Table) -> np.ndarray:
    """Build a shard's merged adjacency matrix, symmetrized because pruning leaves many nodes in dense clusters with no in-edges."""
    nodes = shard["node"].to_numpy()
    sources, neighbors = _explode_lists(shard["neighbors"])
    targets = np.searchsorted(nodes, neighbors) % len(nodes)
    in_shard = nodes[targets] == neighbors
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[sources[in_shard], targets[in_shard]] = True
    return adjacency | adjacency.T


def _sample_exact_edge_counts(
    points: DataFrame, threshold: float, audit_size: int, seed: int
) -> DataFrame:
    """Compute `exact` edge counts for a random sample of nodes by scanning all points. Nodes without edges are omitted."""
    random_value = uniform(seed, "node")
    sample = (
        points.where(random_value * points.count() < 2 * audit_size)
        .orderBy(random_value)
        .limit(audit_size)
        .toArrow()
    )
    queries_by_group = {
        group: (
            sample["node"].to_numpy()[row_idx],
            to_unit_vectors(sample["vector"].take(row_idx)),
        )
        for group, row_idx in iter_group_indices(sample["group"].to_numpy())
    }

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, row_idx in iter_group_indices(batch["group"].to_numpy()):
                for block in map(
                    batch.take,
                    iter_batches(row_idx) if group in queries_by_group else [],
                ):
                    query_nodes, query_vectors = queries_by_group[group]
                    is_match = (
                        query_vectors @ to_unit_vectors(block["vector"]).T >= threshold
                    )
                    counts = (
                        is_match & (query_nodes[:, None] != block["node"].to_numpy())
                    ) @ block["copies"].to_numpy()
                    yield pa.record_batch(
                        {"node": query_nodes[counts > 0], "exact": counts[counts > 0]}
                    )

    return (
        points.mapInArrow(count_matches, "node bigint, exact bigint")
        .groupBy("node")
        .agg(F.sum("exact").alias("exact"))
    )
