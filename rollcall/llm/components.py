"""Distributed connected components.

Each task contracts its local edges into stars centered on the smallest node, and a join then redirects
each edge to its root's root. These are the small-star and large-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). No task has to hold a whole component, or even
all edges of one node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from rollcall.operators.joins import join_to_parent
from rollcall.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGE_BATCH_SIZE = 1 << 19


def compute_local_stars(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of the given edges and their roots, where a root is the smallest reachable node."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    return compute_stars_from_indices(nodes, endpoints.reshape(2, -1))


def compute_stars_from_indices(
    nodes: np.ndarray, endpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute stars for edges whose `endpoints` are indices into `nodes`. Each star's root is its lowest-index node."""
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def reduce_to_stars(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], at_once: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of edges to stars with the same connectivity, buffering about `at_once` edges at a time."""

    def contract_buffer(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(compute_local_stars(*map(np.concatenate, zip(*buffer)))),
            ["node", "root"],
        )

    buffer, num_edges = [], 0
    for endpoints in edges:
        buffer.append(endpoints)
        num_edges += len(endpoints[0])
        if num_edges >= at_once:
            yield contract_buffer(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield contract_buffer(buffer)


def connected_components(edges: DataFrame, at_once: int = EDGE_BATCH_SIZE) -> DataFrame:
    """Given undirected (`node`, `root`) edges, return each `node` with the smallest node in its component as `root`.

    The roots themselves have no output row.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_stars(
            ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches),
            at_once,
        )

    edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        edges_by_node = edges.hint("rebalance", "node").sortWithinPartitions("node")
        stars = materialize(
            edges_by_node.mapInArrow(contract_partition, EDGE_SCHEMA), "stars"
        )
        if _are_stars_disjoint(stars):
            return stars
        next_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        edges = join_to_parent(stars, next_roots, ["root"], "left").select(
            "node", coalesce("onward", "root").alias("root")
        )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that the stars are disjoint: every node that has a root appears in exactly one edge."""
    endpoints = stars.select(posexplode(array("node", "root")).alias("side", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return node_degrees.filter("side = 0 AND uses > 1").count() == 0
