"""Connected components of a document graph, computed by iterative star contraction.

Each iteration contracts every batch of edges into stars rooted at its lowest-ranked nodes. A node
in several stars adds edges between their roots, and these edges form the next iteration's graph.
The first iteration ranks nodes by ID, which suits edges that already point to a group's first
document. Later iterations rank pseudorandomly, so each eliminates a constant fraction of the nodes
and even long chains converge quickly.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import Batches, mix64
from quoteloom.llm.relational import join_lookup, store


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_to_stars(batches: Batches, step: int) -> Batches:
    for batch in batches:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        ranks = (
            mix64(mix64(endpoints.view(np.uint64)) + np.uint64(step))
            if step
            else endpoints
        )
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _find_component_roots(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the edges ``(a, b)`` to ``component_id``, its lowest reachable ID."""
    labels_by_step = []
    for step in itertools.count():
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
            "rebalance", "a"
        )
        # Materialize the edges so tasks read evenly sized splits instead of tiny shuffle
        # partitions. Larger batches contract the graph much further.
        symmetric_edges = store(symmetric_edges.sortWithinPartitions("a"), "links")
        if labels_by_step and symmetric_edges.isEmpty():
            break
        stars = symmetric_edges.mapInArrow(
            partial(_contract_to_stars, step=step), "node long, root long"
        )
        stars = store(stars, "stars")
        labels_by_step.append(
            store(stars.groupBy("node").agg(F.min("root").alias("leader")), "leaders")
        )
        edges = stars.join(labels_by_step[-1], "node").where("root <> leader")
        edges = edges.selectExpr("root AS a", "leader AS b")

    labels = labels_by_step.pop()
    for earlier_labels in reversed(labels_by_step):
        final_labels = labels.toDF("leader", "final")
        labels = join_lookup(
            earlier_labels, final_labels, "leader", how="left", salt_by="node"
        )
        labels = labels.selectExpr("node", "coalesce(final, leader) AS leader")
    labels = store(labels, "members")
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component_id"))
    components = join_lookup(labels, component_ids, "leader", salt_by="node")
    return components.selectExpr("node AS doc_id", "component_id")
