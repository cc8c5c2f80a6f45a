"""Connected components of a symbol graph, computed by randomized contraction.

Each step maps every node to the lowest-hashing node among itself and its neighbours, then relabels
the edges. A constant fraction of the nodes is eliminated per step, so even a long chain needs only
a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database Connected Component Analysis",
2020).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.runtime import materialize


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(step), name), F.col(name).alias("node"))
        for name in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = df.join(representatives.toDF(column, "leader"), column, "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def connected_components(symbols: DataFrame, symbol_pairs: DataFrame) -> DataFrame:
    """Label each ``symbol`` with its ``cluster`` (the smallest member symbol) and ``cluster_size``.

    ``symbol_pairs`` is an edge list with two symbol columns.
    """
    members = symbols.select("symbol", F.col("symbol").alias("component"))
    edges = materialize(symbol_pairs.toDF("a", "b"), "edges")
    for step in itertools.count():
        if edges.isEmpty():
            break
        representatives = materialize(_select_representatives(edges, step), "leaders")
        members = _relabel_nodes(members, "component", representatives)
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        )
        edges = materialize(relabeled.where("a <> b").distinct(), "edges")
    clusters = members.groupBy("component").agg(
        F.min("symbol").alias("cluster"), F.count("*").alias("cluster_size")
    )
    return members.join(clusters, "component").drop("component")
