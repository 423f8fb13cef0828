"""Connected components of a graph within each city, for grouping homes and neighbourhoods."""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.joins import lookup_join
from rooftally.sources.scratch import materialize

# Maximum number of edges that a single union-find task may process.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label the nodes of ``edges(city, node, other)`` as ``(city, node, component)``.

    Each component is identified by one of its nodes. Nodes with no edge to another node are omitted.

    While any city exceeds ``edges_per_task``, every node is contracted into its lowest-hash neighbour.
    Each round shrinks the graph by a constant factor, regardless of path length (Łącki, Mirrokni
    and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The remaining
    graph is labelled with union-find.
    """
    contractions = []
    for seed in count():
        edges = materialize(_normalize_edges(edges))
        if (
            edges.groupBy("city")
            .count()
            .filter(F.col("count") > edges_per_task)
            .isEmpty()
        ):
            break
        contractions.append(materialize(_find_merge_targets(edges, seed)))
        edges = _relabel(
            _relabel(edges, "node", contractions[-1]), "other", contractions[-1]
        )

    labels = _union_find(edges)
    for merge_targets in reversed(contractions):
        labels = _relabel(merge_targets, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("node != other").selectExpr(
        "city", "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return ordered.distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    ]
    return (
        edges.select(
            "city",
            F.least(*endpoints).alias("target"),
            F.explode(F.array("node", "other")).alias("node"),
        )
        .groupBy("city", "node")
        .agg(F.min("target")["name"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    renamed = labels.selectExpr("city", f"node AS {column}", "component AS _label")
    joined = lookup_join(df, renamed, ["city", column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _union_find(edges: DataFrame) -> DataFrame:
    def label_city_components(key: tuple, table: pa.Table) -> pa.Table:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for node, other in zip(table["node"].to_pylist(), table["other"].to_pylist()):
            parent[find_root(other)] = find_root(node)
        nodes = list(parent)
        node_type = table["node"].type
        return pa.table(
            {
                "city": pa.repeat(key[0], len(nodes)),
                "node": pa.array(nodes, node_type),
                "component": pa.array([find_root(node) for node in nodes], node_type),
            }
        )

    schema = edges.selectExpr("city", "node", "node AS component").schema.toNullable()
    return edges.groupBy("city").applyInArrow(label_city_components, schema)
