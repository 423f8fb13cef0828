"""Distributed connected components for graphs that may not fit on a single machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.rows import stored

# Approximate limit on the edges of one node that a task joins. A node with a higher degree is a hub.
LINKS_PER_TASK = 100_000

# Maximum number of hubs to broadcast. Any other node has less than 2 / _MAX_HUBS of all edges.
_MAX_HUBS = 10_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for ``edges(node, other)``, labeling each component by one of its nodes.

    Each iteration merges every node into the neighbor with the smallest hash, until no edges remain.
    This shrinks the graph by a constant factor regardless of path length (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). To handle skew, a hub's
    edges are partially aggregated before the shuffle and salted across several tasks for joins. Nodes
    that only have self-loops are omitted.
    """
    merges = []
    for seed in count():
        normalized = edges.filter("node != other").selectExpr(
            "least(node, other)", "greatest(node, other)"
        )
        edges = stored(normalized.toDF("node", "other").distinct())
        if edges.isEmpty():
            break
        nodes = stored(_find_merge_targets(edges, seed))
        targets = nodes.drop("degree")
        hubs = _find_hubs(nodes, links_per_task)
        merges.append((targets, hubs))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", targets, hubs), "other", targets, hubs
        )

    # Only neighbors merge into a node, so any skewed merge target is one of that iteration's hubs.
    labels = merges.pop()[0] if merges else edges.toDF("node", "component")
    for targets, hubs in reversed(merges):
        labels = stored(_relabel_nodes(targets, "component", labels, hubs))
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node: str):
        return F.xxhash64(F.lit(seed), node)

    target = F.when(priority("node") < priority("other"), F.col("node")).otherwise(
        F.col("other")
    )
    endpoints = edges.select(
        target.alias("target"), F.explode(F.array("node", "other")).alias("node")
    )
    component = F.min_by("target", priority("target")).alias("component")
    return endpoints.groupBy("node").agg(component, F.count("*").alias("degree"))


def _find_hubs(nodes: DataFrame, links_per_task: int) -> DataFrame:
    """Return the highest-degree nodes and the number of ``tasks`` to spread each one's edges across."""
    hubs = (
        nodes.filter(F.col("degree") > links_per_task)
        .orderBy(F.desc("degree"), "node")
        .limit(_MAX_HUBS)
    )
    return hubs.select("node", F.ceil(F.col("degree") / links_per_task).alias("tasks"))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Replace the nodes in a column with their labels, using a salted join that replicates hub labels."""

    def add_task_count(rows: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(hubs.toDF(column, "tasks")), column, "left"
        ).fillna({"tasks": 1})

    salted = add_task_count(df).withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), "tasks")
    )
    salts = F.expr("explode(sequence(0L, tasks - 1)) AS salt")
    replicated_labels = add_task_count(labels.toDF(column, "label")).select(
        column, "label", salts
    )
    joined = salted.join(replicated_labels.hint("merge"), [column, "salt"], "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)
