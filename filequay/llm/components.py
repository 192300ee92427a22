"""Connected components by randomised contraction.

Each iteration draws a new pseudo-random node order, maps every node to the minimum of itself and
its neighbours, and remaps the edges to match. This removes a constant fraction of the nodes
regardless of topology, so even a chain converges in a logarithmic number of iterations. Each
iteration is materialized in the shared folder.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, expr

from filequay.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected by edges ``(a, b)`` with its component's unique ``label``."""
    mappings = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count:
        mappings.append(_select_min_neighbours(edges, seed=len(mappings)))
        edges, edge_count = _materialize_edges(
            _remap_nodes(_remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = _remap_nodes(mapping, "label", labels)
    return labels


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the materialized edges and their count."""
    observation = Observation()
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    materialized = materialize(
        distinct_edges.observe(observation, count("*").alias("links")), "links"
    )
    return materialized, observation.get["links"]


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    Uses an aggregation so that the edges of high-degree nodes are combined before the shuffle.
    """
    label_expr = f"if(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b) AS label"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", label_expr)
    min_label = expr(f"min_by(label, xxhash64(label, {seed})) AS label")
    return materialize(endpoints.groupBy("node").agg(min_label), "moves")


def _remap_nodes(df: DataFrame, node_column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(
        mapping.toDF("origin", "goal"), col(node_column) == col("origin"), "left"
    )
    return joined.withColumn(node_column, coalesce("goal", node_column)).drop(
        "origin", "goal"
    )
