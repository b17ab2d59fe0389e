"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_skewed_lookup
from shelfcast.sources.scratch import materialize


def relabel(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_column`` with its ``label``, leaving unlabelled nodes unchanged."""
    joined = join_skewed_lookup(
        df,
        labels.selectExpr(f"node AS {node_column}", "label AS _label"),
        [node_column],
        "left",
    )
    return joined.withColumn(node_column, F.coalesce("_label", node_column)).drop(
        "_label"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges (``a``, ``b``) a ``label``: a representative node of its component.

    Each iteration contracts every node into the node with the lowest hash among itself and its
    neighbours. The graph is expected to shrink by a constant factor each time, so even a long chain
    takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    label_mappings = []
    edges = materialize(edges.select("a", "b").filter("a <> b"))
    while not edges.isEmpty():
        neighbours = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        candidates = (
            F.struct(
                F.xxhash64(F.lit(len(label_mappings)), endpoint).alias("draw"),
                F.col(endpoint).alias("label"),
            )
            for endpoint in "ab"
        )
        mapping = neighbours.groupBy("node").agg(
            F.min(F.least(*candidates))["label"].alias("label")
        )
        label_mappings.append(mapping)
        contracted = relabel(relabel(edges, "a", mapping), "b", mapping).filter(
            "a <> b"
        )
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    labels = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "label").limit(0)
    )
    for mapping in reversed(label_mappings):
        labels = relabel(mapping, "label", labels)
    return labels
