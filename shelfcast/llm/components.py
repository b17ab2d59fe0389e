"""Connected components, each labelled by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_skewed_lookup
from shelfcast.sources.scratch import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration attaches every node to its smallest neighbour, redirects its other edges to that parent,
    and halves the depth of the resulting trees (based on Liu and Tarjan, "Simple concurrent connected
    components algorithms", 2022). Star graphs, the typical shape of a duplicate cluster, converge immediately;
    a chain takes O(log n) iterations. High-degree nodes only pass through aggregations and skew-tolerant joins.
    """
    edges_df = materialize(
        pairs_df.filter("a <> b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        with_parent_df = join_skewed_lookup(edges_df, parents_df, ["node"])
        redirected_df = join_skewed_lookup(
            with_parent_df, parents_df.toDF("root", "above"), ["root"], "left"
        ).selectExpr(
            "if(root = parent, node, parent) AS a",
            "coalesce(above, root) AS b",
            "root <> parent OR above IS NOT NULL AS moved",
        )
        next_edges_df = materialize(
            redirected_df.groupBy(
                F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
            )
            .agg(F.bool_or("moved").alias("moved"))
            .filter("node <> root")
        )
        edges_df = next_edges_df.drop("moved")
        if not next_edges_df.filter("moved").count():
            return edges_df
