"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from cupel.llm.frames import join_side, store
from cupel.operators.frames import MaterializedFrame


def connected_components(edges_df: DataFrame) -> MaterializedFrame:
    """Reduce edges (``node``, ``other``) to one edge from each node to the smallest node in its component.

    That root node has no row of its own, so the result can be extended with new edges and passed in again.
    The iteration count is roughly logarithmic in the longest path. Each iteration is materialized, so a lost
    executor costs at most one. Neighbours are never collected: they are reduced to their minimum before the shuffle.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    edges_df = edges_df.filter(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    while True:
        parents = store(edges_df.groupBy("node").agg(F.min("other").alias("other")))
        # Keep each node's smallest neighbour as its parent and reattach its other neighbours to that parent.
        # Then shortcut every edge to the grandparent (pointer jumping).
        is_reparented = other != parent
        edges_df, changed_count = store(
            edges_df.join(join_side(parents).toDF("node", "parent"), "node")
            .join(join_side(parents).toDF("parent", "grandparent"), "parent", "left")
            .select(
                when(is_reparented, other).otherwise(node).alias("node"),
                coalesce("grandparent", parent).alias("other"),
                (is_reparented | isnotnull("grandparent")).alias("moved"),
            ),
            counting=col("moved"),
        )
        if not changed_count:
            return parents
