"""Detect cliques of near-duplicate vectors without pairwise comparisons.

Vectors within half the threshold angle of a common centroid are all within the full angle of each other. One
cosine similarity per vector therefore verifies every edge among them, and the edge count follows from a row count.
"""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.operators.joins import null_safe_join
from moorline.sources.scratch import materialize

# Safety margin well above floating-point error. Vectors this close to the threshold are compared pairwise.
_EPSILON = 1e-9


def find_hot_cell_nodes(memberships: DataFrame, max_cell_size: int) -> DataFrame:
    """Return each ``node`` in a ``cell`` of more than ``max_cell_size`` nodes, with its largest such cell."""
    hot_cells = materialize(
        memberships.groupBy("cell").count().filter(F.col("count") > max_cell_size)
    )
    largest_cell = F.max(F.struct("count", "cell")).cell.alias("cell")
    return (
        null_safe_join(memberships, hot_cells, ["cell"])
        .groupBy("node")
        .agg(largest_cell)
    )


def find_cliques(hot_nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``node``, ``clique`` and ``partners`` for the nodes close to their cell's centroid.

    ``hot_nodes`` must be materialized and contain ``node``, ``cell``, ``copies`` and the normalized vector ``unit``.
    The clique ID is its minimum node ID. ``partners`` is the sum of ``copies`` over the clique's other nodes.
    """
    group_keys = ["cell", "dimensions"]
    hot_nodes = hot_nodes.withColumn("dimensions", F.size("unit"))
    sums = (
        hot_nodes.select(*group_keys, F.posexplode("unit"))
        .groupBy(*group_keys, "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroid_exprs = (
        "array_sort(collect_list(struct(pos, total))).total AS centre",
        "sqrt(sum(total * total)) AS length",
    )
    # Floating-point sums are order-dependent, so materialize the centroids to keep them stable across retries.
    centroids = materialize(sums.groupBy(*group_keys).agg(*map(F.expr, centroid_exprs)))

    dot_product = F.expr(
        "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    )
    is_member = dot_product > F.col("length") * (sqrt((1 + min_cosine) / 2) + _EPSILON)
    members = materialize(
        null_safe_join(hot_nodes, centroids, group_keys)
        .filter(is_member)
        .select(*group_keys, "node", "copies")
    )
    cliques = members.groupBy(*group_keys).agg(
        F.min("node").alias("clique"), F.sum("copies").alias("rows")
    )
    return materialize(
        null_safe_join(members, cliques, group_keys).selectExpr(
            "node", "clique", "rows - copies AS partners"
        )
    )
