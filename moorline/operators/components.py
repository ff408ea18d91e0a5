"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.operators.joins import null_safe_join
from moorline.operators.latest import aggregate_min_max_per_key
from moorline.sources.scratch import materialize


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node_column``.

    ``edges`` holds undirected edges in the columns ``a`` and ``b``. A component is labelled with an
    arbitrary one of its nodes, and an isolated node is its own label.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This shrinks the
    graph by a constant fraction regardless of its shape, so a path of n nodes takes about log n iterations, each
    smaller than the last. High-degree nodes are safe because neighbours are aggregated, never collected.
    """
    mappings = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    df = df.withColumn("component", F.col(node_column))
    if not mappings:
        return df
    # Later mappings are smaller, so compose them in reverse order and join to the input only once.
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = _relabel_nodes(mapping, "_into", final_mapping)
    return _relabel_nodes(df, "component", final_mapping)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by value instead of hash, because callers often link a group to its lowest member.
    """

    def rank_sql(column: str) -> str:
        return f"xxhash64({seed}, {column})" if seed else column

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS _node",
        f"if({rank_sql('a')} < {rank_sql('b')}, a, b) AS _into",
    )
    return aggregate_min_max_per_key(
        candidates, ["_node"], F.expr(f"min_by(_into, {rank_sql('_into')}) AS _into")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(f"_node AS {column}", "_into AS _moved")
    joined = null_safe_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
