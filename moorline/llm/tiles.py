"""Pairwise comparison within hash cells, using tiles of bounded size to handle skewed cells.

Every node has one home cell per hash table, and probes that cell and some neighbouring ones. A cell's home
nodes (``resident``) and probing nodes (``visitor``) are each hashed into blocks, and every resident block forms
a tile with every visitor block. Each resident is therefore compared with each visitor exactly once, within a
task, and candidate pairs are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.operators.joins import null_safe_join
from moorline.sources.scratch import materialize

TILE_SIZE = 512

_PAIR_BATCH_SIZE = 1 << 18


def build_cell_memberships(home_cells: DataFrame, probes: DataFrame) -> DataFrame:
    """Union home cells with the probes that hit one, flagged by ``home``. Both inputs need ``cell`` and ``node``."""
    home_cells = home_cells.select("cell", "node", F.lit(True).alias("home"))
    hits = null_safe_join(
        probes, home_cells.select("cell").distinct(), ["cell"], "left_semi"
    )
    return materialize(
        home_cells.unionByName(hits.select("cell", "node", F.lit(False).alias("home")))
    )


def assign_tiles(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Return the tile assignments: ``cell``, ``tile``, ``node``, and the ``resident`` and ``visitor`` flags.

    ``memberships`` is the output of ``build_cell_memberships``. Cells with only one node are dropped.
    """
    cells = _count_nodes(memberships, "cell").filter("nodes > 1")
    cells = cells.selectExpr(
        "*", "0 AS settled_nodes", "0 AS settled_homes", "false AS settled"
    )
    return _assign_grid_tiles(
        null_safe_join(memberships, cells, ["cell"]), tile_size, ["node"]
    )


def assign_tiles_with_cliques(
    memberships: DataFrame, nodes: DataFrame, cliques: DataFrame, tile_size: int
) -> DataFrame:
    """Like ``assign_tiles``, but pairs within a ``clique`` may be skipped. Keeps all columns of ``nodes``.

    The largest clique in each cell is flagged ``settled`` and gets its own blocks, which are never paired with
    each other. Its assignments therefore grow linearly with its size rather than quadratically. A node missing
    from ``cliques`` is treated as a singleton clique.
    """
    cliques = cliques.select("node", "clique")
    clique_sizes = _count_nodes(memberships.join(cliques, "node"), "cell", "clique")
    max_clique = F.expr(
        "max(struct(nodes AS settled_nodes, homes AS settled_homes, clique AS largest)) AS best"
    )
    largest_cliques = materialize(
        clique_sizes.groupBy("cell").agg(max_clique).select("cell", "best.*")
    )

    cells = (
        _count_nodes(memberships, "cell")
        .filter("nodes > 1")
        .join(largest_cliques, "cell", "left")
    )
    cells = cells.fillna(0, ["settled_nodes", "settled_homes"]).filter(
        "nodes > settled_nodes"
    )
    nodes = nodes.join(cliques, "node", "left").withColumn(
        "clique", F.coalesce("clique", "node")
    )
    with_counts = (
        null_safe_join(memberships, cells, ["cell"])
        .join(nodes, "node")
        .withColumn("settled", F.expr("clique <=> largest"))
    )
    return _assign_grid_tiles(with_counts, tile_size, nodes.columns)


def collect_tile_members(
    assignments: DataFrame,
    extra_columns: Sequence[str] = (),
    apart: Sequence[Column] = (),
) -> DataFrame:
    """Group by tile and ``apart``, returning each ``cell`` and its ``members`` (up to about twice the tile size)."""
    members = F.collect_list(
        F.struct("node", "resident", "visitor", *extra_columns)
    ).alias("members")
    return (
        assignments.groupBy("cell", "tile", *apart)
        .agg(members)
        .select("cell", "members")
    )


def find_close_pairs(
    tiles: pa.ListArray, is_close: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of close (resident, visitor) pairs, as indices into the flattened members.

    ``is_close`` takes the resident and visitor indices of one tile and returns a boolean matrix.
    """
    members = tiles.flatten()
    tile_offsets = tiles.offsets.to_numpy()[1:-1] - tiles.offsets[0].as_py()

    def split_by_tile(role: str) -> list[np.ndarray]:
        indices = np.flatnonzero(members.field(role).to_numpy(zero_copy_only=False))
        return np.split(indices, np.searchsorted(indices, tile_offsets))

    pairs, pair_count = [], 0
    for tile_number, (residents, visitors) in enumerate(
        zip(split_by_tile("resident"), split_by_tile("visitor")), start=1
    ):
        rows, columns = np.nonzero(is_close(residents, visitors))
        pairs.append((residents[rows], visitors[columns]))
        pair_count += len(rows)
        if pair_count >= _PAIR_BATCH_SIZE or tile_number == len(tiles):
            left, right = map(np.concatenate, zip(*pairs))
            yield left[left != right], right[left != right]
            pairs, pair_count = [], 0


def _count_nodes(memberships: DataFrame, *keys: str) -> DataFrame:
    return memberships.groupBy(*keys).agg(
        F.count("*").alias("nodes"), F.count_if("home").alias("homes")
    )


def _assign_grid_tiles(
    with_counts: DataFrame, tile_size: int, output_columns: Sequence[str]
) -> DataFrame:
    """Split each cell into a grid of tiles, with one row per resident block and one column per visitor block."""

    def build_axis_sql(count_column: str) -> tuple[str, str, str]:
        """Return SQL for an axis's block count, blocks to compare, and the node's block. Settled blocks come last."""
        unsettled_blocks = (
            f"ceil(({count_column} - settled_{count_column}) / {tile_size:d})"
        )
        settled_blocks = f"ceil(settled_{count_column} / {tile_size:d})"
        block_index = f"if(settled, {unsettled_blocks}, 0) + pmod(xxhash64(node), if(settled, {settled_blocks}, {unsettled_blocks}))"
        return (
            f"{unsettled_blocks} + {settled_blocks}",
            f"{unsettled_blocks} + if(settled, 0, {settled_blocks})",
            block_index,
        )

    (_, row_span, y), (width, column_span, x) = build_axis_sql("homes"), build_axis_sql(
        "nodes"
    )
    grid_exprs = {
        "width": width,
        "down": row_span,
        "across": column_span,
        "y": f"if(home, {y}, -1)",
        "x": x,
    }
    with_grid = with_counts.withColumns(
        {name: F.expr(sql) for name, sql in grid_exprs.items()}
    )
    column_tiles = "if(down > 0, sequence(x, x + (down - 1) * width, width), array())"
    row_tiles = "if(home, sequence(y * width, y * width + across - 1), array())"
    assignments = with_grid.selectExpr(
        "*", f"explode(array_union({column_tiles}, {row_tiles})) AS tile"
    )
    return assignments.selectExpr(
        "cell",
        "tile",
        *output_columns,
        "tile DIV width = y AS resident",
        "tile % width = x AS visitor",
    )
