"""Joins and unions for cases where every input table can be large."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.schemas import SYSTEM_COLUMNS, require_columns
from moorline.session import get_shuffle_partitions


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys, treating nulls as equal.

    Use this to join a per-key aggregate back to its rows. A window would send all rows of a hot
    key to one task. So would a plain join, since Spark reuses the aggregation's partitioning and then
    cannot split it. Null-safe keys force a separate shuffle on each side, which lets adaptive query
    execution (AQE) split the skewed partitions of ``left``.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    block_size: int = 1000,
) -> DataFrame:
    """Perform a salted inner join, for high fan-out joins whose output is much larger than their input.

    AQE sizes partitions by input bytes, so it would run such a join in only a few tasks. Instead, each key's
    ``left`` rows are counted and split into blocks of about ``block_size`` by a hash of ``salt_by``, and the
    matching ``right`` rows are replicated to every block. ``left`` is scanned several times.
    """
    block_counts = left.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {block_size:d}) AS _blocks")
    )
    salted = null_safe_join(left, block_counts, keys, "left").withColumn(
        "_block", F.expr(f"pmod(xxhash64({salt_by}), _blocks)")
    )
    replicated = null_safe_join(right, block_counts, keys).withColumn(
        "_block", F.expr("explode(sequence(0L, _blocks - 1))")
    )
    num_partitions = min(
        left.count() // block_size + 1, get_shuffle_partitions(left.sparkSession)
    )
    join_keys = [*keys, "_block"]
    joined = salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_block", "_blocks")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_columns(
    df: DataFrame, columns: Sequence[str], table_name: str = "the table"
) -> DataFrame:
    """Drop columns, raising if any is missing. ``DataFrame.drop`` silently ignores missing columns."""
    require_columns(df.columns, columns, table_name)
    return df.drop(*columns)


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    child_key: str = "parentglobalid",
    parent_key: str = "globalid",
    child_wins: Sequence[str] = SYSTEM_COLUMNS,
) -> DataFrame:
    """Inner join each child row to its parent.

    Both sides must have the columns in ``child_wins``, of which only the child's are kept. Other shared
    columns are suffixed with ``_x`` for the child and ``_y`` for the parent. Unmatched children and
    parents are dropped, null keys never match, and duplicate keys multiply the output rows.
    """
    require_columns(children.columns, [child_key, *child_wins], "the child table")
    require_columns(parents.columns, [parent_key], "the parent table")
    parents = drop_columns(
        parents.withColumn("_parent", F.col(parent_key)), child_wins, "the parent table"
    )
    shared_columns = {name.lower() for name in children.columns} & {
        name.lower() for name in parents.columns
    }

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *(
                name + suffix if name.lower() in shared_columns else name
                for name in df.columns
            )
        )

    children = add_suffix(children.withColumn("_parent", F.col(child_key)), "_x")
    return children.join(add_suffix(parents, "_y"), "_parent").drop("_parent")


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows inserted, updated or deleted between two tables that each have one row per key.

    The result has the key columns and both row versions as the structs ``old`` and ``new``, null where absent.
    """
    row_struct = f"struct({', '.join(f'`{name}`' for name in new.columns)})"
    condition = " AND ".join(f"old.`{key}` <=> new.`{key}`" for key in keys)
    joined = old.selectExpr(f"{row_struct} AS old").join(
        new.selectExpr(f"{row_struct} AS new"), F.expr(condition), "full"
    )
    coalesced_keys = (f"coalesce(new.`{key}`, old.`{key}`) AS `{key}`" for key in keys)
    return joined.filter("NOT old <=> new").selectExpr(*coalesced_keys, "old", "new")
