"""Conditional expressions for sentinel replacement, ordered rules and binning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_sentinel(column: str, sentinel: str, replacement: str) -> Column:
    """Return ``replacement`` (even if null) where ``column`` equals ``sentinel``, otherwise ``column``."""
    return override_on_flag(
        column, flag=column, replacement=replacement, raised=sentinel
    )


def override_on_flag(
    column: str, flag: str, replacement: str, raised: str = "yes"
) -> Column:
    """Return ``replacement`` (even if null) where ``flag`` exactly equals ``raised``, otherwise ``column``."""
    return F.when(F.col(flag) == raised, F.col(replacement)).otherwise(F.col(column))


def first_match(rules: Sequence[tuple[Column, object]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or null if none match."""
    case_expr = F.when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr


def last_match(rules: Sequence[tuple[Column, object]]) -> Column:
    """Return the value of the last matching ``(condition, value)`` rule, or null if none match."""
    return first_match(rules[::-1])


def bin_values(
    value: Column | str, edges: Sequence[float], labels: Sequence[object]
) -> Column:
    """Label a number using right-closed bins. The last label applies to values above the highest edge.

    Null and NaN inputs return null.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError(
            "bins need strictly rising edges, and one more label than edges"
        )
    number = F.nanvl(value, F.lit(None))
    conditions = [number <= edge for edge in edges] + [F.isnotnull(number)]
    return first_match(list(zip(conditions, labels)))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
