"""Append-only choice lists."""

from pyspark.sql import DataFrame

from moorline.functions.text import empty_as_null
from moorline.operators.joins import union_by_name


def normalize_choices(choices_df: DataFrame) -> DataFrame:
    """Convert empty strings to null, as a CSV round trip would, and deduplicate the rows."""
    string_cols = [name for name, dtype in choices_df.dtypes if dtype == "string"]
    return choices_df.withColumns(
        {name: empty_as_null(name) for name in string_cols}
    ).distinct()


def merge_lookup(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Append incoming rows to a choice list. Nothing is removed, and a new label for a name adds a row.

    Rows are compared in their published form, so merging the same rows into the written list is idempotent.
    """
    return normalize_choices(union_by_name([existing_df, incoming_df]))
