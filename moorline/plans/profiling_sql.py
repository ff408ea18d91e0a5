"""DuckDB SQL equivalents of the jobs in ``moorline.plans.profiling``."""

from moorline.schemas import INPUT_SCHEMAS


def _column_profile_sql(table: str, column: str, is_string: bool) -> str:
    is_blank = f"regexp_full_match({column}, ' *')" if is_string else "false"
    is_padded = (
        f"NOT {is_blank} AND ({column} LIKE ' %' OR {column} LIKE '% ')"
        if is_string
        else "false"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                      count(*) - count({column}) AS null_count, count(*) FILTER ({is_blank}) AS blank_count,
                      count(*) FILTER ({is_padded}) AS padded_count, count(DISTINCT {column}) AS distinct_count
               FROM {table}"""


COLUMN_COMPLETENESS = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType.simpleString() == "string")
    for table in ("visits", "utr_records", "gtp_records", "adcp_records", "ct_records")
    for field in INPUT_SCHEMAS[table]
)

# Exact value counts; frequent_values estimates the largest of these.
VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS field_value, count(*) AS true_rows
        FROM utr_records WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in (
        "utr_deployment",
        "station",
        "utr_service_group",
        "hobo_pos_1",
        "accoustic_release_code",
    )
)
