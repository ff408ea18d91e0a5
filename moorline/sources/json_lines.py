"""Parses tables exported as JSON Lines, where the case of keys may vary from line to line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moorline.schemas import MissingColumnsError

_REQUIRED_RECORD_COLUMNS = [{"objectid"}, {"parentglobalid"}, {"editdate"}]

# The key, name and ordering columns of each table. At least one column from each set must be present.
_REQUIRED_COLUMNS = {
    "utr_records": [
        *_REQUIRED_RECORD_COLUMNS,
        {"utr_deployment", "gps_name"},
        {"utr_array_type"},
    ],
    "gtp_records": [*_REQUIRED_RECORD_COLUMNS, {"gtp_deployment", "gtp_gps_name"}],
    "adcp_records": [*_REQUIRED_RECORD_COLUMNS, {"adcp_deployment", "adcp_gps_name"}],
    "ct_records": [
        *_REQUIRED_RECORD_COLUMNS,
        {"ct_deployment", "ct_place"},
        {"ct_service_group", "new_ct_service_group_name"},
    ],
    "visits": [{"globalid"}, {"site"}, {"cmp_type"}],
    "site_list": [{"name"}],
    "adcp_list": [{"name"}],
    "site_harbours": [{"harbour_id"}, {"site"}],
    "saved_details": [{"line_id"}, {"csv_text"}],
    "survey_export": [{"line_id"}, {"layer"}, {"feature_json"}],
    "utr_changes": [{"change_id"}, {"change_type"}, {"objectid"}],
}


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line's ``value`` into the schema's columns. Malformed JSON or a failed cast fails the job."""

    def build_cast_expr(field: StructField) -> str:
        data_type = field.dataType.simpleString()
        cast_expr = f"try_cast({field.name} AS {data_type})"
        error_message = f"'{field.name} is no {data_type}: ' || {field.name}"
        return f"coalesce({cast_expr}, if({field.name} IS NULL, NULL, raise_error({error_message}))) AS {field.name}"

    non_null_df = _extract_json_keys(lines_df).selectExpr(
        "map_filter(members, (name, value) -> value IS NOT NULL) AS members"
    )
    entries_df = non_null_df.selectExpr(
        "transform(map_keys(members), name -> lower(name)) AS names",
        "map_values(members) texts",
    )
    value_exprs = (
        f"get(texts, int(array_position(names, '{name}')) - 1) AS {name}"
        for name in schema.names
    )
    return entries_df.selectExpr(*value_exprs).selectExpr(*map(build_cast_expr, schema))


def require_json_keys(lines_df: DataFrame, table: str) -> None:
    """Raise if the table is non-empty and a required key appears in no line, not even with a null value.

    Other keys may be absent, since writers omit nulls. Each scan stops at its first match.
    """
    keys_df = _extract_json_keys(lines_df).selectExpr(
        "transform(map_keys(members), name -> lower(name)) AS names"
    )
    missing, row = _REQUIRED_COLUMNS[table], keys_df.head()
    while row and (
        missing := [
            alternatives
            for alternatives in missing
            if alternatives.isdisjoint(row.names)
        ]
    ):
        row = keys_df.filter(
            F.arrays_overlap("names", F.lit(sorted(set().union(*missing))))
        ).head()
        if not row:
            missing_names = ", ".join(
                " or ".join(sorted(alternatives)) for alternatives in missing
            )
            raise MissingColumnsError(
                f"{table} lacks required columns: {missing_names}"
            )


def _extract_json_keys(lines_df: DataFrame) -> DataFrame:
    json_map = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    return lines_df.filter(F.col("value").rlike(r"\S")).select(
        json_map.alias("members")
    )
