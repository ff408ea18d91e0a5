"""Decodes the portal's raw export, in which each line is one JSON feature belonging to a layer.

A feature stores its columns under the ``attributes`` key, with timestamps as epoch milliseconds. Each line is
parsed once, into a map of strings. That alone would lose whether a value such as ``12`` or ``true`` was quoted,
so every JSON string, including keys, is first prefixed with a marker.
"""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.families import FAMILIES
from moorline.schemas import INPUT_SCHEMAS

# Maps each export layer to its destination table.
LAYER_TABLES = {"visits": "visits"} | {family.name: family.table for family in FAMILIES}

_STRING_MARKER = "s"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Valid timestamp range (years 1 to 9999) in epoch milliseconds.
_EARLIEST_MS = -62_135_596_800_000
_LATEST_MS = 253_402_300_799_999

# SQL expressions by data type: one validates the marked string v, the other casts a valid value.
_TYPE_CHECK_EXPRS = {
    "string": f"startswith(v, '{_STRING_MARKER}') OR v RLIKE '^-?[0-9]+$'",
    "double": "try_cast(v AS DOUBLE) IS NOT NULL",
    "bigint": "try_cast(v AS BIGINT) IS NOT NULL",
    "timestamp_ntz": f"(try_cast(v AS BIGINT) BETWEEN {_EARLIEST_MS} AND {_LATEST_MS}) IS TRUE",
}
_CAST_EXPRS = {
    "string": f"substr({{v}}, if(startswith({{v}}, '{_STRING_MARKER}'), 2, 1))",
    "double": "double({v})",
    "bigint": "bigint({v})",
    "timestamp_ntz": "timestampadd(MILLISECOND, bigint({v}), TIMESTAMP_NTZ '1970-01-01')",
}


def decode_features(
    lines_df: DataFrame, layers: Sequence[str], any_case: bool = False
) -> DataFrame:
    """Parse and validate the lines of all ``layers`` in one pass, for use with ``select_valid_features``.

    Each line gets a ``status``: ``ok``, ``malformed``, ``bad_type``, ``no_id`` or ``unknown_layer``. A line with
    a duplicate key for a declared column is malformed; other keys are ignored. Only lines that are not ``ok``
    retain their ``feature_json``. With ``any_case``, keys such as ``EditDate`` match columns case-insensitively,
    and ``members`` lists the distinct keys of each ``ok`` line in their original case.
    """
    # Spark ignores trailing content after a JSON value. To detect it, require the feature to be the only
    # element before a sentinel, whose key is unmarked and so cannot have come from the input.
    marked_json = F.regexp_replace(
        "feature_json", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    wrapped_json = F.concat(F.lit('{"line":['), marked_json, F.lit(',{"end":true}]}'))
    schema_ddl = f"line array<struct<{_STRING_MARKER}attributes: map<string, string>, end: boolean>>, broken string"
    is_well_formed = (
        "parsed.broken IS NULL AND size(parsed.line) = 2 AND get(parsed.line, 1).end"
    )
    lowercase_keys = f"transform(map_keys(given), name -> translate(name, '{ascii_uppercase}', '{ascii_lowercase}'))"
    columns_by_layer = {
        layer: [_STRING_MARKER + name for name in _column_types(layer)]
        for layer in layers
    }
    types_by_layer = {layer: _column_types(layer).values() for layer in layers}
    parsed_df = (
        lines_df.withColumn(
            "parsed", F.from_json(wrapped_json, schema_ddl, _STRICT_JSON_OPTIONS)
        )
        .selectExpr(
            *lines_df.columns,
            f"if({is_well_formed}, get(parsed.line, 0).{_STRING_MARKER}attributes, NULL) AS given",
        )
        .selectExpr(
            "*",
            f"{lowercase_keys if any_case else 'map_keys(given)'} AS names",
            "map_values(given) AS texts",
        )
        .selectExpr(
            "*",
            f"{_case_by_layer(columns_by_layer)} AS columns",
            f"{_case_by_layer(types_by_layer)} AS kinds",
        )
        .selectExpr(
            "*",
            "transform(columns, name -> get(texts, int(array_position(names, name)) - 1)) AS cells",
        )
    )
    output_exprs = [
        "line_id",
        "layer",
        "status",
        "if(status = 'ok', NULL, feature_json) AS feature_json",
    ]
    output_exprs.append("if(status = 'ok', cells, NULL) AS cells")
    if any_case:
        original_keys = (
            "array_distinct(transform(map_keys(given), name -> substr(name, 2)))"
        )
        output_exprs.append(f"if(status = 'ok', {original_keys}, NULL) AS members")
    return parsed_df.selectExpr("*", f"{_status_expr()} AS status").selectExpr(
        *output_exprs
    )


def select_valid_features(decoded_df: DataFrame, layer: str) -> DataFrame:
    """Return one layer's ``ok`` lines, with ``line_id`` and the declared columns of the layer's table."""
    cast_exprs = (
        f"{_CAST_EXPRS[data_type].format(v=f'cells[{index}]')} AS {name}"
        for index, (name, data_type) in enumerate(_column_types(layer).items())
    )
    return decoded_df.filter(f"layer = '{layer}' AND status = 'ok'").selectExpr(
        "line_id", *cast_exprs
    )


def _column_types(layer: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in INPUT_SCHEMAS[LAYER_TABLES[layer]]
    }


def _case_by_layer(values_by_layer: dict[str, Iterable[str]]) -> str:
    when_clauses = (
        f"WHEN '{layer}' THEN array({', '.join(map(repr, values))})"
        for layer, values in values_by_layer.items()
    )
    return f"CASE layer {' '.join(when_clauses)} END"


def _status_expr() -> str:
    """Build the SQL expression for ``status``. Assumes the first two columns of every table are its IDs."""
    duplicate_keys = "filter(names, (name, place) -> array_position(names, name) <= place AND array_contains(columns, name))"
    type_check = f"CASE kind {' '.join(f"WHEN '{data_type}' THEN {check}" for data_type, check in _TYPE_CHECK_EXPRS.items())} END"
    return f"""CASE WHEN columns IS NULL THEN 'unknown_layer'
                    WHEN given IS NULL OR size({duplicate_keys}) > 0 THEN 'malformed'
                    WHEN array_contains(zip_with(cells, kinds, (v, kind) -> v IS NULL OR {type_check}), false) THEN 'bad_type'
                    WHEN cells[0] IS NULL OR cells[1] IS NULL THEN 'no_id'
                    ELSE 'ok' END"""
