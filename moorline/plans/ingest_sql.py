"""DuckDB SQL equivalents of the jobs in ``moorline.plans.ingest``."""

from moorline.plans.current_sql import urgency_class_sql
from moorline.schemas import INPUT_SCHEMAS

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_COMPATIBLE_JSON_TYPES = {
    "string": f"'VARCHAR', {_JSON_INTEGER_TYPES}",
    "double": f"'DOUBLE', {_JSON_INTEGER_TYPES}",
    "bigint": _JSON_INTEGER_TYPES,
    "timestamp_ntz": _JSON_INTEGER_TYPES,
}
_CONVERSIONS = {
    "string": "{}",
    "double": "TRY_CAST({} AS DOUBLE)",
    "bigint": "TRY_CAST({} AS BIGINT)",
    "timestamp_ntz": "epoch_ms(TRY_CAST({} AS BIGINT))",
}


def decode_features_sql(layer: str, table: str) -> str:
    dtypes = {
        field.name: field.dataType.simpleString() for field in INPUT_SCHEMAS[table]
    }
    has_type_mismatch = " OR ".join(
        f"json_type(members, '$.{name}') NOT IN ('NULL', {_COMPATIBLE_JSON_TYPES[dtype]})"
        for name, dtype in dtypes.items()
    )
    raw_exprs = {name: f"(members ->> '$.{name}')" for name in dtypes}
    select_list = ", ".join(
        f"CASE WHEN status = 'ok' THEN {_CONVERSIONS[dtype].format(raw_exprs[name])} END AS {name}"
        for name, dtype in dtypes.items()
    )
    return f"""
    SELECT line_id, status, {select_list}
    FROM (SELECT *, CASE WHEN json_type(members) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                         WHEN {has_type_mismatch} THEN 'bad_type'
                         WHEN {raw_exprs["objectid"]} IS NULL OR {raw_exprs["globalid"]} IS NULL THEN 'no_id'
                         ELSE 'ok' END AS status
          FROM (SELECT line_id,
                       CASE WHEN json_valid(feature_json) THEN feature_json -> '$.attributes' END AS members
                FROM survey_export WHERE layer = '{layer}'))"""


LOAD_VISIT_EXPORT = decode_features_sql("visits", "visits")

LOAD_RECORD_EXPORT = " UNION ALL ".join(
    f"""SELECT line_id, '{layer}' AS layer, status, objectid, parentglobalid, editdate,
               {layer}_deployment AS deployment, {prefix}latitude AS latitude, {prefix}longitude AS longitude,
               {prefix}deployment_date AS deployment_date, {serial} AS first_serial
        FROM ({decode_features_sql(layer, f"{layer}_records")})"""
    for layer, prefix, serial in (
        ("utr", "", "hobo_pos_1"),
        ("gtp", "gtp_", "hobo_sn"),
        ("adcp", "adcp_", "adcp_beacon_imei"),
        ("ct", "ct_", "ct_serial"),
    )
)

_SPLIT_FIELDS = """
SELECT *, list_transform(
    regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')) AS f
FROM saved_details"""


def _parse_number_sql(place: int) -> str:
    return rf"""CASE WHEN regexp_full_match(f[{place}], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN f[{place}]::DOUBLE END"""


def _parse_timestamp_sql(place: int) -> str:
    """Return SQL that parses a field as a timestamp only if it round-trips through a supported format."""
    when_clauses = (
        f"WHEN strftime(try_strptime(f[{place}], '{fmt}'), '{fmt}') = f[{place}]"
        f" THEN try_strptime(f[{place}], '{fmt}')"
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%Y/%m/%d %H:%M")
    )
    return f"CASE {' '.join(when_clauses)} END"


def _serial(place: int) -> str:
    return rf"regexp_replace(f[{place}], '^([0-9]+)\.0$', '\1')"


def _any_unparseable_sql(parser, *field_indexes: int) -> str:
    return " OR ".join(
        f"(f[{index}] IS NOT NULL AND {parser(index)} IS NULL)"
        for index in field_indexes
    )


_SAVED_COLUMN_EXPRS = {
    "utr_deployments": "f[1]",
    "deployment_longname": "f[2]",
    "UTR_array_type": "f[3]",
    "latitude": _parse_number_sql(4),
    "longitude": _parse_number_sql(5),
    **{f"HOBO_Pos_{position}": _serial(5 + position) for position in range(1, 8)},
    "Accoustic_release_code": _serial(13),
    "Acoustic_activation_date": _parse_timestamp_sql(14),
    "deployment_date": _parse_timestamp_sql(15),
    "days_retrieval": _parse_number_sql(16),
}

IMPORT_SAVED_DETAILS = f"""
SELECT line_id, saved_at, status,
       {", ".join(f"CASE WHEN status = 'ok' THEN {sql} END AS {name}" for name, sql in _SAVED_COLUMN_EXPRS.items())}
FROM (SELECT *, CASE WHEN coalesce(csv_text, '') = '' THEN 'blank'
                     WHEN f[1] = 'utr_deployments' THEN 'header'
                     WHEN len(f) != 16 THEN 'field_count'
                     WHEN {_any_unparseable_sql(_parse_number_sql, 4, 5, 16)} THEN 'bad_number'
                     WHEN {_any_unparseable_sql(_parse_timestamp_sql, 14, 15)} THEN 'bad_date'
                     ELSE 'ok' END AS status
      FROM ({_SPLIT_FIELDS}))"""

RECLASSIFY_SAVED_DETAILS = f"""
SELECT *, {urgency_class_sql("days_retrieval")} AS Retrieval_Clas
FROM (SELECT line_id, saved_at, f[1] AS utr_deployments, {_parse_number_sql(16)} AS days_retrieval
      FROM ({_SPLIT_FIELDS}) WHERE len(f) = 16 AND f[1] IS DISTINCT FROM 'utr_deployments')"""

SAVED_DEPLOYMENT_DATES = f"""
SELECT line_id, f[15] AS written, {_parse_timestamp_sql(15)} AS deployment_date
FROM ({_SPLIT_FIELDS}) WHERE len(f) = 16 AND f[1] IS DISTINCT FROM 'utr_deployments'"""
