"""Declared schemas for the portal's exported tables and the retrieval schedule.

Serial numbers and release codes look numeric but are stored as strings to preserve leading zeros. All
timestamps are timezone-naive and share the same time reference.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def text(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def timestamp_fields(*names: str) -> list[StructField]:
    return [StructField(name, TimestampNTZType()) for name in names]


def double_fields(*names: str) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


def long_fields(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


# The portal adds these to every visit and every instrument record.
_SYSTEM_FIELDS = (
    long_fields("objectid")
    + text("globalid")
    + timestamp_fields("creationdate")
    + text("creator")
    + timestamp_fields("editdate")
    + text("editor")
)
_RECORD_FIELDS = _SYSTEM_FIELDS + text("parentglobalid")

SYSTEM_COLUMNS = tuple(field.name for field in _SYSTEM_FIELDS)
LOGGER_SLOTS = tuple(f"hobo_pos_{position}" for position in range(1, 8))

VISITS = StructType(
    _SYSTEM_FIELDS
    + text("site", "satellite_short", "satellite_long", "cmp_type", "notes")
)

UTR_RECORDS = StructType(
    _RECORD_FIELDS
    + text("utr_deployment", "gps_name", "station")
    + text("utr_service_group", "new_utr_service_group_long", "utr_array_type")
    + double_fields("latitude", "longitude")
    + text(*LOGGER_SLOTS, "accoustic_release_code")
    + timestamp_fields("acoustic_activation_date", "deployment_date")
    + text("notes")
)

GTP_RECORDS = StructType(
    _RECORD_FIELDS
    + text("gtp_deployment", "gtp_gps_name", "gtp_station")
    + text("gtp_service_group", "new_gtp_service_group_name")
    + double_fields("gtp_latitude", "gtp_longitude")
    + text("hobo_sn")
    + timestamp_fields("gtp_deployment_date")
)

ADCP_RECORDS = StructType(
    _RECORD_FIELDS
    + text("adcp_deployment", "adcp_gps_name", "adcp_station", "adcp_type")
    + double_fields("adcp_latitude", "adcp_longitude")
    + text("adcp_beacon_imei", "adcp_acoustic_release_code")
    + timestamp_fields("adcp_acoustic_activation_date", "adcp_deployment_date")
)

CT_RECORDS = StructType(
    _RECORD_FIELDS
    + text("ct_deployment", "ct_place", "tributary_shortname")
    + text("ct_service_group", "new_ct_service_group", "new_ct_service_group_name")
    + double_fields("ct_latitude", "ct_longitude")
    + text("ct_serial", "ct_battery")
    + timestamp_fields("ct_deployment_date")
)

SITE_LIST = StructType(text("name", "label"))
ADCP_LIST = StructType(text("name", "label", "sites"))

INPUT_SCHEMAS = {
    "visits": VISITS,
    "utr_records": UTR_RECORDS,
    "gtp_records": GTP_RECORDS,
    "adcp_records": ADCP_RECORDS,
    "ct_records": CT_RECORDS,
    "site_list": SITE_LIST,
    "adcp_list": ADCP_LIST,
    "site_harbours": StructType(
        long_fields("harbour_id")
        + text("site")
        + double_fields("latitude", "longitude")
        + long_fields("boat_capacity")
    ),
    "saved_details": StructType(
        long_fields("line_id") + timestamp_fields("saved_at") + text("csv_text")
    ),
    "survey_export": StructType(long_fields("line_id") + text("layer", "feature_json")),
    "utr_changes": StructType(
        long_fields("change_id")
        + text("change_type")
        + timestamp_fields("changed_at")
        + UTR_RECORDS.fields
    ),
}

SCHEDULE_FIELDS = (
    timestamp_fields("retrieval_date")
    + double_fields("days_retrieval")
    + [StructField("Retrieval_Clas", IntegerType())]
)

FLEET_SCHEDULE = StructType(
    text("family", "unique_id")
    + long_fields("objectid")
    + text("site", "deployment", "service_group")
    + double_fields("latitude", "longitude")
    + SCHEDULE_FIELDS
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a job requires."""


def require_columns(
    columns: list[str], required: list[str] | tuple[str, ...], table: str
) -> None:
    """Raise ``MissingColumnsError`` if a required column is missing. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )
