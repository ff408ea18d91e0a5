"""DuckDB reference queries for ``moorline.plans.current``, and SQL fragments shared with other modules."""

AS_OF_TIMESTAMP = "TIMESTAMP '2025-01-01 00:00:00'"
LATEST_FIRST_ORDER = "editdate DESC NULLS FIRST, objectid DESC"
LOGGER_COLUMNS = ", ".join(f"hobo_pos_{position}" for position in range(1, 8))
IS_VALID_POSITION = """coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                     AND NOT (latitude = 0 AND longitude = 0), false)"""


def days_until_sql(timestamp: str, as_of: str = AS_OF_TIMESTAMP) -> str:
    return f"(date_diff('microsecond', {as_of}, {timestamp}) / 86400e6)"


def urgency_class_sql(days: str) -> str:
    return f"""CASE WHEN {days} <= 1 THEN 6 WHEN {days} <= 7 THEN 5 WHEN {days} <= 14 THEN 4
                    WHEN {days} <= 21 THEN 3 WHEN {days} <= 28 THEN 2 WHEN {days} > 28 THEN 1 END"""


def retrieval_schedule_sql(anchor_date: str, as_of: str = AS_OF_TIMESTAMP) -> str:
    due_date = f"({anchor_date} + INTERVAL 180 DAY)"
    days = days_until_sql(due_date, as_of)
    return f"{due_date} AS retrieval_date, {days} AS days_retrieval, {urgency_class_sql(days)} AS Retrieval_Clas"


def haversine_sql(a: str, b: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))"""


RESOLVED_VISITS = """
SELECT * REPLACE (CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site) FROM visits"""


def join_visits_sql(records: str) -> str:
    return f"""SELECT DISTINCT r.*, v.cmp_type, v.site
               FROM {records} r JOIN ({RESOLVED_VISITS}) v ON r.parentglobalid = v.globalid"""


def keyed_moorings_sql(records: str) -> str:
    return f"""
    SELECT *, cmp_type || '_' || site || '_' || utr_deployment || '_' || utr_array_type AS unique_id
    FROM (SELECT * REPLACE (coalesce(utr_deployment, gps_name) AS utr_deployment,
                            coalesce(utr_service_group, new_utr_service_group_long) AS utr_service_group)
          FROM ({join_visits_sql(records)}))"""


def _latest(columns: str, keyed_query: str) -> str:
    return f"""SELECT unique_id, objectid, editdate, cmp_type, site, {columns} FROM ({keyed_query})
               QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY {LATEST_FIRST_ORDER}) = 1"""


def current_moorings_sql(records: str) -> str:
    columns = f"""utr_deployment, station, utr_service_group, utr_array_type, latitude, longitude,
                  {LOGGER_COLUMNS}, accoustic_release_code, acoustic_activation_date, deployment_date"""
    return _latest(columns, keyed_moorings_sql(records))


UTR_KEYED = keyed_moorings_sql("utr_records")

GTP_KEYED = f"""
SELECT *, cmp_type || '_' || site || '_' || gtp_deployment AS unique_id
FROM (SELECT * REPLACE (coalesce(gtp_deployment, gtp_gps_name) AS gtp_deployment,
                        coalesce(gtp_service_group, new_gtp_service_group_name) AS gtp_service_group)
      FROM ({join_visits_sql("gtp_records")}))"""

ADCP_KEYED = f"""
SELECT *, cmp_type || '_' || site || '_' || adcp_deployment AS unique_id
FROM (SELECT * REPLACE (coalesce(adcp_deployment, adcp_gps_name) AS adcp_deployment)
      FROM ({join_visits_sql("adcp_records")}))"""

CT_KEYED = f"""
WITH tributaries AS (
    SELECT * REPLACE (CASE WHEN ct_place = 'tributary' THEN tributary_shortname ELSE ct_place END AS ct_place)
    FROM ({join_visits_sql("ct_records")})),
placed AS (
    SELECT * REPLACE (coalesce(ct_place, string_split(ct_deployment, '_')[2]) AS ct_place) FROM tributaries),
grouped AS (
    SELECT * REPLACE (CASE WHEN new_ct_service_group = 'yes' THEN new_ct_service_group_name
                           ELSE ct_service_group END AS ct_service_group)
    FROM placed),
renamed AS (SELECT * REPLACE (ct_service_group || '_' || ct_place AS ct_deployment) FROM grouped)
SELECT *, cmp_type || '_' || site || '_' || ct_deployment AS unique_id FROM renamed"""

UTR_CURRENT = current_moorings_sql("utr_records")

GTP_CURRENT = _latest(
    """gtp_deployment, gtp_station, gtp_service_group, gtp_latitude, gtp_longitude, hobo_sn,
       gtp_deployment_date""",
    GTP_KEYED,
)

ADCP_CURRENT = _latest(
    """adcp_deployment, adcp_station, adcp_type, adcp_latitude, adcp_longitude, adcp_beacon_imei,
       adcp_acoustic_release_code, adcp_acoustic_activation_date, adcp_deployment_date""",
    ADCP_KEYED,
)

CT_CURRENT = _latest(
    """ct_deployment, ct_place, ct_service_group, ct_latitude, ct_longitude, ct_serial, ct_battery,
       ct_deployment_date""",
    CT_KEYED,
)

ATTACH_VISITS = f"""
SELECT r.objectid, r.globalid, r.creationdate, r.creator, r.editdate, r.editor, r.parentglobalid,
       r.utr_deployment, r.deployment_date, r.notes AS notes_x,
       v.site, v.satellite_short, v.satellite_long, v.cmp_type, v.notes AS notes_y
FROM utr_records r JOIN ({RESOLVED_VISITS}) v ON r.parentglobalid = v.globalid"""

LAST_RECORDS_PER_DEPLOYMENT = f"""
SELECT unique_id, (row_number() OVER (PARTITION BY unique_id ORDER BY {LATEST_FIRST_ORDER}))::INT AS recency,
       objectid, editdate, editor, deployment_date, accoustic_release_code
FROM ({UTR_KEYED}) QUALIFY recency <= 3"""
