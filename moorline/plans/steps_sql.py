"""DuckDB SQL equivalents of ``moorline.plans.steps``."""

from moorline.plans import ingest_sql
from moorline.plans.current_sql import (
    ADCP_CURRENT,
    AS_OF_TIMESTAMP,
    LATEST_FIRST_ORDER,
    RESOLVED_VISITS,
    UTR_CURRENT,
    UTR_KEYED,
    retrieval_schedule_sql,
)
from moorline.plans.publishing_sql import ADCP_DEPLOYMENTS, UTR_DETAILS

SUBMITTED_VISITS = "SELECT * FROM visits"

SUBMITTED_RECORDS = "SELECT * FROM utr_records"

VISIT_ANSWERS = (
    "SELECT site, satellite_short, satellite_long, cmp_type, notes FROM visits"
)

SITE_RESOLUTIONS = """
SELECT objectid, v.site AS picked, satellite_short,
       CASE WHEN v.site = 'new' THEN satellite_short ELSE v.site END AS site
FROM visits v"""

SITE_OFFERS = """
SELECT satellite_short AS name, satellite_long AS label FROM visits
WHERE satellite_short IS NOT NULL AND satellite_long IS NOT NULL"""

DISTINCT_SITE_OFFERS = f"SELECT DISTINCT * FROM ({SITE_OFFERS})"

TYPED_NAME_REPAIRS = """
SELECT objectid, r.utr_deployment AS picked, gps_name, coalesce(r.utr_deployment, gps_name) AS utr_deployment
FROM utr_records r"""

PICKED_PLACES = "SELECT objectid, ct_deployment, string_split(ct_deployment, '_')[2] AS place FROM ct_records"

FOUNDED_GROUP_REPAIRS = """
SELECT objectid, r.ct_service_group AS picked, new_ct_service_group,
       CASE WHEN new_ct_service_group = 'yes' THEN new_ct_service_group_name
            ELSE r.ct_service_group END AS ct_service_group
FROM ct_records r"""

RECORD_VISIT_PAIRS = f"""
SELECT r.objectid, parentglobalid, cmp_type, site
FROM gtp_records r JOIN (SELECT DISTINCT * FROM ({RESOLVED_VISITS})) v ON parentglobalid = v.globalid"""

FLATTENED_RECORDS = """
SELECT r.*, site, satellite_short, satellite_long, cmp_type, notes
FROM gtp_records r JOIN visits v ON parentglobalid = v.globalid"""

DEPLOYMENT_KEYS = f"""
SELECT objectid, editdate, cmp_type, site, utr_deployment, utr_array_type, unique_id
FROM (SELECT objectid FROM utr_records) JOIN ({UTR_KEYED}) USING (objectid)"""

LATEST_RECORDS = f"""
SELECT objectid, editdate, cmp_type, site, utr_deployment, utr_array_type, unique_id FROM ({UTR_KEYED})
QUALIFY unique_id IS NULL OR row_number() OVER (PARTITION BY unique_id ORDER BY {LATEST_FIRST_ORDER}) = 1"""

DETAIL_COLUMNS = f"SELECT * EXCLUDE (unique_id, objectid, editdate, cmp_type, site) FROM ({ADCP_CURRENT})"

DETAIL_HEADINGS = f"""
SELECT * FROM ({DETAIL_COLUMNS}) headed(
    adcp_deployments, adcp_longname, ADCP_type, latitude, longitude, beacon_IMEI, acoustic_release_code,
    acoustic_activation_date, deployment_date)"""

GROUP_LABELS = f"SELECT unique_id, utr_service_group AS name, utr_service_group AS label FROM ({UTR_CURRENT})"

LISTED_PROFILERS = """
SELECT nullif(name, '') AS name, nullif(label, '') AS label, nullif(sites, '') AS sites FROM adcp_list"""

OLD_AND_NEW_PROFILERS = (
    f"SELECT * FROM adcp_list UNION ALL SELECT * FROM ({ADCP_DEPLOYMENTS})"
)

SAVED_DEPLOYMENT_DATES = ingest_sql.SAVED_DEPLOYMENT_DATES

RECORD_SCHEDULES = f"""
SELECT objectid, acoustic_activation_date, {retrieval_schedule_sql("acoustic_activation_date")} FROM utr_records"""

DUE_DATES = f"SELECT objectid, acoustic_activation_date, retrieval_date FROM ({RECORD_SCHEDULES})"

TIME_TO_RETRIEVAL = f"""
SELECT *, date_diff('microsecond', {AS_OF_TIMESTAMP}, retrieval_date) AS microseconds FROM ({DUE_DATES})"""

DAYS_TO_RETRIEVAL = (
    f"SELECT objectid, retrieval_date, days_retrieval FROM ({RECORD_SCHEDULES})"
)

URGENCY_BINS = (
    f"SELECT objectid, days_retrieval, Retrieval_Clas FROM ({RECORD_SCHEDULES})"
)


def _empty_to_null_sql(*columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


_VISIT_STRING_COLUMNS = (
    "globalid",
    "creator",
    "editor",
    "site",
    "satellite_short",
    "satellite_long",
    "cmp_type",
    "notes",
)
_LAYER_STRING_COLUMNS = (
    "utr_deployments",
    "deployment_longname",
    "UTR_array_type",
    "Accoustic_release_code",
)

VISITS_AS_CSV = (
    f"SELECT * REPLACE ({_empty_to_null_sql(*_VISIT_STRING_COLUMNS)}) FROM visits"
)

SINGLE_LAYER = f"""
SELECT * REPLACE ({_empty_to_null_sql(*_LAYER_STRING_COLUMNS, *(f"HOBO_Pos_{position}" for position in range(1, 8)))})
FROM ({UTR_DETAILS})"""
