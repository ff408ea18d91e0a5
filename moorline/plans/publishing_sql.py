"""DuckDB SQL for the results of ``moorline.plans.publishing``."""

from moorline.plans.current_sql import (
    ADCP_CURRENT,
    CT_CURRENT,
    GTP_CURRENT,
    UTR_CURRENT,
    retrieval_schedule_sql,
)

SITES = """
SELECT DISTINCT nullif(name, '') AS name, nullif(label, '') AS label
FROM (SELECT name, label FROM site_list
      UNION ALL
      SELECT satellite_short, satellite_long FROM visits
      WHERE satellite_short IS NOT NULL AND satellite_long IS NOT NULL)"""

UTR_SERVICE_GROUPS = f"""
SELECT DISTINCT utr_service_group AS name, utr_service_group AS label, site AS sites FROM ({UTR_CURRENT})"""

GTP_SERVICE_GROUPS = f"""
SELECT DISTINCT gtp_service_group AS name, gtp_service_group AS label, site AS sites FROM ({GTP_CURRENT})"""

CT_SERVICE_GROUPS = f"""
SELECT DISTINCT ct_service_group AS name, ct_service_group AS label, site AS sites FROM ({CT_CURRENT})"""

UTR_DEPLOYMENTS = f"""
SELECT DISTINCT utr_deployment AS name, station AS label, utr_service_group FROM ({UTR_CURRENT})"""

GTP_DEPLOYMENTS = f"""
SELECT DISTINCT gtp_deployment AS name, gtp_station AS label, gtp_service_group FROM ({GTP_CURRENT})"""

CT_DEPLOYMENTS = f"""
SELECT DISTINCT ct_deployment AS name, ct_place AS label, ct_service_group FROM ({CT_CURRENT})"""

ADCP_DEPLOYMENTS = f"""
SELECT adcp_deployment AS name, adcp_station AS label, site AS sites FROM ({ADCP_CURRENT})"""

ADCP_DEPLOYMENTS_MERGED = f"""
SELECT DISTINCT nullif(name, '') AS name, nullif(label, '') AS label, nullif(sites, '') AS sites
FROM (FROM ({ADCP_DEPLOYMENTS}) UNION ALL SELECT name, label, sites FROM adcp_list)"""

UTR_DETAILS = f"""
SELECT DISTINCT utr_deployment AS utr_deployments, station AS deployment_longname,
       utr_array_type AS UTR_array_type, latitude, longitude,
       {", ".join(f"hobo_pos_{position} AS HOBO_Pos_{position}" for position in range(1, 8))},
       accoustic_release_code AS Accoustic_release_code, acoustic_activation_date AS Acoustic_activation_date,
       deployment_date, {retrieval_schedule_sql("acoustic_activation_date")}
FROM ({UTR_CURRENT})"""

GTP_DETAILS = f"""
SELECT DISTINCT gtp_deployment AS gtp_deployments, gtp_latitude AS latitude, gtp_longitude AS longitude,
       hobo_sn AS HOBO_SN, gtp_deployment_date AS deployment_date, {retrieval_schedule_sql("gtp_deployment_date")}
FROM ({GTP_CURRENT})"""

ADCP_DETAILS = f"""
SELECT DISTINCT adcp_deployment AS adcp_deployments, adcp_station AS adcp_longname, adcp_type AS ADCP_type,
       adcp_latitude AS latitude, adcp_longitude AS longitude, adcp_beacon_imei AS beacon_IMEI,
       adcp_acoustic_release_code AS acoustic_release_code,
       adcp_acoustic_activation_date AS acoustic_activation_date,
       adcp_deployment_date AS deployment_date, {retrieval_schedule_sql("adcp_deployment_date")}
FROM ({ADCP_CURRENT})"""

CT_DETAILS = f"""
SELECT DISTINCT ct_deployment AS ct_deployments, ct_latitude AS latitude, ct_longitude AS longitude,
       ct_serial, ct_battery AS battery, ct_deployment_date AS deployment_date,
       {retrieval_schedule_sql("ct_deployment_date")}
FROM ({CT_CURRENT})"""

DETAILS = {
    "utr": UTR_DETAILS,
    "gtp": GTP_DETAILS,
    "adcp": ADCP_DETAILS,
    "ct": CT_DETAILS,
}

DASHBOARD_LAYERS = " UNION ALL ".join(
    f"""SELECT '{family}_layer' AS layer, nullif({family}_deployments, '') AS deployment, latitude, longitude,
               deployment_date, retrieval_date, days_retrieval, Retrieval_Clas
        FROM ({details_sql})"""
    for family, details_sql in DETAILS.items()
)


def _escape_csv_field_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_matches({column}, '[",\r\n]')
                     THEN '"' || replace({column}, '"', '""') || '"' ELSE coalesce({column}, '') END"""


ORDERED_CHOICE_EXPORT = f"""
WITH firsts AS (
    FROM ({UTR_CURRENT})
    QUALIFY row_number() OVER (PARTITION BY utr_deployment, station, utr_service_group
                               ORDER BY editdate NULLS LAST, objectid) = 1)
SELECT 1::BIGINT AS line_no, 'name,label,utr_service_group' AS csv_text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY editdate NULLS LAST, objectid),
       concat_ws(',', {_escape_csv_field_sql("utr_deployment")}, {_escape_csv_field_sql("station")},
                 {_escape_csv_field_sql("utr_service_group")})
FROM firsts"""
