"""DuckDB SQL equivalents of the jobs in ``moorline.plans.fleet``."""

from moorline.plans.current_sql import (
    ADCP_KEYED,
    CT_KEYED,
    GTP_KEYED,
    LATEST_FIRST_ORDER,
    UTR_KEYED,
    retrieval_schedule_sql,
)

INSTRUMENT_HISTORY = f"""
SELECT 'utr' AS family, objectid, unique_id, cmp_type, site, utr_deployment AS deployment, station AS label,
       utr_service_group AS service_group, latitude, longitude, deployment_date,
       acoustic_activation_date AS anchor_date, editdate
FROM ({UTR_KEYED})
UNION ALL
SELECT 'gtp', objectid, unique_id, cmp_type, site, gtp_deployment, gtp_station, gtp_service_group,
       gtp_latitude, gtp_longitude, gtp_deployment_date, gtp_deployment_date, editdate
FROM ({GTP_KEYED})
UNION ALL
SELECT 'adcp', objectid, unique_id, cmp_type, site, adcp_deployment, adcp_station, NULL,
       adcp_latitude, adcp_longitude, adcp_deployment_date, adcp_deployment_date, editdate
FROM ({ADCP_KEYED})
UNION ALL
SELECT 'ct', objectid, unique_id, cmp_type, site, ct_deployment, ct_place, ct_service_group,
       ct_latitude, ct_longitude, ct_deployment_date, ct_deployment_date, editdate
FROM ({CT_KEYED})"""

KEYED_RECORDS = f"SELECT * FROM ({INSTRUMENT_HISTORY}) WHERE unique_id IS NOT NULL"

FLEET_SCHEDULE = f"""
SELECT family, unique_id, objectid, site, deployment, service_group, latitude, longitude,
       {retrieval_schedule_sql("anchor_date")}
FROM ({KEYED_RECORDS})
QUALIFY row_number() OVER (PARTITION BY family, unique_id ORDER BY {LATEST_FIRST_ORDER}) = 1"""
