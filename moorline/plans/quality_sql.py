"""DuckDB SQL for the results of ``moorline.plans.quality``."""

from moorline.plans.current_sql import (
    AS_OF_TIMESTAMP,
    LOGGER_COLUMNS,
    LATEST_FIRST_ORDER,
    IS_VALID_POSITION,
    UTR_KEYED,
)
from moorline.plans.fleet_sql import FLEET_SCHEDULE, KEYED_RECORDS, INSTRUMENT_HISTORY

_HISTORY_WITH_EXTRAS = f"""
FROM ({INSTRUMENT_HISTORY}) LEFT JOIN (
    SELECT 'utr' AS family, objectid, acoustic_activation_date AS activated, utr_array_type AS array_type,
           list_count([{LOGGER_COLUMNS}]) AS loggers
    FROM utr_records
    UNION
    SELECT 'adcp', objectid, adcp_acoustic_activation_date, NULL, NULL FROM adcp_records
) USING (family, objectid)"""

VALIDATE_RECORDS = f"""
SELECT family, objectid, len(faults) = 0 AS valid, faults
FROM (SELECT family, objectid, list_filter([
          CASE WHEN unique_id IS NULL THEN 'no_key' END,
          CASE WHEN anchor_date IS NULL THEN 'no_anchor' END,
          CASE WHEN (latitude IS NOT NULL OR longitude IS NOT NULL) AND NOT {IS_VALID_POSITION} THEN 'bad_position' END,
          CASE WHEN deployment_date > {AS_OF_TIMESTAMP} THEN 'future_date' END,
          CASE WHEN activated > deployment_date THEN 'late_activation' END,
          CASE WHEN array_type = '30m' AND loggers != 4 OR array_type = '60m' AND loggers != 5
                    OR array_type = '80m' AND loggers != 7 THEN 'logger_count' END
      ], lambda fault: fault IS NOT NULL) AS faults
      FROM ({_HISTORY_WITH_EXTRAS}))"""

RECORD_LINKS = " UNION ".join(
    f"SELECT '{family}' AS source, objectid, globalid, parentglobalid, creator FROM {family}_records"
    for family in ("utr", "gtp", "adcp", "ct")
)

UNLINKED_RECORDS = f"""
WITH records AS ({RECORD_LINKS})
SELECT *, CASE WHEN parentglobalid IS NULL THEN 'no_parent' ELSE 'unknown_parent' END AS reason
FROM records WHERE NOT EXISTS (FROM visits WHERE visits.globalid = records.parentglobalid)
UNION
SELECT 'visits', objectid, globalid, NULL, creator, 'no_records'
FROM visits WHERE NOT EXISTS (FROM records WHERE visits.globalid = records.parentglobalid)"""

INCOMPLETE_KEY_RECORDS = f"""
SELECT family, objectid, site, deployment,
       list_filter([CASE WHEN cmp_type IS NULL THEN 'cmp_type' END,
                    CASE WHEN site IS NULL THEN 'site' END,
                    CASE WHEN deployment IS NULL THEN 'deployment' END,
                    CASE WHEN family = 'utr' AND array_type IS NULL THEN 'array_type' END],
                   lambda part: part IS NOT NULL) AS missing,
       row_number() OVER (PARTITION BY family ORDER BY {LATEST_FIRST_ORDER}) = 1 AS published
FROM ({_HISTORY_WITH_EXTRAS}) WHERE unique_id IS NULL"""

KEY_COLLISIONS = f"""
SELECT family, unique_id, h.cmp_type, h.site, h.deployment, count(*) AS records,
       bool_or(h.objectid = fleet.objectid) AS is_current
FROM ({KEYED_RECORDS}) h JOIN ({FLEET_SCHEDULE}) fleet USING (family, unique_id)
GROUP BY family, unique_id, h.cmp_type, h.site, h.deployment
QUALIFY count(*) OVER (PARTITION BY family, unique_id) > 1"""

STALE_EDIT_WINNERS = f"""
WITH identified AS ({KEYED_RECORDS}),
shown AS (
    FROM identified QUALIFY row_number() OVER (PARTITION BY family, unique_id ORDER BY {LATEST_FIRST_ORDER}) = 1),
newest AS (
    FROM identified WHERE deployment_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY family, unique_id
                               ORDER BY deployment_date DESC, objectid DESC) = 1)
SELECT family, unique_id, shown.objectid AS current_objectid, shown.deployment_date AS current_deployed,
       newest.objectid AS newest_objectid, newest.deployment_date AS newest_deployed,
       (newest.deployment_date::DATE - shown.deployment_date::DATE)::INT AS days_behind
FROM shown JOIN newest USING (family, unique_id) WHERE days_behind > 0"""

DUPLICATE_SUBMISSIONS = f"""
SELECT objectid, unique_id, min(objectid) OVER alike AS original_objectid, count(*) OVER alike AS set_size,
       parentglobalid = arg_min(parentglobalid, objectid) OVER alike AS same_visit
FROM ({UTR_KEYED}) WHERE unique_id IS NOT NULL AND deployment_date IS NOT NULL
WINDOW alike AS (
    PARTITION BY unique_id, deployment_date, acoustic_activation_date, accoustic_release_code, {LOGGER_COLUMNS})
QUALIFY objectid != original_objectid"""
