"""DuckDB SQL equivalents of the jobs in ``moorline.plans.history``."""

from moorline.plans.current_sql import (
    AS_OF_TIMESTAMP,
    LATEST_FIRST_ORDER,
    IS_VALID_POSITION,
    haversine_sql,
)
from moorline.plans.fleet_sql import KEYED_RECORDS

DEPLOYMENT_VERSIONS = f"""
SELECT family, objectid, unique_id, row_number() OVER edits AS version, editdate AS valid_from,
       lead(editdate) OVER edits AS valid_to, lead(objectid) OVER edits IS NULL AS is_current,
       service_group, anchor_date + INTERVAL 180 DAY AS retrieval_date
FROM ({KEYED_RECORDS})
WINDOW edits AS (PARTITION BY family, unique_id ORDER BY editdate NULLS LAST, objectid)"""

OVERDUE_BACKLOG_BY_MONTH = f"""
WITH standing AS (
    SELECT moment, site, anchor_date
    FROM generate_series(TIMESTAMP '2019-01-01', {AS_OF_TIMESTAMP}, INTERVAL 1 MONTH) moments(moment)
    JOIN ({KEYED_RECORDS}) ON editdate <= moment
    QUALIFY row_number() OVER (PARTITION BY moment, family, unique_id ORDER BY {LATEST_FIRST_ORDER}) = 1)
SELECT moment::DATE AS month_start, site, count(*) AS deployments,
       count(*) FILTER (anchor_date + INTERVAL 180 DAY < moment) AS overdue,
       count(*) FILTER (anchor_date IS NULL) AS unscheduled
FROM standing GROUP BY ALL"""

SERVICE_INTERVALS = f"""
WITH services AS (
    SELECT family, unique_id, deployment_date::DATE AS service_day, arg_max(site, objectid) AS site,
           count(*) AS records
    FROM ({KEYED_RECORDS}) WHERE deployment_date IS NOT NULL GROUP BY ALL)
SELECT *, (next_day - service_day)::INT AS interval_days, next_day - service_day > 180 AS late
FROM (SELECT *, lead(service_day) OVER (PARTITION BY family, unique_id ORDER BY service_day) AS next_day
      FROM services)"""


def _latest_record_sql(condition: str) -> str:
    return f"""(FROM identified WHERE {condition}
                QUALIFY row_number() OVER (PARTITION BY family, unique_id ORDER BY {LATEST_FIRST_ORDER}) = 1)"""


LAST_KNOWN_VALUES = f"""
WITH identified AS ({KEYED_RECORDS})
SELECT family, unique_id, c.objectid, p.latitude, p.longitude, p.objectid AS position_objectid,
       l.label, g.service_group
FROM {_latest_record_sql("true")} c
LEFT JOIN {_latest_record_sql(IS_VALID_POSITION)} p USING (family, unique_id)
LEFT JOIN {_latest_record_sql("length(label) > 0")} l USING (family, unique_id)
LEFT JOIN {_latest_record_sql("length(service_group) > 0")} g USING (family, unique_id)"""

POSITION_DRIFT = f"""
WITH fixes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY family, unique_id ORDER BY deployment_date, objectid) AS n
    FROM ({KEYED_RECORDS}) WHERE deployment_date IS NOT NULL AND {IS_VALID_POSITION})
SELECT b.family, b.objectid, b.unique_id, b.deployment_date, a.objectid AS previous_objectid,
       {haversine_sql("a", "b")} AS distance_m
FROM fixes a JOIN fixes b ON a.family = b.family AND a.unique_id = b.unique_id AND b.n = a.n + 1
WHERE distance_m > 500"""
