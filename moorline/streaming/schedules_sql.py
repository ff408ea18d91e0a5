"""DuckDB reference SQL for the output of ``moorline.streaming.schedules`` once all input has been processed."""

from moorline.plans.changes_sql import CHANGED_UTR_CURRENT
from moorline.plans.current_sql import (
    AS_OF_TIMESTAMP,
    UTR_KEYED,
    retrieval_schedule_sql,
)
from moorline.plans.fleet_sql import FLEET_SCHEDULE

STREAM_FLEET_SCHEDULE = f"""
SELECT family, unique_id, objectid, site, deployment, retrieval_date, Retrieval_Clas
FROM ({FLEET_SCHEDULE})"""

STREAM_UTR_CHANGES = f"""
SELECT * EXCLUDE (days_retrieval)
FROM (SELECT unique_id, objectid, site, utr_deployment,
             {retrieval_schedule_sql("acoustic_activation_date", "TIMESTAMP '2025-02-01'")}
      FROM ({CHANGED_UTR_CURRENT}))"""

STREAM_OVERDUE_ALERTS = f"""
SELECT *, activated_at + INTERVAL 180 DAY AS due_at,
       lead(activated_at) OVER (PARTITION BY unique_id ORDER BY activated_at) AS cleared_at
FROM (SELECT DISTINCT unique_id, acoustic_activation_date AS activated_at FROM ({UTR_KEYED})
      WHERE unique_id IS NOT NULL AND acoustic_activation_date IS NOT NULL)
QUALIFY due_at < {AS_OF_TIMESTAMP} AND (cleared_at IS NULL OR cleared_at > due_at)"""
