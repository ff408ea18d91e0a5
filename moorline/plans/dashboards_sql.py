"""DuckDB reference queries for ``moorline.plans.dashboards``."""

from moorline.plans.current_sql import (
    AS_OF_TIMESTAMP,
    IS_VALID_POSITION,
    days_until_sql,
    urgency_class_sql,
)
from moorline.plans.fleet_sql import FLEET_SCHEDULE

URGENCY_BY_SITE = f"""
SELECT CASE grouping(site, family) WHEN 0 THEN 'site_family' WHEN 1 THEN 'site' ELSE 'all' END AS level,
       site, family, count(*) AS deployments,
       {", ".join(f"count(*) FILTER (Retrieval_Clas = {n}) AS class_{n}" for n in range(1, 7))},
       count(*) FILTER (Retrieval_Clas IS NULL) AS unscheduled,
       count(*) FILTER (retrieval_date < {AS_OF_TIMESTAMP}) AS overdue,
       min(retrieval_date) FILTER (retrieval_date >= {AS_OF_TIMESTAMP}) AS next_retrieval
FROM ({FLEET_SCHEDULE}) GROUP BY ROLLUP (site, family)"""

NEXT_DUE_PER_SITE = f"""
SELECT site, worklist,
       (row_number() OVER (PARTITION BY site, worklist ORDER BY retrieval_date, family, objectid))::INT
           AS priority,
       family, unique_id, deployment, service_group, retrieval_date, Retrieval_Clas
FROM (SELECT *, CASE WHEN retrieval_date < {AS_OF_TIMESTAMP} THEN 'overdue' ELSE 'upcoming' END AS worklist
      FROM ({FLEET_SCHEDULE}) WHERE retrieval_date IS NOT NULL)
QUALIFY priority <= 10"""

SERVICE_GROUP_DUE = f"""
SELECT site, service_group, count(*) AS deployments, min(retrieval_date) AS first_retrieval,
       max(retrieval_date) AS last_retrieval, max(Retrieval_Clas) AS top_class,
       count(*) FILTER (soon) AS due,
       coalesce(list_sort(list(DISTINCT deployment) FILTER (soon)), []) AS due_names
FROM (SELECT *, retrieval_date <= TIMESTAMP '2025-01-29' AS soon FROM ({FLEET_SCHEDULE}))
WHERE family != 'adcp' GROUP BY site, service_group"""

RETRIEVAL_CALENDAR = f"""
SELECT *, (sum(total_due) OVER (PARTITION BY site ORDER BY week_start))::BIGINT AS running_due
FROM (SELECT site, date_trunc('week', retrieval_date)::DATE AS week_start,
             count(*) FILTER (family = 'utr') AS utr_due, count(*) FILTER (family = 'gtp') AS gtp_due,
             count(*) FILTER (family = 'adcp') AS adcp_due, count(*) FILTER (family = 'ct') AS ct_due,
             count(*) AS total_due
      FROM ({FLEET_SCHEDULE}) WHERE retrieval_date IS NOT NULL GROUP BY ALL)"""

DASHBOARD_MAP_CELLS = " UNION ALL ".join(
    f"""SELECT {zoom} AS zoom, floor(longitude / {degrees})::INT AS cell_x,
               floor(latitude / {degrees})::INT AS cell_y, count(*) AS deployments,
               count(*) FILTER (Retrieval_Clas = 6) AS urgent, max(Retrieval_Clas) AS top_class,
               min(retrieval_date) AS first_retrieval
        FROM ({FLEET_SCHEDULE}) WHERE {IS_VALID_POSITION} GROUP BY cell_x, cell_y"""
    for zoom, degrees in enumerate((8, 1, 0.125))
)

_DAYS_UNTIL_RETRIEVAL_NEXT_WEEK = days_until_sql(
    "retrieval_date", "TIMESTAMP '2025-01-08'"
)

URGENCY_ESCALATIONS = f"""
SELECT family, unique_id, site, deployment, retrieval_date, {_DAYS_UNTIL_RETRIEVAL_NEXT_WEEK} AS days_retrieval,
       Retrieval_Clas AS old_class, {urgency_class_sql(_DAYS_UNTIL_RETRIEVAL_NEXT_WEEK)} AS new_class
FROM ({FLEET_SCHEDULE}) WHERE old_class != new_class"""

URGENCY_BY_RULES = f"""
SELECT objectid, d AS days_retrieval,
       CASE WHEN d < 1 THEN 6 WHEN d >= 1 THEN 5 END AS rule_class,
       CASE WHEN d < 1 THEN 6 WHEN d < 7 THEN 5 WHEN d < 14 THEN 4 WHEN d < 21 THEN 3
            WHEN d >= 28 THEN 1 END AS range_class
FROM (SELECT DISTINCT objectid, {days_until_sql("acoustic_activation_date + INTERVAL 180 DAY")} AS d
      FROM utr_records)"""
