"""DuckDB reference queries for ``moorline.plans.equipment``."""

from moorline.plans.fleet_sql import FLEET_SCHEDULE, KEYED_RECORDS
from moorline.plans.history_sql import SERVICE_INTERVALS

_SLOTS = [
    *(("utr", f"hobo_pos_{position}", "logger") for position in range(1, 8)),
    ("utr", "accoustic_release_code", "release"),
    ("gtp", "hobo_sn", "logger"),
    ("adcp", "adcp_acoustic_release_code", "release"),
    ("adcp", "adcp_beacon_imei", "beacon"),
    ("ct", "ct_serial", "ct_sensor"),
]

_EQUIPMENT_CODES = " UNION ".join(
    rf"""SELECT '{family}' AS family, objectid, '{slot}' AS slot, '{kind}' AS kind,
                regexp_replace(trim({slot}, ' '), '\.0$', '') AS code
         FROM {family}_records""" for family, slot, kind in _SLOTS
)

EQUIPMENT_USAGE = f"""
SELECT family, objectid, slot, kind, code, unique_id, site, deployment_date, editdate
FROM ({KEYED_RECORDS}) JOIN ({_EQUIPMENT_CODES}) USING (family, objectid)
WHERE regexp_full_match(code, '[0-9]+') AND regexp_matches(code, '[1-9]')"""

EQUIPMENT_WHEREABOUTS = f"""
WITH uses AS ({EQUIPMENT_USAGE}),
totals AS (
    SELECT kind, code, count(DISTINCT (family, objectid)) AS records,
           count(DISTINCT (family, unique_id)) AS deployments, min(deployment_date) AS first_deployed
    FROM uses GROUP BY ALL),
lasts AS (
    SELECT kind, code, family, unique_id, site, objectid FROM uses
    QUALIFY row_number() OVER (PARTITION BY kind, code
                               ORDER BY editdate DESC NULLS FIRST, family DESC, objectid DESC) = 1)
SELECT totals.*, lasts.* EXCLUDE (kind, code), fleet.unique_id IS NOT NULL AS still_out
FROM totals JOIN lasts USING (kind, code) LEFT JOIN ({FLEET_SCHEDULE}) fleet USING (family, objectid)"""

DOUBLE_BOOKED_EQUIPMENT = f"""
SELECT *, count(*) OVER (PARTITION BY kind, code) AS holders
FROM (SELECT DISTINCT kind, code, family, unique_id, site, objectid, deployment_date
      FROM ({EQUIPMENT_USAGE}) SEMI JOIN ({FLEET_SCHEDULE}) USING (family, objectid))
QUALIFY holders > 1"""

LOGGER_DAYS_DEPLOYED = f"""
WITH covered AS (
    SELECT DISTINCT code, DATE '1970-01-01' + unnest(range(
        service_day - DATE '1970-01-01', least(next_day, DATE '2025-01-01') - DATE '1970-01-01'))::INT AS day
    FROM (SELECT *, deployment_date::DATE AS service_day FROM ({EQUIPMENT_USAGE}))
    JOIN ({SERVICE_INTERVALS}) USING (family, unique_id, service_day)
    WHERE kind = 'logger' AND service_day < DATE '2025-01-01'),
runs AS (
    SELECT code, count(*) AS days, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY code ORDER BY day))::INT AS run FROM covered)
    GROUP BY code, run)
SELECT code, sum(days)::BIGINT AS days_out, count(*) AS spells, max(days) AS longest_spell,
       min(first_day) AS first_day, max(last_day) AS last_day
FROM runs GROUP BY code"""

# Exact distinct counts for the values that approx_distinct_loggers estimates.
DISTINCT_LOGGERS = f"""
SELECT CASE grouping(site, deployment_year) WHEN 0 THEN 'site_year' WHEN 1 THEN 'site' ELSE 'all' END
           AS level,
       site, deployment_year, count(*) AS uses, count(DISTINCT code) AS loggers
FROM (SELECT *, year(deployment_date)::INT AS deployment_year FROM ({EQUIPMENT_USAGE}))
WHERE kind = 'logger' AND deployment_date IS NOT NULL GROUP BY ROLLUP (site, deployment_year)"""

MOORING_ALIAS_GROUPS = f"""
WITH RECURSIVE
loggers AS MATERIALIZED (FROM ({EQUIPMENT_USAGE}) WHERE family = 'utr' AND kind = 'logger'),
links AS MATERIALIZED (
    SELECT DISTINCT a.unique_id AS here, b.unique_id AS there
    FROM loggers a JOIN loggers b USING (site, deployment_date, code)
    GROUP BY a.unique_id, b.unique_id, a.objectid, b.objectid HAVING count(DISTINCT code) >= 3),
reached(unique_id, other) AS (
    SELECT unique_id, unique_id FROM ({KEYED_RECORDS}) WHERE family = 'utr'
    UNION
    SELECT unique_id, there FROM reached JOIN links ON other = here)
SELECT unique_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY unique_id"""
