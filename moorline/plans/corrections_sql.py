"""DuckDB reference queries for ``moorline.plans.corrections``."""

from moorline.plans.current_sql import IS_VALID_POSITION, haversine_sql
from moorline.plans.fleet_sql import KEYED_RECORDS
from moorline.plans.quality_sql import RECORD_LINKS

RELINKABLE_RECORDS = f"""
SELECT source AS family, r.objectid, parentglobalid, min(v.globalid) AS visit_globalid
FROM ({RECORD_LINKS}) r JOIN visits v
  ON lower(regexp_replace(parentglobalid, '[{{}} ]', '', 'g')) = lower(regexp_replace(v.globalid, '[{{}} ]', '', 'g'))
WHERE parentglobalid NOT IN (SELECT globalid FROM visits)
GROUP BY ALL HAVING count(DISTINCT v.globalid) = 1"""

POSITION_CORRECTIONS = f"""
WITH given AS MATERIALIZED (SELECT *, {IS_VALID_POSITION} AS usable FROM ({KEYED_RECORDS})),
usual AS (
    SELECT family, unique_id, floor(g.latitude * 100) / 100 AS latitude, floor(g.longitude * 100) / 100 AS longitude
    FROM given g WHERE usable GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY family, unique_id ORDER BY count(*) DESC,
                               floor(g.latitude * 100) / 100, floor(g.longitude * 100) / 100) = 1),
shifts AS (
    SELECT step, if(step <= 7, 10.0 ** step, 1) AS divisor, if(step <= 7, 1, 10.0 ** (step - 7)) AS factor
    FROM range(1, 10) AS steps(step)),
readings AS (
    SELECT family, objectid, 1 AS rank, 'swapped' AS slip, g.longitude AS latitude, g.latitude AS longitude
    FROM given g
    UNION ALL SELECT family, objectid, 2, 'latitude_sign', -latitude, longitude FROM given
    UNION ALL SELECT family, objectid, 3, 'longitude_sign', latitude, -longitude FROM given
    UNION ALL SELECT family, objectid, 4, 'both_signs', -latitude, -longitude FROM given
    UNION ALL SELECT family, objectid, 10 * axes + step, 'decimal_point',
                     if(axes = 2, latitude, latitude / divisor * factor),
                     if(axes = 1, longitude, longitude / divisor * factor)
              FROM given, shifts, range(1, 4) AS shifted(axes))
SELECT family, objectid, unique_id, g.latitude, g.longitude, slip,
       m.latitude AS meant_latitude, m.longitude AS meant_longitude
FROM given g JOIN usual u USING (family, unique_id) JOIN (FROM readings WHERE {IS_VALID_POSITION}) m USING (family, objectid)
WHERE (NOT usable OR {haversine_sql("u", "g")} > 50000) AND {haversine_sql("u", "m")} <= 3000
QUALIFY row_number() OVER (PARTITION BY family, objectid ORDER BY rank) = 1"""

DORMANT_DEPLOYMENTS = f"""
WITH services AS MATERIALIZED (
    SELECT *, deployment_date::DATE AS day FROM ({KEYED_RECORDS})
    WHERE service_group != '' AND deployment_date < DATE '2025-01-01'),
lasts AS (
    FROM services QUALIFY row_number() OVER (PARTITION BY family, unique_id ORDER BY day DESC, objectid DESC) = 1)
SELECT family, lasts.unique_id, site, service_group, lasts.day AS last_service,
       count(DISTINCT later.day)::INT AS trips_missed
FROM lasts JOIN services later USING (family, site, service_group)
WHERE later.day > lasts.day GROUP BY ALL HAVING trips_missed >= 3"""
