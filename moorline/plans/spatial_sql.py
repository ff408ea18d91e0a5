"""DuckDB SQL equivalents of ``moorline.plans.spatial``, using brute-force search within a latitude band."""

from moorline.plans.current_sql import IS_VALID_POSITION, haversine_sql
from moorline.plans.fleet_sql import FLEET_SCHEDULE

_LOCATED_CTE = (
    f"located AS MATERIALIZED (FROM ({FLEET_SCHEDULE}) WHERE {IS_VALID_POSITION})"
)

# 0.1 degrees of latitude is over 11 km, which exceeds every search radius used here.
_LATITUDE_BAND_CONDITION = "b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1"

NEARBY_DEPLOYMENTS = f"""
WITH {_LOCATED_CTE}
SELECT a.family AS family_a, a.unique_id AS unique_id_a, b.family AS family_b, b.unique_id AS unique_id_b,
       {haversine_sql("a", "b")} AS distance_m
FROM located a JOIN located b ON {_LATITUDE_BAND_CONDITION}
WHERE (a.family, a.unique_id) < (b.family, b.unique_id) AND distance_m <= 100"""

SERVICE_AREAS = f"""
WITH RECURSIVE {_LOCATED_CTE},
links AS MATERIALIZED (
    SELECT a.family || ':' || a.unique_id AS here, b.family || ':' || b.unique_id AS there, b.retrieval_date
    FROM located a JOIN located b ON {_LATITUDE_BAND_CONDITION} WHERE {haversine_sql("a", "b")} <= 2000),
reached(family, unique_id, other, due) AS (
    SELECT family, unique_id, family || ':' || unique_id, retrieval_date FROM located
    UNION
    SELECT family, unique_id, there, retrieval_date FROM reached JOIN links ON other = here)
SELECT family, unique_id, min(other) AS area_id, count(*) AS area_size, min(due) AS area_due
FROM reached GROUP BY family, unique_id"""

SUGGEST_SERVICE_GROUPS = f"""
WITH {_LOCATED_CTE},
seekers AS (FROM located WHERE family IN ('utr', 'gtp') AND coalesce(service_group, '') = ''),
voters AS (FROM located WHERE family IN ('utr', 'gtp') AND service_group != ''),
nearest AS (
    SELECT a.family, a.unique_id, b.service_group,
           row_number() OVER (PARTITION BY a.family, a.unique_id
                              ORDER BY round({haversine_sql("a", "b")}), b.family, b.objectid) AS place
    FROM seekers a JOIN voters b USING (site) WHERE round({haversine_sql("a", "b")}) <= 10000
    QUALIFY place <= 3),
winners AS (
    SELECT family, unique_id, service_group, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY family, unique_id) AS neighbours
    FROM nearest GROUP BY family, unique_id, service_group
    QUALIFY row_number() OVER (PARTITION BY family, unique_id ORDER BY count(*) DESC, min(place)) = 1)
SELECT family, unique_id, winners.service_group AS suggested_group,
       coalesce(neighbours, 0)::INT AS neighbours, coalesce(votes, 0)::INT AS votes
FROM seekers LEFT JOIN winners USING (family, unique_id)"""
