"""DuckDB reference queries for ``moorline.plans.choices``."""

from moorline.plans.fleet_sql import FLEET_SCHEDULE
from moorline.plans.publishing_sql import (
    ADCP_DEPLOYMENTS,
    CT_DEPLOYMENTS,
    GTP_DEPLOYMENTS,
    SITES,
    UTR_DEPLOYMENTS,
)

CHOICE_CONFLICTS = f"""
SELECT list_name, name, count(*) AS entries, list_sort(list_distinct(list(label))) AS labels,
       list_sort(list_distinct(list(parent))) AS parents
FROM (SELECT 'sites' AS list_name, name, label, NULL::VARCHAR AS parent FROM ({SITES})
      UNION SELECT 'utr_deployments', * FROM ({UTR_DEPLOYMENTS})
      UNION SELECT 'gtp_deployments', * FROM ({GTP_DEPLOYMENTS})
      UNION SELECT 'adcp_deployments', * FROM ({ADCP_DEPLOYMENTS})
      UNION SELECT 'ct_deployments', * FROM ({CT_DEPLOYMENTS}))
WHERE name IS NOT NULL GROUP BY list_name, name HAVING count(*) > 1"""

CHOICE_CASCADE = f"""
WITH choices AS ({SITES})
SELECT family, unique_id, site, (SELECT min(label) FROM choices WHERE name = site) AS site_label,
       service_group, deployment,
       CASE WHEN NOT EXISTS (FROM choices WHERE name = site) THEN 'unknown_site'
            WHEN family != 'adcp' AND coalesce(service_group, '') = '' THEN 'no_group'
            WHEN count(*) OVER (PARTITION BY family, site, service_group, deployment) > 1 THEN 'ambiguous'
            ELSE 'ok' END AS status
FROM ({FLEET_SCHEDULE})"""

_NORMALIZED_CHOICE_COLUMNS = "DISTINCT nullif(name, '') AS name, nullif(label, '') AS label, nullif(sites, '') AS sites"


def _one_sided_diff_sql(
    left_table: str, right_table: str, relabelled_status: str, unmatched_status: str
) -> str:
    return f"""
    SELECT *, CASE WHEN EXISTS (FROM {right_table} o WHERE o.name IS NOT DISTINCT FROM d.name
                                                 AND o.sites IS NOT DISTINCT FROM d.sites)
                   THEN '{relabelled_status}' ELSE '{unmatched_status}' END AS difference
    FROM (FROM {left_table} EXCEPT FROM {right_table}) d"""


ADCP_LIST_DIFF = f"""
WITH new_list AS (SELECT {_NORMALIZED_CHOICE_COLUMNS} FROM ({ADCP_DEPLOYMENTS})),
old_list AS (SELECT {_NORMALIZED_CHOICE_COLUMNS} FROM adcp_list)
{_one_sided_diff_sql("new_list", "old_list", "new_label", "added")}
UNION ALL
{_one_sided_diff_sql("old_list", "new_list", "old_label", "dropped")}"""

# DuckDB's levenshtein counts bytes, so a single edit is detected with a common prefix and suffix instead.
NAME_VARIANTS = f"""
WITH names AS MATERIALIZED (
    SELECT DISTINCT family, site, deployment,
           translate(regexp_replace(deployment, '[ _-]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM ({FLEET_SCHEDULE}) WHERE word != ''),
pairs AS (
    SELECT family, site, a.deployment AS name_a, b.deployment AS name_b, a.word AS x, b.word AS y,
           greatest(length(a.word), length(b.word)) AS longer
    FROM names a JOIN names b USING (family, site)
    WHERE a.deployment < b.deployment AND abs(length(a.word) - length(b.word)) <= 1)
SELECT family, site, name_a, name_b, (x != y)::INT AS distance
FROM pairs
WHERE list_bool_or(list_transform(range(longer), lambda i:
    left(x, i) = left(y, i) AND right(x, longer - i - 1) = right(y, longer - i - 1)))"""
