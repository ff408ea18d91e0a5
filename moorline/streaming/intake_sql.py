"""DuckDB SQL for the expected results of the ``moorline.streaming.intake`` jobs once all input is processed."""

from moorline.plans.current_sql import UTR_KEYED
from moorline.plans.ingest_sql import LOAD_RECORD_EXPORT, LOAD_VISIT_EXPORT
from moorline.plans.publishing_sql import SITES

STREAM_EXPORT_LOAD = f"""
SELECT layer, coalesce(status, 'unknown_layer') AS status, count(*) AS line_count,
       count(DISTINCT objectid) AS feature_count, max(line_id) AS last_line_id
FROM survey_export LEFT JOIN (
    SELECT line_id, status, objectid FROM ({LOAD_VISIT_EXPORT})
    UNION ALL
    SELECT line_id, status, objectid FROM ({LOAD_RECORD_EXPORT})) USING (line_id)
GROUP BY ALL"""

STREAM_SITES = f"""
SELECT *, CASE WHEN EXISTS (FROM site_list l WHERE nullif(l.name, '') IS NOT DISTINCT FROM s.name
                                               AND nullif(l.label, '') IS NOT DISTINCT FROM s.label)
               THEN 'listed' ELSE 'survey' END AS origin
FROM ({SITES}) s"""

STREAM_ATTACH_VISITS = f"""
SELECT objectid, parentglobalid, editdate, cmp_type, site, utr_deployment AS deployment FROM ({UTR_KEYED})"""

STREAM_DAILY_SUBMISSIONS = """
SELECT CASE WHEN v.site = 'new' THEN satellite_short ELSE v.site END AS site, creationdate::DATE AS visit_day,
       count(*) AS forms, count(*) FILTER (v.site = 'new') AS new_site_forms,
       min(creationdate) AS first_created, max(creationdate) AS last_created
FROM (SELECT DISTINCT * FROM visits) v WHERE creationdate IS NOT NULL GROUP BY 1, 2"""
