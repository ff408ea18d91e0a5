"""DuckDB reference queries for ``moorline.plans.changes``."""

from moorline.plans.current_sql import UTR_CURRENT, current_moorings_sql

MERGE_UTR_CHANGES = """
FROM utr_records WHERE objectid NOT IN (SELECT objectid FROM utr_changes)
UNION BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at) FROM utr_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY objectid) AND change_type != 'delete'"""

CHANGED_UTR_CURRENT = current_moorings_sql(f"({MERGE_UTR_CHANGES})")

INCREMENTAL_UTR_REFRESH = f"""
SELECT coalesce(earlier.unique_id, later.unique_id) AS unique_id,
       CASE WHEN earlier.objectid IS NULL THEN 'insert' WHEN later.objectid IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       earlier.objectid AS old_objectid, later.objectid AS new_objectid
FROM ({UTR_CURRENT}) earlier
FULL JOIN ({CHANGED_UTR_CURRENT}) later ON earlier.unique_id IS NOT DISTINCT FROM later.unique_id
WHERE earlier IS DISTINCT FROM later"""
