"""DuckDB SQL for the result of ``moorline.plans.republishing``."""

import re

from moorline.plans import publishing_sql
from moorline.plans.changes_sql import MERGE_UTR_CHANGES
from moorline.plans.current_sql import AS_OF_TIMESTAMP
from moorline.plans.ingest_sql import decode_features_sql
from moorline.plans.publishing import LAYERS, OUTPUTS
from moorline.sources.features import LAYER_TABLES


def _upsert_ctes_sql(layer: str, table: str) -> str:
    key = "globalid" if layer == "visits" else "objectid"
    return f"""
    sound_{layer} AS MATERIALIZED (
        SELECT * EXCLUDE (line_id, status) FROM ({decode_features_sql(layer, table)}) WHERE status = 'ok'
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {key})),
    later_{table} AS MATERIALIZED (
        FROM {f"({MERGE_UTR_CHANGES})" if layer == "utr" else table} ANTI JOIN sound_{layer} USING ({key})
        UNION ALL BY NAME FROM sound_{layer})"""


def _both_runs_sql(name: str, columns: list[str]) -> str:
    before_sql = getattr(publishing_sql, name.upper())
    after_sql = re.sub(
        r"\b(visits|site_list|\w+_records)\b", r"later_\1", before_sql
    ).replace(AS_OF_TIMESTAMP, "TIMESTAMP '2025-02-01'")
    compared_columns = [
        column
        for column in columns
        if column not in ("days_retrieval", "Retrieval_Clas")
    ]
    value_exprs = ", ".join(
        f"nullif({column}::VARCHAR, '')" for column in compared_columns
    )
    urgent_expr = "Retrieval_Clas = 6" if "Retrieval_Clas" in columns else "false"
    return " UNION ALL ".join(
        f"SELECT '{name}' AS counted, {run} AS run, [{value_exprs}] AS content, {urgent_expr} AS urgent FROM ({query})"
        for run, query in ((1, before_sql), (2, after_sql))
    )


_OUTPUT_COLUMNS = {"sites": ["name", "label"]} | {
    name: output.schema.names for name, output in OUTPUTS.items()
}
_COMPARED_OUTPUTS = [
    *zip(_OUTPUT_COLUMNS, _OUTPUT_COLUMNS),
    *((layer, output.name) for layer, output in LAYERS.items()),
]

REPUBLISH_IN_PLACE = f"""
WITH {",".join(_upsert_ctes_sql(layer, table) for layer, table in LAYER_TABLES.items())},
later_site_list AS ({publishing_sql.SITES}),
contents AS (
    SELECT counted, count(*) FILTER (run = 1) AS earlier, count(*) FILTER (run = 2) AS later,
           [count(*) FILTER (run = 1 AND urgent), count(*) FILTER (run = 2 AND urgent)] AS urgent
    FROM ({" UNION ALL ".join(_both_runs_sql(name, columns) for name, columns in _OUTPUT_COLUMNS.items())})
    GROUP BY counted, content)
SELECT run_no, output_name, coalesce(sum([earlier, later][run_no]), 0)::BIGINT AS row_count,
       if(counted LIKE '%details', coalesce(sum(urgent[run_no]), 0), NULL)::BIGINT AS urgent_rows,
       if(run_no = 2, sum(greatest(later - earlier, 0)), NULL)::BIGINT AS added_rows,
       if(run_no = 2, sum(greatest(earlier - later, 0)), NULL)::BIGINT AS removed_rows
FROM (VALUES {", ".join(map(repr, _COMPARED_OUTPUTS))}) AS outputs(output_name, counted)
CROSS JOIN (VALUES (1), (2)) AS runs(run_no) LEFT JOIN contents USING (counted)
GROUP BY run_no, output_name, counted"""
