"""DuckDB SQL for the results of ``moorline.plans.refresh``."""

from moorline.plans import publishing_sql as published
from moorline.plans.current_sql import AS_OF_TIMESTAMP

_LIST_QUERIES = {
    "sites": published.SITES,
    "utr_service_groups": published.UTR_SERVICE_GROUPS,
    "utr_deployments": published.UTR_DEPLOYMENTS,
    "gtp_service_groups": published.GTP_SERVICE_GROUPS,
    "gtp_deployments": published.GTP_DEPLOYMENTS,
    "adcp_deployments": published.ADCP_DEPLOYMENTS,
    "ct_service_groups": published.CT_SERVICE_GROUPS,
    "ct_deployments": published.CT_DEPLOYMENTS,
}


def _output_summary_sql(
    name: str, kind: str, query: str, urgent_count_expr: str
) -> str:
    return f"""SELECT '{name}' AS output_name, '{kind}' AS kind,
                      (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS header,
                      count(*) AS row_count, ({urgent_count_expr})::BIGINT AS urgent_rows
               FROM ({query})"""


FULL_REFRESH = " UNION ALL ".join(
    [
        _output_summary_sql(name, "csv", query, "NULL")
        for name, query in _LIST_QUERIES.items()
    ]
    + [
        _output_summary_sql(
            f"{family}_{suffix}", kind, query, "count(*) FILTER (Retrieval_Clas = 6)"
        )
        for family, query in published.DETAILS.items()
        for suffix, kind in (("details", "csv"), ("layer", "layer"))
    ]
)

RESUME_REFRESH = f"""
SELECT output_name,
       CASE WHEN output_name IN ('sites', 'utr_service_groups', 'utr_deployments', 'utr_details')
            THEN 1 ELSE 2 END AS attempt,
       {AS_OF_TIMESTAMP} AS as_of, row_count, urgent_rows
FROM ({FULL_REFRESH})"""
