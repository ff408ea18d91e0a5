"""Ingest a month of new submissions and edits, then republish the outputs to the same paths."""

from datetime import datetime, timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.text import comparable_text, empty_as_null
from moorline.operators.joins import union_by_name
from moorline.operators.latest import first_per_key
from moorline.operators.schedule import DEFAULT_AS_OF, MOST_URGENT
from moorline.operators.sieve import bloom_anti_join
from moorline.plans.changes import merge_utr_changes
from moorline.plans.ingest import FeatureTables
from moorline.plans.publishing import get_published_table
from moorline.plans.refresh import OUTPUT_NAMES, refresh
from moorline.schemas import INPUT_SCHEMAS
from moorline.session import run_concurrently
from moorline.sources.export import Export
from moorline.sources.features import LAYER_TABLES
from moorline.sources.paths import SharedPath
from moorline.sources.scratch import materialize, resolve_target_folder
from moorline.sources.tables import COMPACT_CODEC, Table

# Excluded from row comparisons because they change with ``as_of`` even when the data does not.
_TIME_DEPENDENT_COLUMNS = ("days_retrieval", "Retrieval_Clas")


def update_survey(spark: SparkSession, source: str, folder: SharedPath) -> None:
    """Write the five survey tables to ``folder``, applying the mooring changes and then the raw export.

    Valid features are upserted by ID, keeping the last to arrive. Invalid features are quarantined.
    The folder can then serve as the source of any batch job.
    """
    export = Export(spark, source)
    staging_folder = folder / "arrived"
    features = FeatureTables(staging_folder, list(LAYER_TABLES), "quarantined_features")
    load_task = partial(features.load, export.read("survey_export"))
    # These records are always read with a full scan, so bucketing them would add an unnecessary shuffle.
    merge_task = partial(
        merge_utr_changes, spark, source, str(staging_folder), buckets=1
    )
    moorings, _ = run_concurrently(spark, call, [merge_task, load_task])

    def upsert_layer(layer: str) -> None:
        name = LAYER_TABLES[layer]
        key = "globalid" if layer == "visits" else "objectid"
        valid_df = features.typed[layer].read()
        unchanged_df = bloom_anti_join(
            moorings if layer == "utr" else export.read(name), valid_df, [key]
        )
        Table(folder / name, INPUT_SCHEMAS[name]).replace(
            union_by_name(
                [unchanged_df, first_per_key(valid_df, [key], [F.desc("line_id")])]
            )
        )

    run_concurrently(spark, upsert_layer, LAYER_TABLES)


def republish_in_place(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days_later: int = 31,
) -> DataFrame:
    """Publish all outputs, ingest the changes and new submissions, republish, and compare the two runs.

    After each run, every output is read as plain files from its published path, as a form or dashboard would read it.
    """
    folder = resolve_target_folder(spark, target)
    refresh(spark, source, folder, as_of)
    before_df = materialize(
        _read_published_rows(folder).selectExpr("*", "copies AS old", "0 AS new"),
        COMPACT_CODEC,
    )
    update_survey(spark, source, folder / "survey")
    refresh(spark, str(folder / "survey"), folder, as_of + timedelta(days=days_later))
    after_df = _read_published_rows(folder).selectExpr("*", "0 AS old", "copies AS new")

    count_exprs = {
        "old": "old",
        "new": "new",
        "old_urgent": "old * urgent",
        "new_urgent": "new * urgent",
    }
    row_counts = union_by_name([before_df, after_df]).groupBy("output_name", "row")
    row_counts = row_counts.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items())
    )
    run_stats = row_counts.groupBy("output_name").agg(
        F.expr("""stack(2, 1, sum(old), sum(old_urgent), NULL, NULL,
                        2, sum(new), sum(new_urgent), sum(greatest(new - old, 0)), sum(greatest(old - new, 0)))
               AS (run_no, row_count, urgent_rows, added_rows, removed_rows)""")
    )
    return materialize(
        run_stats.select(
            "run_no",
            "output_name",
            "row_count",
            "urgent_rows",
            "added_rows",
            "removed_rows",
        )
    )


def _read_published_rows(target: SharedPath) -> DataFrame:
    """Return all output rows as JSON arrays, plus a zero-count placeholder per output so empty outputs still appear."""
    output_dfs, placeholders = [], []
    for name in OUTPUT_NAMES:
        table = get_published_table(target, name)
        has_urgency = "Retrieval_Clas" in table.schema.names
        values = (
            empty_as_null(comparable_text(field))
            for field in table.schema
            if field.name not in _TIME_DEPENDENT_COLUMNS
        )
        urgent_expr = f"int({f'Retrieval_Clas <=> {MOST_URGENT}' if has_urgency else 'NULL'}) AS urgent"
        serialized_df = table.read().withColumn("row", F.to_json(F.array(*values)))
        output_dfs.append(
            serialized_df.selectExpr(
                f"'{name}' AS output_name", "row", urgent_expr, "1 AS copies"
            )
        )
        placeholders.append(f"('{name}', {0 if has_urgency else 'NULL'}, 0)")
    return union_by_name(
        [
            *output_dfs,
            target.spark.sql(
                f"VALUES {', '.join(placeholders)} AS o(output_name, urgent, copies)"
            ),
        ]
    )
