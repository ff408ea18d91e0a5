"""Streaming jobs for new forms: ingestion, joining records to visits, site registration and daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moorline import schemas
from moorline.families import UTR
from moorline.operators.joins import null_safe_join, union_by_name
from moorline.operators.lookups import normalize_choices
from moorline.plans.current import NEW_SITE, resolve_sites
from moorline.plans.ingest import FeatureTables
from moorline.plans.publishing import get_registered_sites
from moorline.sources.buckets import BucketedTable, KeyedTable
from moorline.sources.export import Export
from moorline.sources.features import LAYER_TABLES, decode_features
from moorline.sources.scratch import cached, materialize, resolve_target_folder
from moorline.sources.tables import Table, append_batch
from moorline.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_export_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append new export lines to five typed tables or a quarantine table, and return counts by layer and status."""
    target_dir = resolve_target_folder(spark, target)
    layers = list(LAYER_TABLES)
    tables = FeatureTables(target_dir, layers, "quarantined_features")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_features(batch_df, layers)) as decoded_df:
            append_batch(tables.route(decoded_df), batch_id)

    run_stream(
        Export(spark, source).stream("survey_export", pace.max_files),
        target_dir,
        "export_load",
        process_batch,
        pace,
    )

    loaded_dfs = [
        table.read().selectExpr(
            "line_id", f"'{layer}' AS layer", "'ok' AS status", "objectid"
        )
        for layer, table in tables.typed.items()
    ]
    return (
        union_by_name([*loaded_dfs, tables.quarantine.read()])
        .groupBy("layer", "status")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT objectid) AS feature_count"),
            F.expr("max(line_id) AS last_line_id"),
        )
    )


def stream_sites(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each newly registered site to the site choices table as soon as its form arrives."""
    target_dir = resolve_target_folder(spark, target)
    export = Export(spark, source)
    choices_table = Table(
        target_dir / "site_choices", StructType(schemas.text("name", "label", "origin"))
    )
    if not choices_table.exists():
        choices_table.replace(
            normalize_choices(export.read("site_list")).withColumn(
                "origin", F.lit("listed")
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sites_df = null_safe_join(
            normalize_choices(batch_df),
            choices_table.read(),
            ["name", "label"],
            "left_anti",
        )
        append_batch(
            {choices_table: new_sites_df.withColumn("origin", F.lit("survey"))},
            batch_id,
        )

    run_stream(
        get_registered_sites(export.stream("visits", pace.max_files)),
        target_dir,
        "sites",
        process_batch,
        pace,
    )
    return choices_table.read()


def stream_attach_visits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join mooring records to their visits, regardless of arrival order.

    A stream-stream join would keep every record in state indefinitely, with all of a visit's records in one task.
    Instead, a record is buffered in a stored table only until its visit arrives.
    """
    target_dir = resolve_target_folder(spark, target)
    export = Export(spark, source)
    records_df = UTR.repair(export.stream(UTR.table, pace.max_files)).selectExpr(
        "objectid", "parentglobalid", "editdate", f"{UTR.deployment} AS deployment"
    )
    visits_df = resolve_sites(export.stream("visits", pace.max_files)).selectExpr(
        "globalid AS parentglobalid", "cmp_type", "site"
    )
    combined_df = union_by_name(
        [records_df.filter("parentglobalid IS NOT NULL"), visits_df]
    )

    output_columns = [
        "objectid",
        "parentglobalid",
        "editdate",
        "cmp_type",
        "site",
        "deployment",
    ]
    join_keys = ["parentglobalid"]
    matched_table = BucketedTable(
        target_dir / "matched_records",
        combined_df.select(*output_columns).schema,
        ["objectid"],
    )
    pending_table = KeyedTable(
        target_dir / "waiting_records",
        records_df.schema,
        [*join_keys, "objectid"],
        by=join_keys,
    )
    visits_table = BucketedTable(
        target_dir / "arrived_visits", visits_df.schema, join_keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The pending table is committed last, so any batch it has committed is fully processed.
        if pending_table.has_batch(batch_id):
            return
        new_visits_df = batch_df.filter("objectid IS NULL")
        append_batch({visits_table: new_visits_df}, batch_id)
        resolved_df = pending_table.read_for(new_visits_df).join(
            new_visits_df, join_keys, "left_semi"
        )
        candidates_df = union_by_name(
            [
                resolved_df,
                batch_df.filter("objectid IS NOT NULL").select(*records_df.columns),
            ]
        )
        visit_lookup_df = (
            visits_table.read_for(candidates_df)
            .distinct()
            .withColumn("found", F.lit(True))
        )
        unmatched_df = candidates_df.distinct().join(
            matched_table.read_for(candidates_df), "objectid", "left_anti"
        )
        joined_df = materialize(unmatched_df.join(visit_lookup_df, join_keys, "left"))
        append_batch({matched_table: joined_df.filter("found")}, batch_id)
        pending_table.upsert(
            joined_df.filter("found IS NULL"), deleted=resolved_df, batch=batch_id
        )

    run_stream(combined_df, target_dir, "attach_visits", process_batch, pace)
    return matched_table.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side. A row is new exactly when its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _new")
    )
    return flagged_df.filter("_new").drop("_new")


def stream_daily_submissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count forms per site and day, ignoring duplicate deliveries."""
    target_dir = resolve_target_folder(spark, target)
    group_keys = ["site", "visit_day"]

    def to_count_rows(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "site",
            "date(creationdate) AS visit_day",
            "1L AS forms",
            "bigint(new_site) AS new_site_forms",
            "creationdate AS first_created",
            "creationdate AS last_created",
        )

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*group_keys).agg(
            F.expr("sum(forms) AS forms"),
            F.expr("sum(new_site_forms) AS new_site_forms"),
            F.expr("min(first_created) AS first_created"),
            F.expr("max(last_created) AS last_created"),
        )

    visits_df = (
        Export(spark, source)
        .stream("visits", pace.max_files)
        .filter("creationdate IS NOT NULL")
    )
    flagged_df = resolve_sites(
        visits_df.withColumn("new_site", F.col("site").eqNullSafe(NEW_SITE))
    )
    forms_df = deduplicate_stream(
        flagged_df.select("globalid", "site", "creationdate", "new_site")
    )
    daily_table = KeyedTable(
        target_dir / "daily_submissions", to_count_rows(forms_df).schema, group_keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if daily_table.has_batch(batch_id):
            # A replayed batch must still be fully consumed, so that the state store records its forms.
            batch_df.write.format("noop").mode("append").save()
            return
        delta_df = materialize(aggregate_counts(to_count_rows(batch_df)))
        daily_table.upsert(
            aggregate_counts(
                union_by_name([daily_table.read_for(delta_df, exact=True), delta_df])
            ),
            batch=batch_id,
        )

    run_stream(
        forms_df, target_dir, "daily_submissions", process_batch, pace, mode="update"
    )
    return daily_table.read()
