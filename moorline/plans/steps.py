"""The individual steps of the refresh pipeline, each exposed as a standalone job.

Use these to debug an unexpected published value: they show each step's input next to its output for
every record. They read full tables and keep duplicate rows unless the step itself deduplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.families import ADCP, CT, GTP, UTR
from moorline.functions.text import split_token
from moorline.functions.times import parse_timestamp, micros_until
from moorline.operators.joins import join_parent, drop_columns, union_by_name
from moorline.operators.latest import latest_per_key
from moorline.operators.schedule import (
    DEFAULT_AS_OF,
    retrieval_date,
    with_retrieval_schedule,
)
from moorline.plans.current import (
    build_keyed_records,
    read_current,
    read_family,
    resolve_sites,
)
from moorline.plans.publishing import (
    LAYERS,
    OUTPUTS,
    load_layer,
    get_or_seed_published_list,
    get_published_table,
    get_registered_sites,
)
from moorline.schemas import SYSTEM_COLUMNS, VISITS
from moorline.sources.export import Export
from moorline.sources.saved_details import split_records
from moorline.sources.scratch import resolve_target_folder
from moorline.sources.tables import CsvTable


def submitted_visits(spark: SparkSession, source: str) -> DataFrame:
    """Read the exported visit layer with its declared schema."""
    return Export(spark, source).read("visits")


def submitted_records(
    spark: SparkSession, source: str, table: str = UTR.table
) -> DataFrame:
    """Read one family's exported record table with its declared schema."""
    return Export(spark, source).read(table)


def visit_answers(spark: SparkSession, source: str) -> DataFrame:
    """Return the visit columns that records inherit: all except the portal's system columns."""
    return drop_columns(submitted_visits(spark, source), SYSTEM_COLUMNS, "visits")


def site_resolutions(spark: SparkSession, source: str) -> DataFrame:
    """Return each visit's site before and after the ``new`` placeholder is resolved."""
    visits_df = submitted_visits(spark, source).withColumn("picked", F.col("site"))
    return resolve_sites(visits_df).select(
        "objectid", "picked", "satellite_short", "site"
    )


def site_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return the site code and label of every visit that has both."""
    return get_registered_sites(submitted_visits(spark, source))


def distinct_site_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct pairs of site code and label."""
    return site_offers(spark, source).distinct()


def typed_name_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Return each mooring record's selected name, manually entered name and repaired name."""
    records_df = submitted_records(spark, source).withColumn(
        "picked", F.col(UTR.deployment)
    )
    return UTR.repair(records_df).select(
        "objectid", "picked", "gps_name", UTR.deployment
    )


def picked_places(spark: SparkSession, source: str) -> DataFrame:
    """Extract the place from each estuary record's selected deployment name."""
    records_df = submitted_records(spark, source, CT.table)
    return records_df.select(
        "objectid", CT.deployment, split_token(CT.deployment, 1).alias("place")
    )


def founded_group_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Return each estuary record's service group before and after a newly created group overrides it."""
    records_df = submitted_records(spark, source, CT.table).withColumn(
        "picked", F.col(CT.service_group)
    )
    return CT.repair(records_df).select(
        "objectid", "picked", "new_ct_service_group", CT.service_group
    )


def record_visit_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the shore-logger records that match a visit, with that visit's site and platform type."""
    records_df, visits_df = read_family(spark, source, GTP)
    return records_df.join(visits_df, "parentglobalid").select(
        "objectid", "parentglobalid", "cmp_type", "site"
    )


def flattened_records(
    spark: SparkSession, source: str, table: str = GTP.table
) -> DataFrame:
    """Join one family's records, with all their columns, to the non-system columns of their parent visits."""
    return join_parent(*Export(spark, source).read_all(table, "visits"))


def deployment_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the composite key and its source columns for each mooring record that matches a visit."""
    keyed_df = build_keyed_records(UTR, *read_family(spark, source, UTR))
    return keyed_df.select(
        "objectid", "editdate", "cmp_type", "site", *UTR.key_parts, "unique_id"
    )


def latest_records(
    spark: SparkSession, source: str, null_keys: str = "keep"
) -> DataFrame:
    """Return the latest record for each mooring key. By default, all records with a null key are kept too."""
    return latest_per_key(
        deployment_keys(spark, source), ["unique_id"], null_keys=null_keys
    )


def detail_columns(spark: SparkSession, source: str) -> DataFrame:
    """The columns of each current profiler that go into its details table."""
    return read_current(spark, source, ADCP).select(*ADCP.details.values())


def detail_headings(spark: SparkSession, source: str) -> DataFrame:
    """Return each current profiler with the published column names, before deduplication."""
    return OUTPUTS["adcp_details"].headed(read_current(spark, source, ADCP))


def group_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the service group choice for each current mooring, using the name as the label."""
    return (
        OUTPUTS["utr_service_groups"]
        .headed(read_current(spark, source, UTR), "unique_id")
        .drop("sites")
    )


def listed_profilers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read the published profiler list from its CSV files."""
    return get_or_seed_published_list(
        Export(spark, source), resolve_target_folder(spark, target), "adcp_deployments"
    ).read()


def old_and_new_profilers(spark: SparkSession, source: str) -> DataFrame:
    """Union the exported profiler list with the current choices, before deduplication."""
    current_df = OUTPUTS["adcp_deployments"].derive(read_current(spark, source, ADCP))
    return union_by_name([Export(spark, source).read("adcp_list"), current_df])


def saved_deployment_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw and parsed deployment date of each saved details record."""
    records_df = split_records(Export(spark, source).read("saved_details")).filter(
        "shape IS NULL"
    )
    raw_date = F.col("fields.deployment_date")
    return records_df.select(
        "line_id",
        raw_date.alias("written"),
        parse_timestamp(raw_date).alias("deployment_date"),
    )


def due_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each mooring record's release activation date and the retrieval date derived from it."""
    due_date = retrieval_date(UTR.anchor_date).alias("retrieval_date")
    return submitted_records(spark, source).select(
        "objectid", UTR.anchor_date, due_date
    )


def time_to_retrieval(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the signed microseconds from ``as_of`` to each mooring record's retrieval date."""
    return due_dates(spark, source).withColumn(
        "microseconds", micros_until(F.col("retrieval_date"), as_of)
    )


def record_schedules(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the retrieval schedule for every mooring record, whether or not it is the current one."""
    anchor_dates_df = submitted_records(spark, source).select(
        "objectid", UTR.anchor_date
    )
    return with_retrieval_schedule(anchor_dates_df, UTR.anchor_date, as_of)


def days_to_retrieval(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the fractional days from ``as_of`` to each mooring record's retrieval date."""
    return record_schedules(spark, source, as_of).select(
        "objectid", "retrieval_date", "days_retrieval"
    )


def urgency_bins(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each mooring record's urgency class, binned by days to retrieval."""
    return record_schedules(spark, source, as_of).select(
        "objectid", "days_retrieval", "Retrieval_Clas"
    )


def visits_as_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Round-trip the visits, including their notes, through the published CSV dialect."""
    table = CsvTable(resolve_target_folder(spark, target) / "visits_csv", VISITS)
    table.replace(submitted_visits(spark, source))
    return table.read()


def single_layer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    layer: str = "utr_layer",
) -> DataFrame:
    """Renew one details table and its dashboard layer, and return all columns of the layer."""
    folder = resolve_target_folder(spark, target)
    output = LAYERS[layer]
    output.table(folder).replace(
        output.derive(read_current(spark, source, output.family), as_of)
    )
    load_layer(folder, layer)
    return get_published_table(folder, layer).read()
