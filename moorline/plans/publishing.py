"""The published tables: choice lists for the field form, details tables and dashboard layers.

The form narrows a crew's choice from site to service group to deployment, each from its own CSV list.
Every job here replaces one output at its fixed address in the target folder, and returns the rows that it
published.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from moorline import schemas
from moorline.families import ADCP, FAMILIES, InstrumentFamily
from moorline.functions.text import to_csv_record
from moorline.operators.joins import union_by_name
from moorline.operators.latest import aggregate_min_max_per_key, recency
from moorline.operators.lookups import merge_lookup
from moorline.operators.schedule import DEFAULT_AS_OF, with_retrieval_schedule
from moorline.operators.sequence import with_sequence_number
from moorline.plans.current import build_current_state, read_current, visit_places
from moorline.session import run_concurrently
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from moorline.sources.published import PublishedTable, publish_lines
from moorline.sources.scratch import materialize, scratch_scope, resolve_target_folder


def get_registered_sites(visits: DataFrame) -> DataFrame:
    """Return the site code and label from every visit where both are non-null."""
    return visits.selectExpr(
        "satellite_short AS name", "satellite_long AS label"
    ).na.drop()


@dataclass(frozen=True, eq=False)
class OutputSpec:
    """Specification of a CSV table derived from one family's current state.

    Attributes:
        columns: Mapping from output column name to source column in the current state.
        merge_equal_rows: Whether to deduplicate rows on the output columns.
        scheduled: Whether to append the retrieval schedule columns.
    """

    name: str
    family: InstrumentFamily
    columns: dict[str, str]
    merge_equal_rows: bool = True
    scheduled: bool = False

    @property
    def schema(self) -> StructType:
        fields = [
            StructField(alias, self._source_type(column))
            for alias, column in self.columns.items()
        ]
        return StructType(
            fields + schemas.SCHEDULE_FIELDS if self.scheduled else fields
        )

    def _source_type(self, column: str) -> DataType:
        return (
            self.family.schema if column in self.family.schema.names else schemas.VISITS
        )[column].dataType

    def table(self, target: SharedPath) -> PublishedTable:
        return PublishedTable(target, self.name, self.schema, "csv")

    def headed(self, state: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Select the output columns under their published names, with one row per deployment."""
        return state.select(
            *extra_columns,
            *(F.expr(f"{column} AS {alias}") for alias, column in self.columns.items()),
        )

    def with_schedule(self, df: DataFrame, as_of: datetime) -> DataFrame:
        if not self.scheduled:
            return df
        anchor_column = next(
            alias
            for alias, column in self.columns.items()
            if column == self.family.anchor_date
        )
        return with_retrieval_schedule(df, anchor_column, as_of)

    def derive(self, state: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
        """Build the rows to publish from the current state."""
        projected = self.headed(state)
        return self.with_schedule(
            projected.distinct() if self.merge_equal_rows else projected, as_of
        )


def _build_output_specs(family: InstrumentFamily) -> Iterator[OutputSpec]:
    base_columns = {"name": family.deployment, "label": family.label}
    group = family.service_group
    if group:
        yield OutputSpec(
            f"{family.name}_service_groups",
            family,
            {"name": group, "label": group, "sites": "site"},
        )
        yield OutputSpec(
            f"{family.name}_deployments", family, base_columns | {group: group}
        )
    else:
        yield OutputSpec(
            f"{family.name}_deployments",
            family,
            base_columns | {"sites": "site"},
            merge_equal_rows=False,
        )
    yield OutputSpec(f"{family.name}_details", family, family.details, scheduled=True)


OUTPUTS = {
    output.name: output for family in FAMILIES for output in _build_output_specs(family)
}

# Maps each dashboard layer to its source details table. A layer is a typed copy of that table.
LAYERS = {
    f"{family.name}_layer": OUTPUTS[f"{family.name}_details"] for family in FAMILIES
}


def get_published_table(target: SharedPath, name: str) -> PublishedTable:
    """Return the named table in ``target``: the site list, or any entry of ``OUTPUTS`` or ``LAYERS``."""
    if name == "sites":
        return PublishedTable(target, name, schemas.SITE_LIST, "csv")
    if name in LAYERS:
        return PublishedTable(target, name, LAYERS[name].schema, "parquet")
    return OUTPUTS[name].table(target)


def get_or_seed_published_list(
    export: Export, target: SharedPath, name: str
) -> PublishedTable:
    """Return an incrementally updated list, seeding it from the export if it does not yet exist in ``target``."""
    table = get_published_table(target, name)
    if not table.exists():
        table.replace(
            export.read({"sites": "site_list", "adcp_deployments": "adcp_list"}[name])
        )
    return table


def load_layer(target: SharedPath, name: str, **note) -> None:
    """Replace all rows of a dashboard layer with its published details table."""
    details_table = LAYERS[name].table(target)
    if not details_table.exists():
        raise FileNotFoundError(
            f"{details_table.path} must be published before {name} is loaded from it"
        )
    get_published_table(target, name).replace(details_table.read(), **note)


def _publish(
    spark: SparkSession,
    source: str,
    target: str | None,
    name: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish an output and return the computed rows, since the CSV cannot distinguish empty strings from nulls."""
    output = OUTPUTS[name]
    df = materialize(output.derive(read_current(spark, source, output.family), as_of))
    output.table(resolve_target_folder(spark, target)).replace(df)
    return df


def sites(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge the sites that crews registered on their forms into the published site list."""
    export = Export(spark, source)
    table = get_or_seed_published_list(
        export, resolve_target_folder(spark, target), "sites"
    )
    table.replace(
        merge_lookup(table.read(), get_registered_sites(export.read("visits")))
    )
    return table.read()


def utr_service_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the mooring service groups for each site."""
    return _publish(spark, source, target, "utr_service_groups")


def gtp_service_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the shore-logger service groups for each site."""
    return _publish(spark, source, target, "gtp_service_groups")


def ct_service_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the estuary service groups for each site, including newly created groups."""
    return _publish(spark, source, target, "ct_service_groups")


def utr_deployments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the moorings in each service group."""
    return _publish(spark, source, target, "utr_deployments")


def gtp_deployments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the shore loggers in each service group."""
    return _publish(spark, source, target, "gtp_deployments")


def ct_deployments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the estuary sensors in each service group, labelled by place."""
    return _publish(spark, source, target, "ct_deployments")


def adcp_deployments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the profilers at each site, overwriting the previous list."""
    return _publish(spark, source, target, "adcp_deployments")


def adcp_deployments_merged(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the current profilers into the published list, so that retired stations remain selectable."""
    table = get_or_seed_published_list(
        Export(spark, source), resolve_target_folder(spark, target), "adcp_deployments"
    )
    current_choices = OUTPUTS["adcp_deployments"].derive(
        read_current(spark, source, ADCP)
    )
    table.replace(merge_lookup(table.read(), current_choices))
    return table.read()


def utr_details(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each mooring's loggers and release, with retrieval due 180 days after release activation."""
    return _publish(spark, source, target, "utr_details", as_of)


def gtp_details(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each shore logger's position and serial, with retrieval due 180 days after deployment."""
    return _publish(spark, source, target, "gtp_details", as_of)


def adcp_details(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each profiler's model, position, beacon and release, with retrieval due 180 days after deployment."""
    return _publish(spark, source, target, "adcp_details", as_of)


def ct_details(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each estuary sensor's position, serial and battery, with retrieval due 180 days after deployment."""
    return _publish(spark, source, target, "ct_details", as_of)


def dashboard_layers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the four details tables, load each over its layer, and return what the map then shows."""
    folder = resolve_target_folder(spark, target)
    export = Export(spark, source)

    def refresh_layer(layer: str) -> None:
        output = LAYERS[layer]
        state = build_current_state(
            output.family, export.read(output.family.table), visit_sites
        )
        output.table(folder).replace(output.derive(state, as_of))
        load_layer(folder, layer)

    with scratch_scope(spark):
        visit_sites = materialize(visit_places(export.read("visits")))
        run_concurrently(spark, refresh_layer, LAYERS)

    display_columns = [
        "latitude",
        "longitude",
        "deployment_date",
        *(field.name for field in schemas.SCHEDULE_FIELDS),
    ]
    return union_by_name(
        get_published_table(folder, layer)
        .read()
        .selectExpr(
            f"'{layer}' AS layer",
            f"{output.schema.names[0]} AS deployment",
            *display_columns,
        )
        for layer, output in LAYERS.items()
    )


def ordered_choice_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "utr_deployments",
) -> DataFrame:
    """Export a choice list as a single CSV file for the form, sorted by ascending edit time.

    By default, writes the mooring choices to ``utr_deployments.csv`` in the target. ``table`` may name another
    family's choice list, but not a details table, which is too large for a single file. Returns the numbered
    records; the header is record 1.
    """
    output = OUTPUTS[table]
    if output.scheduled:
        raise ValueError(
            f"{table} is a details table, and only choice lists are exported as one file"
        )
    choices = output.headed(
        read_current(spark, source, output.family), recency().alias("edited")
    )
    if output.merge_equal_rows:
        choices = aggregate_min_max_per_key(
            choices, list(output.columns), F.min("edited").alias("edited")
        )
    records = choices.select(
        "edited", to_csv_record(*map(F.col, output.columns)).alias("csv_text")
    )
    # The header has a null edit time, so it sorts first.
    header = spark.range(0, 1, 1, 1).select(
        F.lit(",".join(output.columns)).alias("csv_text")
    )
    numbered = with_sequence_number(union_by_name([records, header]), [], ["edited"])
    lines = materialize(numbered.selectExpr("number AS line_no", "csv_text"))
    publish_lines(lines, resolve_target_folder(spark, target), f"{table}.csv")
    return lines
