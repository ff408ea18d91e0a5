"""Ingest raw text into typed tables. Unparseable lines are quarantined with their raw text, never dropped."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moorline import schemas
from moorline.families import FAMILIES
from moorline.functions.text import comparable_text, parse_decimal
from moorline.operators.joins import union_by_name
from moorline.operators.schedule import urgency_class
from moorline.sources.export import Export
from moorline.sources.features import (
    LAYER_TABLES,
    decode_features,
    select_valid_features,
)
from moorline.sources.paths import SharedPath
from moorline.sources.saved_details import HEADINGS, parse_records, split_records
from moorline.sources.scratch import cached, resolve_target_folder
from moorline.sources.tables import Table, replace_all


class FeatureTables:
    """Output tables for decoded features: one typed table per layer and a quarantine table for invalid rows."""

    def __init__(self, target: SharedPath, layers: Sequence[str], quarantine_name: str):
        id_fields = schemas.long_fields("line_id")
        # No micro-batch reads these large tables, so compaction of appended deltas is disabled.
        self.typed = {
            layer: Table(
                target / name,
                StructType(id_fields + schemas.INPUT_SCHEMAS[name].fields),
                max_deltas=None,
            )
            for layer, name in LAYER_TABLES.items()
            if layer in layers
        }
        error_fields = schemas.text("layer", "status", "feature_json")
        self.quarantine = Table(
            target / quarantine_name, StructType(id_fields + error_fields)
        )

    def route(self, decoded: DataFrame) -> dict[Table, DataFrame]:
        """Split ``decoded`` by destination table."""
        routes = {
            table: select_valid_features(decoded, layer)
            for layer, table in self.typed.items()
        }
        return routes | {self.quarantine: decoded.filter("status != 'ok'")}

    def load(self, lines: DataFrame, any_case: bool = False) -> None:
        """Decode the lines of the configured layers and overwrite the tables."""
        layers = list(self.typed)
        with cached(
            decode_features(lines.filter(F.col("layer").isin(layers)), layers, any_case)
        ) as decoded:
            replace_all(self.route(decoded))


def load_layers_case_insensitive(lines: DataFrame, target: SharedPath) -> DataFrame:
    """Load all five layers with case-insensitive attribute matching, and report the attribute-to-column mapping.

    The report has one row per layer and attribute name in the ``ok`` lines, including attributes that map to no
    column. Value counts are computed from the stored typed tables.
    """
    layers = list(LAYER_TABLES)
    tables = FeatureTables(target, layers, "quarantined_features")
    with cached(decode_features(lines, layers, any_case=True)) as decoded:
        attribute_names = decoded.filter("status = 'ok'").select(
            "line_id", "layer", "members"
        )
        attribute_table = Table(target / "feature_spellings", attribute_names.schema)
        replace_all(tables.route(decoded) | {attribute_table: attribute_names})

    def read_stored_values(layer: str) -> DataFrame:
        schema = schemas.INPUT_SCHEMAS[LAYER_TABLES[layer]]
        value_map = F.map_from_arrays(
            F.lit(schema.names), F.array(*map(comparable_text, schema))
        )
        return tables.typed[layer].read().select("line_id", value_map.alias("stored"))

    attribute_values = (
        union_by_name(map(read_stored_values, layers))
        .join(attribute_table.read(), "line_id")
        .selectExpr("layer", "stored", "explode(members) AS member")
        .withColumn("folded", F.translate("member", ascii_uppercase, ascii_lowercase))
        .withColumn(
            "column_name", F.expr("if(map_contains_key(stored, folded), folded, NULL)")
        )
        .withColumn("value", F.try_element_at("stored", "folded"))
    )
    return attribute_values.groupBy("layer", "member", "column_name").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(value) AS stored_values"),
        F.expr("count(DISTINCT value) AS distinct_values"),
    )


def load_visit_export(
    spark: SparkSession, source: str, target: str | None = None, any_case: bool = False
) -> DataFrame:
    """Load visits from the raw portal export into a typed table, and return the status of each line.

    ``any_case`` matches attribute names case-insensitively, accepting portal names such as ``EditDate``.
    """
    tables = FeatureTables(
        resolve_target_folder(spark, target), ["visits"], "quarantined_visit_features"
    )
    tables.load(Export(spark, source).read("survey_export"), any_case)
    loaded = (
        tables.typed["visits"]
        .read()
        .selectExpr("line_id", "'ok' AS status", *schemas.VISITS.names)
    )
    return union_by_name([loaded, tables.quarantine.read().select("line_id", "status")])


def load_record_export(
    spark: SparkSession, source: str, target: str | None = None, any_case: bool = False
) -> DataFrame:
    """Load records from the raw portal export into four typed tables, and return the status of each line.

    ``any_case`` matches attribute names case-insensitively, accepting portal names such as ``HOBO_Pos_1``.
    """
    layers = [family.name for family in FAMILIES]
    tables = FeatureTables(
        resolve_target_folder(spark, target), layers, "quarantined_record_features"
    )
    tables.load(Export(spark, source).read("survey_export"), any_case)
    loaded = [
        tables.typed[family.name]
        .read()
        .selectExpr(
            "line_id",
            f"'{family.name}' AS layer",
            "'ok' AS status",
            "objectid",
            "parentglobalid",
            "editdate",
            f"{family.deployment} AS deployment",
            f"{family.latitude} AS latitude",
            f"{family.longitude} AS longitude",
            f"{family.deployment_date} AS deployment_date",
            f"{next(iter(family.equipment))} AS first_serial",
        )
        for family in FAMILIES
    ]
    return union_by_name([*loaded, tables.quarantine.read().drop("feature_json")])


def import_saved_details(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Import historical mooring details files into a typed archive, and return the status of each record."""
    folder = resolve_target_folder(spark, target)
    with cached(parse_records(Export(spark, source).read("saved_details"))) as parsed:
        valid_records = parsed.filter("status = 'ok'").drop("csv_text", "status")
        invalid_records = parsed.filter("status != 'ok'").drop(*HEADINGS)
        archive = Table(folder / "details_archive", valid_records.schema)
        quarantine = Table(folder / "quarantined_details", invalid_records.schema)
        replace_all({archive: valid_records, quarantine: invalid_records})
    archived = archive.read().selectExpr(
        "line_id", "saved_at", "'ok' AS status", *HEADINGS
    )
    return union_by_name([archived, quarantine.read().drop("csv_text")])


def reclassify_saved_details(spark: SparkSession, source: str) -> DataFrame:
    """Assign each saved details record an urgency class based on the days remaining when it was saved."""
    records = split_records(Export(spark, source).read("saved_details")).filter(
        "shape IS NULL"
    )
    days_remaining = parse_decimal(F.col("fields.days_retrieval")).alias(
        "days_retrieval"
    )
    details = records.select(
        "line_id", "saved_at", "fields.utr_deployments", days_remaining
    )
    return details.withColumn("Retrieval_Clas", urgency_class("days_retrieval"))
