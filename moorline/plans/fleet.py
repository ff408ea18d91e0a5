"""Record history and deployment schedule for all four instrument families in a common schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moorline.families import FAMILIES, InstrumentFamily
from moorline.functions.text import composite_key
from moorline.operators.joins import union_by_name
from moorline.operators.latest import latest_per_key
from moorline.operators.schedule import DEFAULT_AS_OF, with_retrieval_schedule
from moorline.plans.current import visit_places
from moorline.sources.export import Export

RECORD_KEY = ["family", "objectid"]
DEPLOYMENT_KEY = ["family", "unique_id"]

_NAME_COLUMNS = [
    "unique_id",
    "cmp_type",
    "site",
    "deployment",
    "label",
    "service_group",
]
HISTORY_COLUMNS = [
    *_NAME_COLUMNS,
    "latitude",
    "longitude",
    "deployment_date",
    "anchor_date",
    "editdate",
]


def common_columns(family: InstrumentFamily, records: DataFrame) -> DataFrame:
    """Repair one family's records and map them to the schema shared by all families.

    Equipment columns keep their original names. ``own_key`` is the record-level part of ``unique_id``.
    """
    repaired = family.repair(records).withColumn(
        "own_key", composite_key(*family.key_parts)
    )
    return repaired.selectExpr(
        f"'{family.name}' AS family",
        "objectid",
        "parentglobalid",
        "own_key",
        f"{family.deployment} AS deployment",
        f"CAST({family.variant or 'NULL'} AS STRING) AS array_type",
        f"{family.label} AS label",
        f"CAST({family.service_group or 'NULL'} AS STRING) AS service_group",
        f"{family.latitude} AS latitude",
        f"{family.longitude} AS longitude",
        f"{family.deployment_date} AS deployment_date",
        f"CAST({family.activation_date or 'NULL'} AS TIMESTAMP_NTZ) AS activation_date",
        f"{family.anchor_date} AS anchor_date",
        "creationdate",
        "editdate",
        *family.equipment,
    )


def join_visits(records: DataFrame, visit_sites: DataFrame) -> DataFrame:
    """Join common-schema records to visits to add ``cmp_type``, ``site`` and ``unique_id``.

    Records with no matching visit are dropped.
    """
    return with_unique_id(records.join(visit_sites, "parentglobalid"))


def with_unique_id(joined_records: DataFrame) -> DataFrame:
    return joined_records.withColumn(
        "unique_id", composite_key("cmp_type", "site", "own_key")
    )


def read_records_and_visits(
    spark: SparkSession, source: str, families: Sequence[InstrumentFamily] = FAMILIES
) -> tuple[DataFrame, DataFrame]:
    """Return the union of the families' records in the common schema, and the visit-to-site lookup."""
    visits, *tables = Export(spark, source).read_all(
        "visits", *(family.table for family in families)
    )
    return union_by_name(map(common_columns, families, tables)), visit_places(visits)


def read_records(
    spark: SparkSession, source: str, families: Sequence[InstrumentFamily] = FAMILIES
) -> DataFrame:
    """Read the families' records joined to their visits. The union comes first, so only one join is needed.

    Duplicates are retained because they do not affect latest-record selection or distinct values.
    Jobs that count records use ``deduplicate_records``.
    """
    return join_visits(*read_records_and_visits(spark, source, families))


def read_keyed_records(
    spark: SparkSession, source: str, families: Sequence[InstrumentFamily] = FAMILIES
) -> DataFrame:
    """Read the joined records that have a complete deployment key."""
    return read_records(spark, source, families).filter("unique_id IS NOT NULL")


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate records, selecting only ``family``, ``objectid`` and ``columns`` to reduce shuffle size."""
    return records.select(*RECORD_KEY, *columns).distinct()


def schedule(keyed_records: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest record for each deployment, with its retrieval date and urgency."""
    detail_columns = [
        "objectid",
        "site",
        "deployment",
        "service_group",
        "latitude",
        "longitude",
    ]
    current = latest_per_key(keyed_records, DEPLOYMENT_KEY).select(
        *DEPLOYMENT_KEY, *detail_columns, "anchor_date"
    )
    return with_retrieval_schedule(current, "anchor_date", as_of).drop("anchor_date")


def instrument_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the repaired, deduplicated records of all families, excluding those with no matching visit."""
    return deduplicate_records(read_records(spark, source), *HISTORY_COLUMNS)


def fleet_schedule(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the retrieval schedule for every deployment with a complete key, however long overdue."""
    return schedule(read_keyed_records(spark, source), as_of)
