"""The current state of each deployment, defined as its most recently edited record.

A record describes one servicing of one deployment, but has no site or platform type. Those are joined
from its parent visit and combined with the deployment name to form the composite key ``unique_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.families import ADCP, CT, GTP, UTR, InstrumentFamily
from moorline.functions.rules import replace_sentinel
from moorline.functions.text import composite_key
from moorline.operators.joins import join_parent, union_by_name
from moorline.operators.latest import latest_per_key
from moorline.operators.sieve import split_by_bloom_filter
from moorline.schemas import SYSTEM_COLUMNS
from moorline.sources.buckets import BucketedTable
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from moorline.sources.scratch import materialize
from moorline.sources.tables import COMPACT_CODEC

NEW_SITE = "new"


def resolve_sites(visits: DataFrame) -> DataFrame:
    """Replace the sentinel site ``new`` with the site code entered by the crew."""
    return visits.withColumn(
        "site", replace_sentinel("site", NEW_SITE, "satellite_short")
    )


def visit_places(visits: DataFrame) -> DataFrame:
    """Return a deduplicated lookup of each visit's platform type and site, keyed by ``parentglobalid``.

    Deduplicating before the join prevents fan-out. Doing so on all three columns gives the join its
    own shuffle, which Spark can split if the data is skewed towards one visit.
    """
    return (
        resolve_sites(visits)
        .selectExpr("globalid AS parentglobalid", "cmp_type", "site")
        .distinct()
    )


def stored_places(export: Export, target: SharedPath) -> BucketedTable:
    """Return the visit lookup as a bucketed table for batches to query, rebuilding it if the visit files changed."""
    places = visit_places(export.read("visits"))
    fingerprint = export.fingerprint("visits")
    table = BucketedTable(target / "visit_places", places.schema, ["parentglobalid"])
    if table.note().get("files") != fingerprint:
        table.replace(places, files=fingerprint)
    return table


def build_keyed_records(
    family: InstrumentFamily, records: DataFrame, places: DataFrame, how: str = "inner"
) -> DataFrame:
    """Repair records and add ``cmp_type``, ``site`` and ``unique_id``. A left join keeps orphan records."""
    joined = family.repair(records).join(places, "parentglobalid", how)
    return joined.withColumn(
        "unique_id", composite_key("cmp_type", "site", *family.key_parts)
    )


def build_current_state(
    family: InstrumentFamily, records: DataFrame, places: DataFrame
) -> DataFrame:
    """Return the latest record per ``unique_id``. Incomplete keys give a null id and collapse into one row."""
    return latest_per_key(
        build_keyed_records(family, records, places).select(*family.state_columns),
        ["unique_id"],
    )


class CurrentCandidates:
    """Prefilter for potentially current records, computed for several families in one pass over keys and edit times.

    Most records are superseded. Filtering them out first keeps their other columns out of both shuffles in
    ``build_current_state``, and the full visit lookup is shuffled once instead of once per family.
    """

    def __init__(self, records: dict[InstrumentFamily, DataFrame], places: DataFrame):
        def select_keys(family: InstrumentFamily) -> DataFrame:
            key_cols = [
                F.lit(family.name).alias("family"),
                composite_key(*family.key_parts).alias("name"),
            ]
            return family.repair(records[family]).select(
                *key_cols, "parentglobalid", "editdate", "objectid"
            )

        visit_hash = F.hash("parentglobalid").alias("_visit")
        # Force a sort-merge join: the lookup is far smaller on disk than in memory, so Spark might broadcast it.
        joined = union_by_name(map(select_keys, records)).join(
            places.hint("merge"), "parentglobalid"
        )
        unique_id = composite_key("cmp_type", "site", "name").alias("unique_id")
        keyed = joined.select("family", unique_id, "editdate", "objectid", visit_hash)
        latest = latest_per_key(keyed, ["family", "unique_id"])
        self._latest = materialize(
            latest.select("family", "objectid", "_visit"), COMPACT_CODEC
        )
        self._records = records
        self._places = places.select("*", visit_hash)

    def of(self, family: InstrumentFamily) -> tuple[DataFrame, DataFrame]:
        """Return a family's current records and lookup rows, plus false positives that ``build_current_state`` drops."""
        latest = self._latest.filter(F.col("family") == family.name)
        records, _ = split_by_bloom_filter(self._records[family], latest, ["objectid"])
        places, _ = split_by_bloom_filter(self._places, latest, ["_visit"])
        return records, places.drop("_visit")


def read_family(
    spark: SparkSession, source: str, family: InstrumentFamily
) -> tuple[DataFrame, DataFrame]:
    """Read a family's records and the full visit lookup."""
    records, visits = Export(spark, source).read_all(family.table, "visits")
    return records, visit_places(visits)


def read_current(
    spark: SparkSession, source: str, family: InstrumentFamily
) -> DataFrame:
    return build_current_state(family, *read_family(spark, source, family))


def resolved_visits(spark: SparkSession, source: str) -> DataFrame:
    """Return all visits, with the sentinel site ``new`` replaced by the code entered by the crew."""
    return resolve_sites(Export(spark, source).read("visits"))


def utr_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the current record for each logger mooring. A different array type counts as a separate mooring."""
    return read_current(spark, source, UTR)


def gtp_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the current record for each shore logger."""
    return read_current(spark, source, GTP)


def adcp_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the current record for each profiler."""
    return read_current(spark, source, ADCP)


def ct_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the current record for each estuary sensor, whose name is derived from its service group and place."""
    return read_current(spark, source, CT)


def attach_visits(spark: SparkSession, source: str) -> DataFrame:
    """Join raw mooring records to their parent visits, keeping the notes from both sides."""
    records, visits = Export(spark, source).read_all(UTR.table, "visits")
    record_cols = [
        *SYSTEM_COLUMNS,
        "parentglobalid",
        "utr_deployment",
        "deployment_date",
        "notes_x",
    ]
    visit_cols = ["site", "satellite_short", "satellite_long", "cmp_type", "notes_y"]
    return join_parent(records, resolve_sites(visits)).select(*record_cols, *visit_cols)


def last_records_per_deployment(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Return the latest ``count`` records per mooring, ranked newest first, for crews to review before a trip."""
    output_cols = [
        "objectid",
        "editdate",
        "editor",
        "deployment_date",
        "accoustic_release_code",
    ]
    records = (
        build_keyed_records(UTR, *read_family(spark, source, UTR))
        .select("unique_id", *output_cols)
        .distinct()
    )
    return latest_per_key(records, ["unique_id"], count, "recency").select(
        "unique_id", "recency", *output_cols
    )
