"""Propagate visit site corrections to the stored schedule of all four instrument families.

A visit's site is part of the deployment key of all its records. Correcting it moves them to other deployments,
so an older record may become current again in the original deployment.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.operators.joins import union_by_name
from moorline.operators.latest import first_per_key, latest_per_key
from moorline.operators.schedule import retrieval_date, with_urgency
from moorline.plans.changes import (
    CHANGE_REPORT_EXPRS,
    has_incomplete_step,
    apply_membership_changes,
)
from moorline.plans.fleet import (
    DEPLOYMENT_KEY,
    deduplicate_records,
    read_records_and_visits,
    with_unique_id,
)
from moorline.session import run_concurrently
from moorline.sources.buckets import BucketedTable, KeyedTable
from moorline.sources.paths import SharedPath
from moorline.sources.scratch import materialize

_VISIT_KEY = ["parentglobalid"]
_ATTRIBUTE_COLUMNS = [
    "deployment",
    "service_group",
    "latitude",
    "longitude",
    "retrieval_date",
    "editdate",
]


class StoredSchedule:
    """The current record per deployment, incrementally maintained to match a full rebuild as sites are corrected.

    A new ``path`` is initialized from the tables in ``source``. After that, each batch reads only the affected buckets.
    """

    def __init__(self, spark: SparkSession, source: str, path: SharedPath):
        records, visits = read_records_and_visits(spark, source)
        dated_df = records.withColumn("retrieval_date", retrieval_date("anchor_date"))
        records = deduplicate_records(
            dated_df.filter("parentglobalid IS NOT NULL"),
            *_VISIT_KEY,
            "own_key",
            *_ATTRIBUTE_COLUMNS
        )
        visits = visits.withColumn("former_site", F.col("site"))
        schema = _select_keyed_records(records.join(visits, _VISIT_KEY)).schema
        self.visits = KeyedTable(path / "visits", visits.schema, _VISIT_KEY)
        self.records = BucketedTable(path / "records", records.schema, _VISIT_KEY)
        self.members = KeyedTable(
            path / "members", schema, [*DEPLOYMENT_KEY, "objectid"], by=DEPLOYMENT_KEY
        )
        self.table = KeyedTable(path / "schedule", schema, DEPLOYMENT_KEY)

        def create_missing_tables(initial_data: dict[BucketedTable, DataFrame]) -> None:
            missing_tables = [table for table in initial_data if not table.exists()]
            run_concurrently(
                spark, lambda table: table.replace(initial_data[table]), missing_tables
            )

        if not (self.members.exists() and self.table.exists()):
            create_missing_tables({self.visits: visits, self.records: records})
            keyed_records = _select_keyed_records(
                self.records.read().join(self.visits.read(), _VISIT_KEY)
            )
            create_missing_tables(
                {
                    self.members: keyed_records,
                    self.table: _latest_per_deployment(keyed_records),
                }
            )

    def read(self, as_of: datetime) -> DataFrame:
        """Return the schedule with the ``fleet_schedule`` schema. Urgency depends on ``as_of``, so it is not stored."""
        return with_urgency(self.table.read().drop("editdate"), as_of)

    def correct_sites(self, corrections: DataFrame) -> DataFrame:
        """Apply a batch of ``site`` corrections keyed by visit ``globalid``, and return the deployments that changed.

        Unknown visits and unchanged sites are ignored, so the operation is idempotent. If a batch has several
        sites for one visit, the first in code point order is used. Any step left incomplete by an interrupted
        job is finished first, and its changes are included in the result.
        """
        step = self.visits.note().get("step", 0)
        recovered_changes = (
            [self._follow_visits(step)]
            if has_incomplete_step(step, self.members, self.table)
            else []
        )

        batch_df = corrections.selectExpr("globalid AS parentglobalid", "site")
        existing_df = self.visits.read_for(batch_df).selectExpr(
            *_VISIT_KEY, "cmp_type", "site AS former_site"
        )
        updates_df = first_per_key(batch_df, _VISIT_KEY, [F.asc_nulls_last("site")])
        self.visits.upsert(
            updates_df.join(existing_df, _VISIT_KEY).filter("NOT site <=> former_site"),
            step=step + 1,
        )
        changes_df = union_by_name([*recovered_changes, self._follow_visits(step + 1)])
        return changes_df.selectExpr(
            *DEPLOYMENT_KEY, *CHANGE_REPORT_EXPRS, "new.site", "new.retrieval_date"
        )

    def _follow_visits(self, step: int) -> DataFrame:
        corrected_visits = self.visits.last_written()
        moved_df = materialize(
            self.records.read_for(corrected_visits).join(corrected_visits, _VISIT_KEY)
        )
        removed_members = _select_keyed_records(
            moved_df.withColumn("site", F.col("former_site"))
        )
        return apply_membership_changes(
            self.members,
            self.table,
            _latest_per_deployment,
            _select_keyed_records(moved_df),
            removed_members,
            step,
        )


def _select_keyed_records(joined_df: DataFrame) -> DataFrame:
    keyed_df = with_unique_id(joined_df).filter("unique_id IS NOT NULL")
    return keyed_df.select(*DEPLOYMENT_KEY, "objectid", "site", *_ATTRIBUTE_COLUMNS)


def _latest_per_deployment(identified: DataFrame) -> DataFrame:
    return latest_per_key(identified, DEPLOYMENT_KEY)
