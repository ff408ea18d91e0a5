"""Incrementally apply mooring record inserts, updates and deletes (CDC) without a full reload from the portal.

Records are stored in a *ledger*: a keyed table in which each row also has the ``change_id`` that last
modified it and a ``live`` flag. A deleted record remains as a tombstone (``live`` is false), so an older,
late-arriving change can be detected and cannot restore it.
"""

from collections.abc import Callable, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.families import UTR
from moorline.operators.joins import diff_rows, null_safe_join, union_by_name
from moorline.operators.latest import first_per_key, latest_per_key
from moorline.operators.sieve import drop_duplicate_rows
from moorline.plans.current import build_keyed_records, stored_places, visit_places
from moorline.session import run_concurrently
from moorline.sources.buckets import KeyedTable
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from moorline.sources.scratch import materialize, resolve_target_folder

# Derive each key's change type and its old and new record ids from the output of ``diff_rows``.
CHANGE_REPORT_EXPRS = (
    "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
    "old.objectid AS old_objectid",
    "new.objectid AS new_objectid",
)


def _to_ledger_entries(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr("*", "bigint(NULL) AS change_id", "true AS live")


def get_unapplied_changes(changes_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each record's latest change as a ledger row, unless the ledger has that change or a later one.

    The ``stored`` struct holds the existing ledger row that the change replaces.
    """
    latest_df = first_per_key(changes_df, ["objectid"], [F.desc("change_id")])
    joined_df = latest_df.join(
        ledger_df.select("objectid", F.struct("*").alias("stored")), "objectid", "left"
    )
    unapplied_df = joined_df.filter(
        "stored.change_id IS NULL OR change_id > stored.change_id"
    )
    return unapplied_df.selectExpr(
        *UTR.schema.names, "change_id", "change_type != 'delete' AS live", "stored"
    )


def merge_utr_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge a batch of changes into the stored mooring records and return the live records.

    A new target is initialized from the exported records. Only changed records are written, in one commit.
    ``buckets`` is the bucket count for a new target; use one if the table is always read in full.
    """
    records_df, changes_df = Export(spark, source).read_all(UTR.table, "utr_changes")
    path = resolve_target_folder(spark, target) / "utr_ledger"
    ledger = KeyedTable(
        path, _to_ledger_entries(records_df).schema, ["objectid"], buckets=buckets
    )
    if not ledger.exists():
        ledger.replace(
            _to_ledger_entries(drop_duplicate_rows(records_df, ["objectid"]))
        )
    ledger.upsert(
        get_unapplied_changes(
            changes_df, ledger.read_for(changes_df).select("objectid", "change_id")
        )
    )
    return ledger.read().filter("live").select(*UTR.schema.names)


def apply_membership_changes(
    members_table: KeyedTable,
    current_table: KeyedTable,
    select_current: Callable[[DataFrame], DataFrame],
    upserts_df: DataFrame,
    deletes_df: DataFrame,
    step: int,
) -> DataFrame:
    """Upsert and delete deployment records, and return the ``old`` and ``new`` rows of changed deployments.

    ``members_table`` holds all records by deployment, and ``current_table`` the result of ``select_current`` on them.
    A deployment's older records are read only if its current record is upserted or deleted. Each step is idempotent.
    """
    upserts_df = upserts_df.select(*members_table.schema.names)
    changed_keys_df = union_by_name([upserts_df, deletes_df]).select(
        *members_table.keys
    )
    current_df = current_table.read_for(changed_keys_df, exact=True)
    change_flags_df = changed_keys_df.withColumn("moved", F.lit(True))
    old_df = materialize(
        null_safe_join(current_df, change_flags_df, members_table.keys, "left")
    )
    # Reading the members before the upsert leaves one fewer delta to merge. A retried step may read them after it,
    # which is safe because the anti join excludes the stored versions of changed records.
    history_df = null_safe_join(
        members_table.read_for(old_df.filter("moved"), exact=True),
        changed_keys_df,
        members_table.keys,
        "left_anti",
    )

    def refresh_current() -> DataFrame:
        new_df = select_current(
            union_by_name(
                [old_df.filter("moved IS NULL").drop("moved"), history_df, upserts_df]
            )
        )
        diff_df = materialize(
            diff_rows(old_df.drop("moved"), new_df, current_table.keys)
        )
        current_table.apply(diff_df, step=step)
        return diff_df

    return run_concurrently(
        members_table.spark,
        call,
        [
            refresh_current,
            partial(members_table.upsert, upserts_df, deletes_df, step=step),
        ],
    )[0]


def has_incomplete_step(step: int, *tables: KeyedTable) -> bool:
    """Return whether a job stopped before all of ``tables`` had committed ``step``."""
    return any(table.note().get("step", 0) < step for table in tables)


class MooringState:
    """The persisted current state of all moorings, maintained incrementally to match a full rebuild.

    Cleaned records are stored in ``members``, bucketed by deployment; duplicates there are harmless. The ``ledger``
    maps each record id to its deployment, and stores full rows only for records that arrived as changes. A batch
    reads only the buckets containing its own records, visits and deployments.

    Args:
        export: Source of the visits, and of the initial records if ``path`` has no ledger yet.
        columns: The mooring state columns to keep. Must include both ids and ``editdate``.
        present: Transform that adds derived columns to current records before they are stored.
    """

    def __init__(
        self,
        path: SharedPath,
        export: Export,
        columns: Sequence[str] = tuple(UTR.state_columns),
        present: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = path.spark
        self._columns = columns
        self._present = present
        records_df, visits_df = export.read_all(UTR.table, "visits")
        linked_df = build_keyed_records(
            UTR, records_df, visit_places(visits_df)
        ).select(*columns)

        def build_ledger(members_df: DataFrame) -> DataFrame:
            id_mapping_df = union_by_name(
                [
                    members_df.limit(0),
                    members_df.select("objectid", "unique_id").distinct(),
                ]
            )
            return _to_ledger_entries(id_mapping_df).selectExpr(
                "*", "false AS departed", "string(NULL) AS former_id"
            )

        self.members = KeyedTable(
            path / "members",
            linked_df.schema,
            ["unique_id", "objectid"],
            by=["unique_id"],
        )
        self.ledger = KeyedTable(
            path / "ledger", build_ledger(linked_df).schema, ["objectid"]
        )
        self.table = KeyedTable(
            path / "state", self._state_of(linked_df).schema, ["unique_id"]
        )

        def initialize_tables() -> None:
            if not self.members.exists():
                self.members.replace(linked_df)
            builders = {self.ledger: build_ledger, self.table: self._state_of}
            missing_tables = [table for table in builders if not table.exists()]
            run_concurrently(
                self._spark,
                lambda table: table.replace(builders[table](self.members.read())),
                missing_tables,
            )

        self.places, _ = run_concurrently(
            self._spark, call, [partial(stored_places, export, path), initialize_tables]
        )

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Apply changes idempotently, in any order, and return the ``old`` and ``new`` rows.

        The ledger is committed first, and the other two tables are updated from that commit. If a job stopped in
        between, the next call first replays the incomplete step and includes its changes in the result.
        """
        step = self.ledger.note().get("step", 0)
        replayed_diffs = (
            [self._follow_ledger(step)]
            if has_incomplete_step(step, self.members, self.table)
            else []
        )

        ledger_df, places_df = run_concurrently(
            self._spark,
            lambda table: table.read_for(changes_df),
            [self.ledger, self.places],
        )
        entries_df = get_unapplied_changes(
            changes_df, ledger_df.select("objectid", "change_id", "live", "unique_id")
        )
        # Treat an entry with no matching visit as a delete, since it may replace one that had a visit.
        keyed_df = build_keyed_records(
            UTR, entries_df, places_df.withColumn("linked", F.lit(True)), "left"
        )
        keyed_df = keyed_df.withColumn("live", F.expr("live AND linked IS NOT NULL"))
        departed_sql = "stored.live <=> true AND NOT (live AND unique_id <=> stored.unique_id) AS departed"
        self.ledger.upsert(
            keyed_df.selectExpr("*", departed_sql, "stored.unique_id AS former_id"),
            step=step + 1,
        )
        return union_by_name([*replayed_diffs, self._follow_ledger(step + 1)])

    def _follow_ledger(self, step: int) -> DataFrame:
        entries_df = self.ledger.last_written()
        deletes_df = entries_df.filter("departed").selectExpr(
            "former_id AS unique_id", "objectid"
        )
        return apply_membership_changes(
            self.members,
            self.table,
            self._state_of,
            entries_df.filter("live"),
            deletes_df,
            step,
        )

    def _state_of(self, records_df: DataFrame) -> DataFrame:
        return self._present(
            latest_per_key(records_df.select(*self._columns), ["unique_id"])
        )


def incremental_utr_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply a batch of changes to the stored mooring state and return a report of what changed."""
    export = Export(spark, source)
    changes_df = export.read("utr_changes")
    state = MooringState(resolve_target_folder(spark, target) / "utr_current", export)
    return state.apply(changes_df).selectExpr("unique_id", *CHANGE_REPORT_EXPRS)
