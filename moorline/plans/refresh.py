"""The scheduled refresh: every choice list, details table and dashboard layer, under one clock.

A refresh leaves a journal in its target, and each output's commit note names the run that made it.
A refresh that finds an unfinished run over the same files completes that run, under that run's clock. If the
export has changed since, it starts afresh. Either way, forms and dashboards are not left with a mix of two runs.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.families import FAMILIES, InstrumentFamily
from moorline.operators.joins import union_by_name
from moorline.operators.lookups import merge_lookup
from moorline.operators.schedule import DEFAULT_AS_OF, MOST_URGENT
from moorline.plans.current import CurrentCandidates, build_current_state, visit_places
from moorline.plans.publishing import (
    LAYERS,
    OUTPUTS,
    OutputSpec,
    load_layer,
    get_or_seed_published_list,
    get_published_table,
    get_registered_sites,
)
from moorline.session import run_concurrently
from moorline.sources.export import Export
from moorline.sources.paths import SharedPath
from moorline.sources.scratch import materialize, scratch_scope, resolve_target_folder
from moorline.sources.tables import COMPACT_CODEC

OUTPUT_NAMES = ("sites", *OUTPUTS, *LAYERS)
SURVEY_TABLES = ("visits", *(family.table for family in FAMILIES))

_JOURNAL_DIR = "_runs"
_COMPLETION_MARKER = "finished.json"


@dataclass(frozen=True)
class RunAttempt:
    """A single attempt at a run. All attempts at a run share the same inputs and the first attempt's ``as_of``."""

    run: int
    attempt: int
    as_of: datetime
    inputs: str

    @property
    def note(self) -> dict:
        return {
            "run": self.run,
            "attempt": self.attempt,
            "as_of": self.as_of.isoformat(),
            "inputs": self.inputs,
        }


def _run_folder(target: SharedPath, run: int) -> SharedPath:
    return target / _JOURNAL_DIR / f"{run:08d}"


def _begin_attempt(target: SharedPath, as_of: datetime, inputs: str) -> RunAttempt:
    """Record a new attempt, resuming the last run if it is unfinished with the same inputs, or starting a new run."""
    run = max(
        (int(name) for name in (target / _JOURNAL_DIR).names() if name.isdigit()),
        default=0,
    )
    entries = _run_folder(target, run).names()
    attempt_files = [
        name
        for name in entries
        if name.startswith("attempt-") and name.endswith(".json")
    ]
    last_attempt = (
        (_run_folder(target, run) / attempt_files[-1]).read_note()
        if attempt_files and _COMPLETION_MARKER not in entries
        else {}
    )
    if last_attempt.get("inputs") == inputs:
        attempt = RunAttempt(
            run,
            last_attempt["attempt"] + 1,
            datetime.fromisoformat(last_attempt["as_of"]),
            inputs,
        )
    else:
        attempt = RunAttempt(run + 1, 1, as_of, inputs)
    (
        _run_folder(target, attempt.run) / f"attempt-{attempt.attempt:06d}.json"
    ).write_note(attempt.note)
    return attempt


def refresh(
    spark: SparkSession,
    source: str,
    target: str | SharedPath,
    as_of: datetime,
    only: Collection[str] = OUTPUT_NAMES,
    keep_retired_profilers: bool = False,
) -> RunAttempt:
    """Publish the current run's pending outputs, finishing with the dashboard layers.

    Args:
        only: Stop once these outputs are published, leaving the rest of the run for the next call.
        keep_retired_profilers: Merge into the published profiler list instead of overwriting it.
    """
    if unknown_outputs := set(only) - set(OUTPUT_NAMES):
        raise ValueError(f"unknown outputs: {', '.join(sorted(unknown_outputs))}")
    if as_of.tzinfo is not None:
        raise ValueError(
            "the clock must be zoneless, like the times it is compared with"
        )
    folder = SharedPath(spark, target)
    export = Export(spark, source)

    # Open and validate every input before modifying any output.
    visits, *family_dfs = export.read_all(*SURVEY_TABLES)
    records_by_family = dict(zip(FAMILIES, family_dfs))

    def read_validated_list(name: str) -> DataFrame:
        df = get_or_seed_published_list(export, folder, name).read()
        df.head()
        return df

    input_tasks = [
        partial(read_validated_list, name) for name in ("sites", "adcp_deployments")
    ]
    input_tasks.append(partial(export.fingerprint, *SURVEY_TABLES))
    existing_sites, existing_profilers, fingerprint = run_concurrently(
        spark, call, input_tasks
    )

    attempt = _begin_attempt(
        folder, as_of, f"{fingerprint}, keep_retired_profilers={keep_retired_profilers}"
    )
    pending = [
        name
        for name in OUTPUT_NAMES
        if get_published_table(folder, name).note().get("run") != attempt.run
    ]
    # Defer a layer until its details table is published, or it would contain the previous run's rows.
    deferred_layers = {
        layer
        for layer, output in LAYERS.items()
        if output.name in pending and output.name not in only
    }
    to_publish = [
        name for name in pending if name in only and name not in deferred_layers
    ]

    def publish_sites() -> None:
        merged_df = merge_lookup(existing_sites, get_registered_sites(visits))
        get_published_table(folder, "sites").replace(merged_df, **attempt.note)

    def publish_output(state: DataFrame, output: OutputSpec) -> None:
        df = output.derive(state, attempt.as_of)
        if keep_retired_profilers and output.name == "adcp_deployments":
            df = merge_lookup(existing_profilers, df)
        output.table(folder).replace(df, **attempt.note)

    def publish_family(candidates: CurrentCandidates, family: InstrumentFamily) -> None:
        outputs = [
            output
            for output in OUTPUTS.values()
            if output.family is family and output.name in to_publish
        ]
        state = materialize(
            build_current_state(family, *candidates.of(family)), COMPACT_CODEC
        )
        run_concurrently(spark, partial(publish_output, state), outputs)

    def publish_families() -> None:
        required_records = {
            output.family: records_by_family[output.family]
            for output in OUTPUTS.values()
            if output.name in to_publish
        }
        candidates = CurrentCandidates(
            required_records, materialize(visit_places(visits), COMPACT_CODEC)
        )
        run_concurrently(spark, partial(publish_family, candidates), required_records)

    publish_tasks: list[Callable[[], None]] = []
    if "sites" in to_publish:
        publish_tasks.append(publish_sites)
    if OUTPUTS.keys() & to_publish:
        publish_tasks.append(publish_families)
    with scratch_scope(spark):
        run_concurrently(spark, call, publish_tasks)
    run_concurrently(
        spark,
        partial(load_layer, folder, **attempt.note),
        [name for name in to_publish if name in LAYERS],
    )

    if to_publish == pending:
        (_run_folder(folder, attempt.run) / _COMPLETION_MARKER).write_note(attempt.note)
    return attempt


def describe_outputs(target: SharedPath) -> DataFrame:
    """Return one row per output in ``target``, with its row counts and the attempt and ``as_of`` that produced it."""

    def describe_output(name: str) -> DataFrame:
        table = get_published_table(target, name)
        metadata = table.note()
        urgent_count_expr = (
            f"count_if(Retrieval_Clas = {MOST_URGENT})"
            if "Retrieval_Clas" in table.schema.names
            else "NULL"
        )
        # A layer from the same run has the same rows as its details table, so count it to avoid parsing CSV.
        layer = get_published_table(target, name.replace("_details", "_layer"))
        table_to_count = (
            layer
            if "run" in metadata and layer.note().get("run") == metadata["run"]
            else table
        )
        counts = table_to_count.read().selectExpr(
            f"'{name}' AS output_name",
            f"'{'layer' if name in LAYERS else 'csv'}' AS kind",
            f"'{','.join(table.schema.names)}' AS header",
            "count(*) AS row_count",
            f"CAST({urgent_count_expr} AS BIGINT) AS urgent_rows",
        )
        audit_columns = {
            "attempt": F.lit(metadata.get("attempt")).cast("int"),
            "as_of": F.lit(metadata.get("as_of")).cast("timestamp_ntz"),
        }
        return counts.withColumns(audit_columns)

    return union_by_name(map(describe_output, OUTPUT_NAMES))


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    keep_retired_profilers: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Publish all twelve CSV tables and four dashboard layers, and return a summary of each.

    If ``database`` is given, each output is also registered as a table in it. The database must already exist.
    """
    if database and target is None:
        raise ValueError(
            "a trial run is not kept, so it cannot be given names in a database"
        )
    folder = resolve_target_folder(spark, target)
    refresh(spark, source, folder, as_of, keep_retired_profilers=keep_retired_profilers)
    if database:
        for name in OUTPUT_NAMES:
            get_published_table(folder, name).expose(f"{database}.{name}")
    return describe_outputs(folder).select(
        "output_name", "kind", "header", "row_count", "urgent_rows"
    )


def resume_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    stop_after: int = 4,
) -> DataFrame:
    """Simulate an interrupted refresh, resume it a day later, and report which attempt wrote each output.

    No state is passed to the second attempt; it recovers ``as_of`` and the completed outputs from
    the target. After a real failure, simply run ``full_refresh`` again.
    """
    folder = resolve_target_folder(spark, target)
    refresh(spark, source, folder, as_of, only=OUTPUT_NAMES[:stop_after])
    refresh(spark, source, folder, as_of + timedelta(days=1))
    return describe_outputs(folder).select(
        "output_name", "attempt", "as_of", "row_count", "urgent_rows"
    )
