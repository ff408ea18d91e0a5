"""Command-line interface: ``python -m moorline JOB SOURCE [options]``.

Each job is exposed as a subcommand, and its keyword parameters as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from moorline.jobs import discover_jobs
from moorline.session import build_session
from moorline.sources.paths import SharedPath
from moorline.sources.published import PublishedPath
from moorline.sources.scratch import scratch_scope
from moorline.sources.tables import CsvTable, PlainTable, Versions
from moorline.streaming.runner import Pace

_RESULT_TABLES = {"parquet": PlainTable, "csv": CsvTable}


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("%", "%%")
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    job_parser.set_defaults(job=job)
    job_parser.add_argument("source", help="folder with the exported tables")
    job_parser.add_argument(
        "--save",
        metavar="TABLE",
        help="store the result here instead of showing its first rows",
    )
    job_parser.add_argument(
        "--format",
        choices=_RESULT_TABLES,
        default="parquet",
        help="file format for --save",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.name == "target":
            job_parser.add_argument(
                option, help="folder for the stored tables; without it, a trial run"
            )
        elif parameter.name == "as_of":
            job_parser.add_argument(
                option,
                type=datetime.fromisoformat,
                default=datetime.now(),
                help="default: now",
            )
        elif parameter.name == "pace":
            job_parser.add_argument(
                "--every", help="keep running at this interval, such as '5 minutes'"
            )
            job_parser.add_argument(
                "--max-files", type=int, help="most files of a table in one micro-batch"
            )
        elif isinstance(default, bool):
            job_parser.add_argument(option, action="store_true")
        else:
            arg_type = (
                date.fromisoformat
                if isinstance(default, date)
                else str if default is None else type(default)
            )
            job_parser.add_argument(
                option, type=arg_type, default=default, help=f"default: {default}"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moorline", description="Run one job over a folder of exported tables."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in sorted(discover_jobs().items()):
        _add_job_parser(subparsers, name, job)
    locate = subparsers.add_parser(
        "locate", help="Print the folders that hold a stored table's current files."
    )
    locate.add_argument("table", help="folder of the table, such as TARGET/sites")
    locate.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders no longer needed instead",
    )
    return parser


def _locate(path: SharedPath, superseded: bool) -> list[str]:
    version_store = Versions(path)
    if version_store.exists():
        return version_store.superseded() if superseded else version_store.locations()
    target, _, name = path.qualified().rpartition("/")
    published_path = PublishedPath(SharedPath(path.spark, target), name)
    if superseded:
        return published_path.superseded()
    return [str(path)] if published_path.exists() else []


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    if args.command == "locate":
        print("\n".join(_locate(SharedPath(spark, args.table), args.superseded)))
        return

    param_names = list(inspect.signature(args.job).parameters)[1:]
    if "pace" in param_names:
        args.pace = Pace(args.every, args.max_files)
    with scratch_scope(spark):
        result_df = args.job(
            spark, **{name: getattr(args, name) for name in param_names}
        )
        if args.save:
            _RESULT_TABLES[args.format](
                SharedPath(spark, args.save), result_df.schema
            ).replace(result_df)
        else:
            result_df.show(truncate=80)
