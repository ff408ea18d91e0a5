"""Versioned tables with atomic commits, so readers never see a partial write.

Every write goes into a new numbered version directory, and becomes visible only once a small commit file
has been written alongside its data files::

    visits/00000001.full/    superseded
    visits/00000002.full/    no commit file: a failed write, ignored
    visits/00000003.full/    current
    visits/_latest.json      points to a recent version, to avoid listing the history

No data is moved or deleted. A job can therefore overwrite the table it is reading, a failed write leaves
the previous version current, and object stores need no directory renames. Each table must have a single writer.
"""

from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moorline.session import run_concurrently
from moorline.sources.csv import read_csv, write_csv
from moorline.sources.paths import SharedPath

COMMIT_FILE = "_commit.json"
FULL, DELTA = "full", "delta"

# Compression codec for internal tables. Snappy, the default, compresses IDs and serial numbers poorly.
COMPACT_CODEC = "zstd"

_LATEST_HINT_FILE = "_latest.json"


class Versions:
    """The version directories of one output: full snapshots, and deltas on top of the latest snapshot."""

    def __init__(self, path: SharedPath):
        self.path = path

    def exists(self) -> bool:
        return self._head()[0] is not None

    def locations(self) -> list[str]:
        """Return the version directories that make up the current output, oldest first."""
        return [str(self.path / name) for name in self._in_force()]

    def superseded(self) -> list[str]:
        """Return the directories that no new reader needs, which a storage retention policy can expire."""
        active_versions = self._in_force()
        older_versions = {
            name
            for name in self._numbered()
            if active_versions and name < active_versions[-1]
        }
        return [
            str(self.path / name)
            for name in sorted(older_versions - set(active_versions))
        ]

    def note(self) -> dict:
        """Return the commit metadata of the last successful write, excluding internal keys."""
        return {
            key: value
            for key, value in self._record().items()
            if not key.startswith("_")
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, which can happen when a stream restarts."""
        last_batch_id = self.note().get("batch", -1)
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.path} is at batch {last_batch_id}, so a stream at batch {batch_id} lost its checkpoint"
            )
        return last_batch_id == batch_id

    def commit(
        self,
        write_fn: Callable[[SharedPath], dict | None],
        metadata: dict,
        version_type: str = FULL,
    ) -> None:
        """Write the next version with ``write_fn``, merge any dict it returns into ``metadata``, and commit."""
        name = f"{self._head()[1] + 1:08d}.{version_type}"
        (self.path / name / COMMIT_FILE).write_note(
            metadata | (write_fn(self.path / name) or {})
        )
        (self.path / _LATEST_HINT_FILE).jot({"folder": name})

    def _record(self) -> dict:
        """Return the latest commit metadata, including internal keys, which start with an underscore."""
        name = self._head()[0]
        return (self.path / name / COMMIT_FILE).read_note() if name else {}

    def _head(self) -> tuple[str | None, int]:
        """Return the latest committed directory and highest version number. The hint is only a starting point."""
        head = self._hinted() or next(
            filter(self._is_committed, reversed(self._numbered())), None
        )
        version = _parse_version_number(head) if head else 0
        while name := self._folder(version + 1):
            head = name if self._is_committed(name) else head
            version = version + 1
        return head, version

    def _hinted(self) -> str | None:
        with suppress(Py4JJavaError, ValueError):
            if (self.path / _LATEST_HINT_FILE).exists():
                name = (self.path / _LATEST_HINT_FILE).read_note()["folder"]
                return name if self._is_committed(name) else None
        return None

    def _folder(self, version: int) -> str | None:
        candidates = (f"{version:08d}.{version_type}" for version_type in (DELTA, FULL))
        return next((name for name in candidates if (self.path / name).exists()), None)

    def _is_committed(self, name: str) -> bool:
        return (self.path / name / COMMIT_FILE).exists()

    def _numbered(self) -> list[str]:
        return [name for name in self.path.names() if name.partition(".")[0].isdigit()]

    def _in_force(self) -> list[str]:
        head, active_versions = self._head()[0], []
        for name in map(
            self._folder, range(_parse_version_number(head) if head else 0, 0, -1)
        ):
            if name and self._is_committed(name):
                active_versions.append(name)
                if name.endswith(FULL):
                    break
        return active_versions[::-1]


def _parse_version_number(name: str) -> int:
    return int(name.partition(".")[0])


class Table(Versions):
    """A versioned Parquet table that supports overwrite and append. Reads as empty until first written.

    After every ``max_deltas`` appends, the table is compacted into a new full snapshot.
    """

    def __init__(
        self, path: SharedPath, schema: StructType, max_deltas: int | None = 96
    ):
        super().__init__(path)
        self.spark = path.spark
        self.schema = schema
        self.max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._read(self.locations())

    def replace(self, df: DataFrame, **metadata) -> None:
        self._store(self._conform(df), metadata, FULL)

    def append(self, df: DataFrame, **metadata) -> None:
        delta_count = self._record().get("_deltas", 0) + 1
        self._store(self._conform(df), metadata | {"_deltas": delta_count}, DELTA)
        if self.max_deltas and delta_count >= self.max_deltas:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as one full snapshot, so that reads open fewer files."""
        self.replace(self.read(), **self.note())

    def _conform(self, df: DataFrame) -> DataFrame:
        return df if df.columns == self.schema.names else df.select(*self.schema.names)

    def _store(self, df: DataFrame, metadata: dict, version_type: str) -> None:
        self.commit(
            lambda version_dir: self.write(df, str(version_dir)), metadata, version_type
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return self.load(paths) if paths else self.nothing()

    def nothing(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        # The filter tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")

    def load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, compression=COMPACT_CODEC)


class PlainTable(Table):
    """A Parquet table for external consumers, written with the session's compression codec."""

    def write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class CsvTable(Table):
    """A table stored as CSV files with a header."""

    def load(self, paths: list[str]) -> DataFrame:
        return read_csv(self.spark, paths, self.schema)

    def write(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)


def replace_all(dfs_by_table: dict[Table, DataFrame]) -> None:
    """Overwrite several tables concurrently."""
    run_concurrently(
        next(iter(dfs_by_table)).spark,
        lambda table: table.replace(dfs_by_table[table]),
        dfs_by_table,
    )


def append_batch(dfs_by_table: dict[Table, DataFrame], batch_id: int) -> None:
    """Idempotently append a micro-batch to several tables, skipping those that committed it before a restart."""

    def append_if_uncommitted(table: Table) -> None:
        if not table.has_batch(batch_id):
            table.append(dfs_by_table[table], batch=batch_id)

    run_concurrently(
        next(iter(dfs_by_table)).spark, append_if_uncommitted, dfs_by_table
    )
