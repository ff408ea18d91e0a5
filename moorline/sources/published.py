"""Outputs published at stable paths, for consumers that do not use this library.

::

    sites/                        the published path: plain CSV or Parquet files
    _history/sites/00000007/new   staged data, while it is being written
    _history/sites/00000007/old   the data it replaced

New data is fully staged in the history directory, then swapped with the old data using two renames, so a
failed write leaves the published path unchanged. If the job crashes between the renames, the next job to open
the output completes the swap. Nothing is deleted. Each output must have a single writer.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moorline.sources.csv import READ_OPTIONS
from moorline.sources.paths import ScratchPath, SharedPath
from moorline.sources.tables import COMMIT_FILE, CsvTable, PlainTable

_HISTORY_DIR = "_history"
_CATALOG_NAMES = "catalog"


class PublishedPath:
    """A file or directory under a target, whose entire content is replaced on each write."""

    def __init__(self, target: SharedPath, name: str):
        self.path = target / name
        self._history = target / _HISTORY_DIR / name.replace(".", "_")

    def exists(self) -> bool:
        if self.path.exists():
            return True
        for last_version in self._exchanges()[-1:]:
            if (self._history / last_version / "old").exists() and (
                self._history / last_version / "new"
            ).exists():
                (self._history / last_version / "new").move_to(self.path)
                return True
        return False

    def superseded(self) -> list[str]:
        """Return the directories that no reader needs, which a storage retention policy can expire."""
        return (
            [str(self._history / name) for name in self._exchanges()]
            if self.exists()
            else []
        )

    def exchange(self, write_fn: Callable[[SharedPath], None]) -> None:
        """Call ``write_fn`` with a staging path, then swap its output into the published path."""
        already_published = self.exists()
        version_dir = (
            self._history / f"{max(map(int, self._exchanges()), default=0) + 1:08d}"
        )
        write_fn(version_dir / "new")
        if already_published:
            self.path.move_to(version_dir / "old")
        try:
            (version_dir / "new").move_to(self.path)
        except Exception:
            if already_published:
                (version_dir / "old").move_to(self.path)
            raise

    def _exchanges(self) -> list[str]:
        return [name for name in self._history.names() if name.isdigit()]


class PublishedTable(PublishedPath):
    """A directory of Parquet files, or of CSV files with a header. Reads as empty until first written.

    Replacing the table invalidates DataFrames previously read from it, so they must be read again.
    """

    def __init__(
        self, target: SharedPath, name: str, schema: StructType, file_format: str
    ):
        super().__init__(target, name)
        self.spark = target.spark
        self.schema = schema
        self._form = file_format
        self._files = (CsvTable if file_format == "csv" else PlainTable)(
            self.path, schema
        )

    def read(self) -> DataFrame:
        # A target may still use the versioned table layout, which the next swap moves to the history directory.
        is_unversioned = self.exists() and (
            (self.path / COMMIT_FILE).exists() or not self._files.exists()
        )
        return (
            self._files.load([str(self.path)]) if is_unversioned else self._files.read()
        )

    def note(self) -> dict:
        """Return the commit metadata of the last successful write."""
        return (
            (self.path / COMMIT_FILE).read_note()
            if self.exists() and (self.path / COMMIT_FILE).exists()
            else {}
        )

    def replace(self, df: DataFrame, **metadata) -> None:
        def write_staged(staging_dir: SharedPath) -> None:
            self._files.write(df.select(*self.schema.names), str(staging_dir))
            (staging_dir / COMMIT_FILE).write_note(metadata)

        self.exchange(write_staged)
        for name in (self._history / _CATALOG_NAMES).names():
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)

    def expose(self, name: str) -> None:
        """Register the published path as an external catalog table, which every later ``replace`` refreshes."""
        options = ", ".join(f"{key} {value!r}" for key, value in READ_OPTIONS.items())
        data_source = f"csv OPTIONS ({options})" if self._form == "csv" else "parquet"
        table_ddl = f"({self.schema.toNullable().toDDL()}) USING {data_source}"
        sql_params = {"name": name, "folder": self.path.qualified()}
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl} LOCATION :folder",
            sql_params,
        )
        self.spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_params)
        (self._history / _CATALOG_NAMES / name).jot({})


def publish_lines(lines_df: DataFrame, target: SharedPath, name: str) -> None:
    """Publish the ``csv_text`` column as a single file, written by an executor in ``line_no`` order."""

    def write_staged(staging_file: SharedPath) -> None:
        parts_dir = ScratchPath(
            SharedPath(target.spark, str(staging_file).rpartition("/")[0]), "parts"
        )
        sorted_df = (
            lines_df.coalesce(1).sortWithinPartitions("line_no").select("csv_text")
        )
        sorted_df.write.option("maxRecordsPerFile", 0).text(
            str(parts_dir), compression="none"
        )
        (part_file,) = (
            entry for entry in parts_dir.names() if entry.startswith("part-")
        )
        (parts_dir / part_file).move_to(staging_file)
        parts_dir.remove()

    PublishedPath(target, name).exchange(write_staged)
