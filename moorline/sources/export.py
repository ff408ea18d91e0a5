"""Reads the portal's tables from a source directory of Parquet, ORC, CSV or JSON Lines exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from moorline.schemas import INPUT_SCHEMAS, require_columns
from moorline.session import run_concurrently
from moorline.sources import csv, json_lines
from moorline.sources.paths import SharedPath
from moorline.sources.tables import Table, Versions

_READ_OPTIONS = {"parquet": {}, "orc": {}, "csv": csv.READ_OPTIONS, "json": {}}

# Raw text compresses well and is slow to parse. A single file that is too small for Spark to split
# would keep one core busy for minutes, so it is repartitioned across all cores.
_RAW_TEXT_TABLES = ("saved_details", "survey_export")
_REPARTITION_MIN_BYTES = 1 << 20
_REPARTITION_MAX_BYTES_PER_CORE = 32 << 20


class Export:
    """A folder with one file or subfolder per table, named like ``visits.parquet`` or ``visits.csv``.

    Tables are read with their declared schemas, in whatever order and case the columns are stored. Spark
    would fill a missing column with nulls, which would blank a published list, so the stored names are
    checked first. JSON has no header, so there only the columns that link, name or order rows must occur.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self._folder = SharedPath(spark, source)

    def read(self, table: str) -> DataFrame:
        """Read the exported table, falling back to one that an ingestion job wrote to this directory."""
        try:
            path, file_format = self._locate(table)
        except FileNotFoundError:
            ingested = Table(self._folder / table, INPUT_SCHEMAS[table])
            if not ingested.exists():
                raise
            require_columns(
                self.spark.read.parquet(ingested.locations()[-1]).columns,
                ingested.schema.names,
                table,
            )
            return ingested.read()
        if file_format == "json":
            lines_df = self.spark.read.text(str(path))
            json_lines.require_json_keys(lines_df, table)
            return self._finish(
                json_lines.parse_json_lines(lines_df, INPUT_SCHEMAS[table]), table, path
            )
        df = self.spark.read.load(
            str(path),
            file_format,
            self._schema(table, path, file_format),
            **_READ_OPTIONS[file_format],
        )
        return self._finish(df, table, path)

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read several tables, listing their files and validating their columns concurrently."""
        return run_concurrently(self.spark, self.read, tables)

    def fingerprint(self, *tables: str) -> str:
        """Hash the paths, sizes and modification times of the tables' files to detect a new export."""
        paths = []
        for table in tables:
            try:
                paths.append(str(self._locate(table)[0]))
            except FileNotFoundError:
                paths += Versions(self._folder / table).locations()
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
        ).head()[0]

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read the table as a file stream, with at most ``max_files`` files per micro-batch.

        Columns are validated against the files present at startup. A table written by an ingestion job cannot
        be streamed, because a file source would also pick up the files of failed and superseded writes.
        """
        try:
            path, file_format = self._locate(table)
        except FileNotFoundError:
            if Versions(self._folder / table).exists():
                raise ValueError(
                    f"{table} in {self._folder} is a loaded table, which only batch jobs read"
                ) from None
            raise
        # By default Spark skips files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", **_READ_OPTIONS[file_format]
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # A file source only accepts a directory or a glob, so a single file is passed as a glob.
        pattern = str(
            path if path.is_folder() else self._folder / f"{{{table}.{file_format}}}"
        )
        if file_format == "json":
            json_lines.require_json_keys(self.spark.read.text(str(path)), table)
            return self._finish(
                json_lines.parse_json_lines(reader.text(pattern), INPUT_SCHEMAS[table]),
                table,
                path,
            )
        schema = (
            self._schema(table, path, file_format)
            if path.names()
            else INPUT_SCHEMAS[table]
        )
        return self._finish(reader.load(pattern, file_format, schema), table, path)

    def _locate(self, table: str) -> tuple[SharedPath, str]:
        for file_format in _READ_OPTIONS:
            path = self._folder / f"{table}.{file_format}"
            if path.exists():
                return path, file_format
        raise FileNotFoundError(
            f"{self._folder} has no {table} in any of: {', '.join(_READ_OPTIONS)}"
        )

    def _schema(self, table: str, path: SharedPath, file_format: str) -> StructType:
        expected_schema = INPUT_SCHEMAS[table]
        file_columns = self.spark.read.load(
            str(path), file_format, **_READ_OPTIONS[file_format]
        ).columns
        require_columns(file_columns, expected_schema.names, table)
        if file_format != "csv":
            return expected_schema
        # CSV columns are read by position, so the schema must follow the file's column order.
        column_types = {field.name: field.dataType for field in expected_schema}
        return StructType(
            [
                StructField(name, column_types.get(name.lower(), StringType()))
                for name in file_columns
            ]
        )

    def _finish(self, df: DataFrame, table: str, path: SharedPath) -> DataFrame:
        expected_columns = INPUT_SCHEMAS[table].names
        if df.columns != expected_columns:
            df = df.toDF(*(name.lower() for name in df.columns)).select(
                *expected_columns
            )
        if table in _RAW_TEXT_TABLES:
            num_cores = self.spark.sparkContext.defaultParallelism
            if (
                _REPARTITION_MIN_BYTES
                < path.size()
                < _REPARTITION_MAX_BYTES_PER_CORE * num_cores
            ):
                return df.repartition(num_cores, "line_id")
        return df
