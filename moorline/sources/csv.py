"""The CSV dialect of the published tables.

Files have a header, encode null as an empty field, escape quotes by doubling them and preserve
whitespace. A round trip converts empty strings to null and is otherwise lossless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without enforceSchema=False, a file with reordered columns would be misread silently.
READ_OPTIONS = _DIALECT_OPTIONS | {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Multiline CSV files are not splittable, so limit the size of the file that each task has to read.
_RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a new folder. Timestamps include fractional seconds only when they are non-zero."""
    cast_exprs = [f"CAST(`{name}` AS STRING) AS `{name}`" for name in df.columns]
    writer = df.selectExpr(*cast_exprs).write.option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    writer.csv(folder, emptyValue="", lineSep="\n", **_DIALECT_OPTIONS)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files whose header must match ``schema``. A malformed record fails the job."""
    return spark.read.csv(paths, schema=schema, **READ_OPTIONS)
