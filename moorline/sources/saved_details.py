"""Parses records from mooring details files saved in earlier years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.families import UTR
from moorline.functions.text import parse_decimal, normalize_serial
from moorline.functions.times import parse_timestamp

# A saved file has the published columns, plus the days until retrieval as of when it was saved.
HEADINGS = (*UTR.details, "days_retrieval")

_NUMERIC_COLUMNS = ("latitude", "longitude", "days_retrieval")
_DATE_COLUMNS = ("Acoustic_activation_date", "deployment_date")
_EQUIPMENT_CODE_COLUMNS = tuple(
    header for header, column in UTR.details.items() if column in UTR.equipment
)


def split_records(lines_df: DataFrame) -> DataFrame:
    """Parse each CSV record into a ``fields`` struct of strings and classify it in a ``shape`` column.

    The shape is ``blank``, ``header``, ``field_count``, or null for a well-formed data record.
    """
    schema_ddl = ", ".join(f"{name} STRING" for name in (*HEADINGS, "_misfit"))
    fields = F.from_csv(
        "csv_text", schema_ddl, {"escape": '"', "columnNameOfCorruptRecord": "_misfit"}
    )
    # Unlike a projection, a generator blocks predicate pushdown, so later filters do not reparse the record.
    parsed_df = lines_df.withColumn("fields", F.explode(F.array(fields)))
    shape_expr = f"""CASE WHEN coalesce(csv_text, '') = '' THEN 'blank'
                     WHEN fields.{HEADINGS[0]} = '{HEADINGS[0]}' THEN 'header'
                     WHEN fields._misfit IS NOT NULL THEN 'field_count' END"""
    return parsed_df.withColumn("shape", F.expr(shape_expr))


def _parse_field(column_name: str) -> Column:
    raw_value = F.col(f"fields.{column_name}")
    if column_name in _NUMERIC_COLUMNS:
        return parse_decimal(raw_value)
    if column_name in _DATE_COLUMNS:
        return parse_timestamp(raw_value)
    return (
        normalize_serial(raw_value)
        if column_name in _EQUIPMENT_CODE_COLUMNS
        else raw_value
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and typed columns. The values are only meaningful when the status is ``ok``."""

    def any_parse_failed(column_names: tuple[str, ...]) -> str:
        return " OR ".join(
            f"(fields.{name} IS NOT NULL AND {name} IS NULL)" for name in column_names
        )

    typed_df = split_records(lines_df).withColumns(
        {name: _parse_field(name) for name in HEADINGS}
    )
    status_expr = f"""CASE WHEN shape IS NOT NULL THEN shape
                      WHEN {any_parse_failed(_NUMERIC_COLUMNS)} THEN 'bad_number'
                      WHEN {any_parse_failed(_DATE_COLUMNS)} THEN 'bad_date'
                      ELSE 'ok' END AS status"""
    return typed_df.selectExpr(*lines_df.columns, status_expr, *HEADINGS)
