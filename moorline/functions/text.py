"""String expressions. Case and whitespace are significant, and an empty string is distinct from null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def composite_key(
    first: Column | str, *others: Column | str, separator: str = "_"
) -> Column:
    """Concatenate the parts with ``separator``. Unlike ``concat_ws``, any null part makes the key null."""
    separator_lit = F.lit(separator)
    return F.concat(first, *(expr for part in others for expr in (separator_lit, part)))


def split_token(value: Column | str, index: int, separator: str = "_") -> Column:
    """Split ``value`` and return the token at the zero-based ``index``, or null if out of range."""
    return F.get(F.split(value, rf"\Q{separator}\E"), index)


def comparable_text(field: StructField) -> Column:
    """Cast any column to strings that are equal only for equal values. Adding zero normalizes -0.0 to 0.0."""
    value = F.col(field.name)
    return (value + 0 if field.dataType == DoubleType() else value).cast("string")


def empty_as_null(value: Column | str) -> Column:
    return F.nullif(value, F.lit(""))


def parse_decimal(value: Column) -> Column:
    """Parse a decimal string, or return null. A plain cast would also accept ``NaN``, ``1d`` or `` 1``."""
    return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))


def _integer_part(value: Column | str, pattern: str) -> Column:
    """Return the text before any decimal point if ``pattern`` matches. Much cheaper than a capture group."""
    return F.when(
        F.rlike(value, F.lit(pattern)), F.substring_index(F.trim(value), ".", 1)
    )


def normalize_serial(value: Column | str) -> Column:
    """Strip the ``.0`` suffix that spreadsheets add when they treat a serial as a number."""
    return F.coalesce(_integer_part(value, r"\A[0-9]+\.0\z"), value)


def equipment_code(value: Column | str) -> Column:
    """Extract the digits of a serial or release code. Placeholders such as ``0`` or ``NA`` return null."""
    return _integer_part(value, r"\A *0*[1-9][0-9]*(?:\.0)? *\z")


def normalize_name(value: Column | str) -> Column:
    """Lowercase A-Z and remove spaces, underscores and hyphens, leaving other characters unchanged."""
    return F.translate(
        value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ _-", "abcdefghijklmnopqrstuvwxyz"
    )


def to_csv_record(*fields: Column | str) -> Column:
    """Format a CSV record without a line terminator, quoting fields only when needed."""

    def escape_field(field: Column | str) -> Column:
        value = F.coalesce(field, F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    return F.concat_ws(",", *map(escape_field, fields))
