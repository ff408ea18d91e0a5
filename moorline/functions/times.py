"""``TIMESTAMP_NTZ`` arithmetic, independent of the session time zone and daylight saving time."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Saved files format timestamps as yyyy-MM-dd HH:mm:ss, yyyy-MM-dd or yyyy/MM/dd HH:mm.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{4}/\d\d/\d\d \d\d:\d\d)\z"
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would shift a ``datetime`` by the system time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            "the clock must be zoneless, like the times it is compared with"
        )
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def parse_timestamp(value: Column) -> Column:
    """Parse a timestamp in a supported format. Other strings and invalid dates return null."""
    return F.when(
        value.rlike(_TIMESTAMP_PATTERN),
        F.translate(value, "/", "-").try_cast("timestamp_ntz"),
    )


def add_days(timestamp: Column, days: int) -> Column:
    """Add whole days, preserving the time of day."""
    return timestamp + F.make_dt_interval(F.lit(days))


def micros_until(timestamp: Column, as_of: datetime) -> Column:
    """Return the signed number of microseconds from ``as_of`` to ``timestamp``.

    Avoids ``timestamp_diff``, which shifts timestamps that fall in the session time zone's DST gap.
    """
    seconds = (timestamp - timestamp_ntz_literal(as_of)).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("bigint")


def micros_to_days(micros: Column) -> Column:
    """Convert microseconds to fractional days."""
    return micros / MICROS_PER_DAY
