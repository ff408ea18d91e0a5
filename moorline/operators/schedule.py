"""Compute instrument retrieval due dates and urgency classes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.functions.rules import bin_values
from moorline.functions.times import add_days, micros_to_days, micros_until

# Jobs never read the wall clock, so that runs are reproducible. This is the default ``as_of``
# timestamp; the CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2025, 1, 1)

# Service plan: days deployed, upper bin edges for days remaining, and the urgency class of each bin.
SERVICE_INTERVAL_DAYS = 180
URGENCY_EDGES = (1, 7, 14, 21, 28)
URGENCY_CLASSES = (6, 5, 4, 3, 2, 1)

MOST_URGENT = URGENCY_CLASSES[0]
PLANNING_DAYS = URGENCY_EDGES[-1]


def retrieval_date(start_col: str, days: int = SERVICE_INTERVAL_DAYS) -> Column:
    """Return the due timestamp. ``start_col`` may be a timestamp, date or ISO string; other strings raise an error."""
    return add_days(F.to_timestamp_ntz(start_col), days)


def days_until_due(due: Column, as_of: datetime) -> Column:
    return micros_to_days(micros_until(due, as_of))


def urgency_class(days: Column | str) -> Column:
    """Bin the days remaining into classes from 6 (overdue or due within a day) to 1 (over four weeks away)."""
    return bin_values(days, URGENCY_EDGES, URGENCY_CLASSES)


def with_urgency(df: DataFrame, as_of: datetime) -> DataFrame:
    """Derive ``days_retrieval`` and ``Retrieval_Clas`` from each row's ``retrieval_date``."""
    with_days_df = df.withColumn(
        "days_retrieval", days_until_due(F.col("retrieval_date"), as_of)
    )
    return with_days_df.withColumn("Retrieval_Clas", urgency_class("days_retrieval"))


def with_retrieval_schedule(
    df: DataFrame, start_col: str, as_of: datetime, days: int = SERVICE_INTERVAL_DAYS
) -> DataFrame:
    """Add ``retrieval_date``, ``days_retrieval`` and ``Retrieval_Clas``; all are null where ``start_col`` is null."""
    return with_urgency(
        df.withColumn("retrieval_date", retrieval_date(start_col, days)), as_of
    )
