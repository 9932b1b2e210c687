"""Date and timestamp helpers. Only `today` depends on the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone."""
    return spark.sql("VALUES (current_date())").first()[0]


def clock_time(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight at the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def end_of_day(day: Column) -> Column:
    """Return the timestamp of the last microsecond of the given day."""
    return day.cast("timestamp_ntz") + F.expr(
        "INTERVAL '23:59:59.999999' HOUR TO SECOND"
    )


def start_of_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def start_of_month(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("long")


def build_date_range(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per date from `start_date` to `end_date`, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(column_name)
    )


def month_ends(year: int) -> tuple[date, ...]:
    next_month_starts = [date(year, month, 1) for month in range(2, 13)] + [
        date(year + 1, 1, 1)
    ]
    return tuple(month_start - timedelta(days=1) for month_start in next_month_starts)
