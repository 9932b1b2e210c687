"""Freshness and volume monitors for bronze tables.

The window functions here run over one row per calendar day or poll, regardless of table size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.columns import column, quote_identifiers
from siltworks.functions.dates import MICROS_PER_HOUR, micros_between, start_of_month
from siltworks.operators.scd import POLLED_AT, Versioning, filter_sequenced

# A day is anomalous if its row count is above or below the baseline by more than this factor.
ANOMALY_FACTOR = 2


def freshness(bronze: DataFrame, today: date) -> DataFrame:
    """Return one row with the last ingestion time, the number of days with data, and the gaps between those days."""
    gap_days = (
        F.datediff(
            "landing_date", F.lag("landing_date").over(Window.orderBy("landing_date"))
        )
        - 1
    )
    daily_stats = _daily_ingestion_stats(bronze).withColumn(
        "missed", gap_days.cast("long")
    )
    return daily_stats.agg(
        F.max("last_polled_at").alias("last_polled_at"),
        F.datediff(F.lit(today), F.max("landing_date")).alias("days_behind"),
        F.count("*").alias("days_landed"),
        F.coalesce(F.sum("missed"), F.lit(0)).alias("days_missed"),
        F.coalesce(F.max("missed"), F.lit(0)).alias("longest_gap_days"),
    )


def volume_anomalies(bronze: DataFrame) -> DataFrame:
    """Compare each day's row count with the median for the same weekday over the previous four weeks.

    Covers every calendar day from the first poll to the last.
    """
    by_date = Window.orderBy("landing_date")
    fill_until = F.coalesce(
        F.date_sub(F.lead("landing_date").over(by_date), 1), "landing_date"
    )
    daily_counts = (
        _daily_ingestion_stats(bronze)
        .withColumn("until", fill_until)
        .selectExpr(
            "landed_rows",
            "posexplode(sequence(landing_date, until)) AS (days_later, day)",
        )
        .selectExpr(
            "day AS landing_date", "IF(days_later = 0, landed_rows, 0) AS landed_rows"
        )
    )
    lagged_counts = F.sort_array(
        F.array(*(F.lag("landed_rows", days).over(by_date) for days in (7, 14, 21, 28)))
    )
    verdict_sql = f"""
        CASE WHEN usual_rows IS NULL THEN 'unknown'
             WHEN landed_rows > usual_rows * {ANOMALY_FACTOR} THEN 'high'
             WHEN landed_rows < usual_rows / {ANOMALY_FACTOR} THEN 'low'
             ELSE 'normal' END
    """
    median_sql = "IF(weeks[0] IS NULL, NULL, (weeks[1] + weeks[2]) / 2)"
    return (
        daily_counts.withColumn("weeks", lagged_counts)
        .selectExpr("landing_date", "landed_rows", f"{median_sql} AS usual_rows")
        .withColumn("verdict", F.expr(verdict_sql))
    )


def ingestion_lag(bronze: DataFrame, versioning: Versioning) -> DataFrame:
    """Return source-to-bronze latency in hours per landing month: the exact maximum and approximate percentiles."""
    versions = filter_sequenced(bronze, versioning).groupBy(
        *quote_identifiers(versioning.version_columns)
    )
    first_seen = versions.agg(F.min(POLLED_AT).alias("landed_at"))
    lag_hours = (
        micros_between(column(versioning.sequence), F.col("landed_at"))
        / MICROS_PER_HOUR
    )
    monthly_stats = first_seen.groupBy(
        start_of_month(F.col("landed_at")).alias("landing_month")
    ).agg(
        F.count("*").alias("changes"),
        F.max(lag_hours).alias("max_hours"),
        F.percentile_approx(lag_hours, [0.5, 0.9, 0.99]).alias("estimates"),
    )
    percentiles = (
        F.col("estimates")[index].alias(f"p{percent}_hours")
        for index, percent in enumerate((50, 90, 99))
    )
    return monthly_stats.select("landing_month", "changes", "max_hours", *percentiles)


def cursor_overshoots(bronze: DataFrame, driving_column: str) -> DataFrame:
    """Return the polls whose cursor ended up ahead of the poll time because of a future-dated row.

    Changes made in the following `blind_hours` fall below the cursor, so only a lookback will capture them.
    """
    event_time = column(driving_column)
    polls = bronze.groupBy(POLLED_AT).agg(
        F.count_if(event_time > F.col(POLLED_AT)).alias("future_rows"),
        F.max(event_time).alias("cursor_after"),
    )
    polls = polls.withColumn(
        "cursor_after", F.max("cursor_after").over(Window.orderBy(POLLED_AT))
    )
    overshoot_hours = (
        micros_between(F.col(POLLED_AT), F.col("cursor_after")) / MICROS_PER_HOUR
    )
    return polls.withColumn("blind_hours", overshoot_hours).filter("blind_hours > 0")


def _daily_ingestion_stats(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(F.col(POLLED_AT).cast("date").alias("landing_date")).agg(
        F.count("*").alias("landed_rows"), F.max(POLLED_AT).alias("last_polled_at")
    )
