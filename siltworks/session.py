"""Default SparkSession configuration for these jobs. The library also works with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Determines the current date for the trailing window of gold tables.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so cursor filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with `settings` extending and overriding the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
