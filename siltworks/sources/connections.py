"""Named connections. Specs hold only the name; options, including credentials, come from the session config."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from siltworks.errors import ConfigurationError, MissingTableError
from siltworks.sources.base import Source
from siltworks.sources.folder import FolderSource
from siltworks.sources.jdbc import JdbcSource

_PREFIX = "spark.siltworks.connection"


def define_connection(
    spark: SparkSession, name: str, options: Mapping[str, object]
) -> None:
    """Register a connection. Equivalent to setting `spark.siltworks.connection.<name>.<option>` at startup."""
    for option, value in options.items():
        spark.conf.set(f"{_PREFIX}.{name}.{option}", str(value))


def open_source(spark: SparkSession, name: str | None) -> Source:
    """Return a JDBC source if the connection has a `url`, or a folder source if it has a `folder`."""
    prefix = f"{_PREFIX}.{name}."
    options = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if "url" in options:
        return JdbcSource(spark, **options)
    if "folder" in options:
        return FolderSource(spark, options["folder"])
    raise ConfigurationError(
        f"Connection {name!r} is not defined: set {prefix}url or {prefix}folder."
    )


def scan_table(
    spark: SparkSession,
    connection: str,
    database: str,
    schema: str,
    table: str,
    split_column: str | None = None,
) -> DataFrame:
    """Read a full JDBC table through a named connection, in parallel range partitions of `split_column`."""
    source = open_source(spark, connection)
    if not isinstance(source, JdbcSource):
        raise ConfigurationError(f"Connection {connection!r} is not a database.")
    source_table = source.table((database, schema, table))
    if source_table is None:
        raise MissingTableError(
            f"Connection {connection!r} has no table {database}.{schema}.{table}."
        )
    return source_table.scan(split_column)
