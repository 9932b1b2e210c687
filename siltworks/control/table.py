"""Create, validate and edit the control table. Parquet has no constraints, so they are enforced on each write."""

import string
from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from siltworks.errors import ConfigurationError
from siltworks.files import Folder
from siltworks.functions.columns import sql_string_literal
from siltworks.tables.stored import StoredTable

NAME_COLUMNS = [
    "source_database",
    "source_schema",
    "source_table",
    "destination_catalog",
    "destination_schema",
    "destination_table",
    "driving_column",
]
REQUEST_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in NAME_COLUMNS),
        StructField("primary_keys", ArrayType(StringType())),
        StructField("scd_type", IntegerType()),
        StructField("enabled", BooleanType()),
    ]
)
REQUIRED_COLUMNS = REQUEST_SCHEMA.names
CONTROL_SCHEMA = StructType(
    [
        *REQUEST_SCHEMA,
        StructField("updated_by", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)
MANIFEST_SORT_COLUMNS = [
    "source_schema",
    "source_table",
    "source_database",
    "destination_table",
]
INSERTED = "inserted"

# Row-level error conditions, in the order they are checked for each request.
_ROW_ERROR_CONDITIONS = {
    "blank_name": " OR ".join(f"trim({name}) = ''" for name in NAME_COLUMNS),
    "bad_keys": "size(primary_keys) = 0 OR exists(primary_keys, key -> key IS NULL OR trim(key) = '')",
    "bad_scd_type": "scd_type NOT IN (1, 2)",
}
# Silver tables and raw views are named after the destination table only, and Spark identifiers are case-insensitive.
_NORMALIZED_DESTINATION = f"translate(destination_table, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def create_control_table(control: StoredTable) -> StoredTable:
    """Create an empty control table if it does not exist."""
    return control.create_if_absent(
        CONTROL_SCHEMA,
        comment="Which source tables to poll, and how silver keeps them.",
    )


def create_catalog_control_table(
    spark: SparkSession, table_name: str, path: str
) -> None:
    """Create an empty control table in the catalog if it does not exist."""
    location = sql_string_literal(Folder(spark, path).path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({CONTROL_SCHEMA.toDDL()}) USING parquet LOCATION {location}"
    )


def read_catalog_control_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return a snapshot of a catalog control table, refreshed to include inserts from other sessions."""
    try:
        spark.catalog.refreshTable(table_name)
        arrow_table = (
            spark.table(table_name)
            .select(*CONTROL_SCHEMA.names)
            .to(CONTROL_SCHEMA)
            .toArrow()
        )
    except AnalysisException as error:
        raise ConfigurationError(
            f"The control table {table_name} cannot be read: {error.getCondition()}."
        ) from error
    return _enforce_not_null(spark.createDataFrame(arrow_table, CONTROL_SCHEMA))


def import_control_table(control: StoredTable, df: DataFrame) -> StoredTable:
    """Overwrite the control table with the given rows as is, enforcing NOT NULL on required columns."""
    return control.replace(_enforce_not_null(df.to(CONTROL_SCHEMA)))


def get_enabled_tables(control_df: DataFrame) -> DataFrame:
    """Return the settings of the enabled rows. Callers that list them sort by `MANIFEST_SORT_COLUMNS`."""
    return control_df.filter("enabled").selectExpr(
        *NAME_COLUMNS, "primary_keys", "scd_type"
    )


def get_enabled_destinations(control_df: DataFrame) -> DataFrame:
    """Return the distinct destination tables of the enabled rows."""
    return control_df.filter("enabled").select("destination_table").distinct()


def find_validation_errors(control_df: DataFrame) -> DataFrame:
    """Return the enabled rows that fail validation, with one output row per `problem`."""
    error_conditions = _ROW_ERROR_CONDITIONS | {
        "shared_destination": f"count(*) OVER (PARTITION BY {_NORMALIZED_DESTINATION}) > 1"
    }
    errors_sql = ", ".join(
        f"IF({condition}, '{code}', NULL)"
        for code, condition in error_conditions.items()
    )
    id_columns = [
        "source_database",
        "source_schema",
        "source_table",
        "destination_table",
    ]
    enabled_df = control_df.filter("enabled").select(*REQUIRED_COLUMNS).distinct()
    errors_df = enabled_df.selectExpr(
        *id_columns, f"array_compact(array({errors_sql})) AS problems"
    )
    return errors_df.select(
        *id_columns, F.explode("problems").alias("problem")
    ).distinct()


def validate_requests(control_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each distinct request with a `verdict` of 'inserted' or its first validation error."""
    error_conditions = {
        "null_field": " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    } | _ROW_ERROR_CONDITIONS
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{code}'"
        for code, condition in error_conditions.items()
    )
    checked_df = (
        requests_df.to(REQUEST_SCHEMA)
        .distinct()
        .withColumn("verdict", F.expr(f"CASE {when_clauses} END"))
    )
    existing_df = control_df.select(*REQUIRED_COLUMNS, F.lit(True).alias("exists"))

    rows_per_destination = F.expr(
        f"count_if(enabled AND verdict IS NULL) OVER (PARTITION BY {_NORMALIZED_DESTINATION})"
    )
    status = F.expr(
        f"coalesce(verdict, IF(enabled AND claims > 1, 'destination_taken', '{INSERTED}'))"
    )
    combined_df = checked_df.unionByName(
        existing_df, allowMissingColumns=True
    ).withColumn("claims", rows_per_destination)
    return combined_df.filter(F.isnull("exists")).select(
        *REQUIRED_COLUMNS, status.alias("verdict")
    )


def insert_rows(
    control: StoredTable,
    requests_df: DataFrame,
    user: str | None = None,
    updated_at: datetime | None = None,
) -> DataFrame:
    """Insert the valid requests with audit columns and return all requests with their validation results."""
    is_inserted = F.col("verdict") == INSERTED
    audit_columns = {
        name: F.when(is_inserted, value)
        for name, value in _audit_columns(user, updated_at).items()
    }
    results_df = validate_requests(control.read(), requests_df).withColumns(
        audit_columns
    )
    control.append(results_df.filter(is_inserted).to(CONTROL_SCHEMA))
    return results_df


def build_control_rows(
    control_df: DataFrame,
    requests_df: DataFrame,
    user: str | None,
    updated_at: datetime | None,
) -> DataFrame:
    """Convert requests to control rows with audit columns. Raise ConfigurationError if any request is invalid."""
    results_df = validate_requests(control_df, requests_df)
    if rejected_rows := results_df.filter(F.col("verdict") != INSERTED).collect():
        reasons = sorted(
            f"{row.destination_table} ({row.verdict})" for row in rejected_rows
        )
        raise ConfigurationError(f"Control rows were rejected: {', '.join(reasons)}.")
    return results_df.withColumns(_audit_columns(user, updated_at)).to(CONTROL_SCHEMA)


def update_rows(
    control: StoredTable,
    condition: Column,
    values: Mapping[str, object],
    user: str | None = None,
    updated_at: datetime | None = None,
) -> StoredTable:
    """Set `values` on the rows matching `condition` and update their audit columns."""
    unknown_columns = sorted(set(values).difference(REQUIRED_COLUMNS))
    if unknown_columns:
        raise ConfigurationError(
            f"The control table has no editable column {', '.join(unknown_columns)}."
        )
    assignments = {
        name: F.lit(value).cast(CONTROL_SCHEMA[name].dataType)
        for name, value in values.items()
    }
    assignments |= _audit_columns(user, updated_at)
    update_exprs = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return import_control_table(control, control.read().withColumns(update_exprs))


def _enforce_not_null(df: DataFrame) -> DataFrame:
    null_counts = df.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in REQUIRED_COLUMNS)
    ).first()
    if any(null_counts):
        null_columns = ", ".join(name for name in REQUIRED_COLUMNS if null_counts[name])
        raise ConfigurationError(
            f"The control table does not accept null in {null_columns}."
        )
    return df


def _audit_columns(user: str | None, updated_at: datetime | None) -> dict[str, Column]:
    return {
        "updated_by": F.current_user() if user is None else F.lit(user),
        "updated_at": F.lit(updated_at or datetime.now().astimezone()),
    }
