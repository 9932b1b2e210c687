"""Jobs that validate and edit the control table, and reconcile the deployed manifest with it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.control import manifest
from siltworks.control.manifest import PROD_SPEC_NAME
from siltworks.control.table import (
    find_validation_errors,
    import_control_table,
    insert_rows,
    update_rows,
)
from siltworks.jobs.data import EXPORTED_AT, DataFolder
from siltworks.runtime import scratch_folder
from siltworks.tables.lake import Lake

AUDIT_USER = "loader"
AUDIT_TIMESTAMP = EXPORTED_AT.replace(tzinfo=UTC)


def control_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled control rows that fail validation, with one row per error."""
    return find_validation_errors(
        DataFolder(spark, data_dir).table("ingestion_control")
    )


def control_insert(
    spark: SparkSession,
    data_dir: str,
    user: str = AUDIT_USER,
    updated_at: datetime = AUDIT_TIMESTAMP,
) -> DataFrame:
    """Add the requests in `control_inserts.parquet` to a stored copy of the control table; return their verdicts."""
    data = DataFolder(spark, data_dir)
    control = import_control_table(
        Lake.scratch(spark).control(), data.table("ingestion_control")
    )
    insert_results = insert_rows(
        control, data.table("control_inserts"), user, updated_at
    )
    return insert_results.drop(
        "destination_catalog", "destination_schema", "driving_column", "primary_keys"
    )


def control_update(
    spark: SparkSession,
    data_dir: str,
    source_table: str = "Orders",
    user: str = AUDIT_USER,
    updated_at: datetime = AUDIT_TIMESTAMP,
) -> DataFrame:
    """Disable `source_table` across all schemas in a stored copy of the control table and return that copy."""
    control = import_control_table(
        Lake.scratch(spark).control(),
        DataFolder(spark, data_dir).table("ingestion_control"),
    )
    updated = update_rows(
        control,
        F.col("source_table") == source_table,
        {"enabled": False},
        user,
        updated_at,
    )
    return updated.read().withColumn("primary_keys", F.array_join("primary_keys", ","))


def ingestion_manifest_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the manifest derived from the control table to a file for review and return its entries."""
    control = DataFolder(spark, data_dir).table("ingestion_control")
    return manifest.export_list(
        control, output_dir or scratch_folder(spark, "table-list")
    )


def manifest_reconcile_preview(
    spark: SparkSession, data_dir: str, spec_name: str = PROD_SPEC_NAME
) -> DataFrame:
    """Return the planned reconciliation action for each destination without writing anything."""
    data = DataFolder(spark, data_dir)
    return manifest.preview_reconcile(
        data.table("ingestion_control"), data.table("deployed_specs"), spec_name
    )


def manifest_field_changes(
    spark: SparkSession, data_dir: str, spec_name: str = PROD_SPEC_NAME
) -> DataFrame:
    """Return a field-level diff of the manifest entries that reconciliation would add, remove or change."""
    data = DataFolder(spark, data_dir)
    return manifest.diff_manifest_fields(
        data.table("ingestion_control"), data.table("deployed_specs"), spec_name
    )


def manifest_reconcile_apply(
    spark: SparkSession, data_dir: str, spec_name: str = PROD_SPEC_NAME
) -> DataFrame:
    """Reconcile a stored copy of the deployed specs and return all specs after the update."""
    data = DataFolder(spark, data_dir)
    specs = Lake.scratch(spark).specs().replace(data.table("deployed_specs"))
    return manifest.describe_specs(
        manifest.apply_manifest(
            data.table("ingestion_control"), specs, spec_name
        ).read()
    )
