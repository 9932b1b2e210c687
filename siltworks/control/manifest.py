"""The manifest of tables to ingest. It is deployed as part of a spec and may lag behind the control table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.control.table import MANIFEST_SORT_COLUMNS, get_enabled_tables
from siltworks.errors import ConfigurationError
from siltworks.runtime import create_small_dataframe
from siltworks.tables.stored import StoredTable

PROD_SPEC_NAME = "ingest-prod"

# Schema of a deployed spec. Primary keys and SCD type are omitted because they apply to silver, not ingestion.
SPEC_SCHEMA = """
    spec_id STRING, spec_name STRING, target_catalog STRING, target_schema STRING,
    ingestion_definition STRUCT<
        connection_name STRING,
        objects ARRAY<STRUCT<table STRUCT<
            source_catalog STRING, source_schema STRING, source_table STRING,
            destination_catalog STRING, destination_schema STRING, destination_table STRING,
            table_configuration STRUCT<driving_column STRING>>>>>
"""

_DESTINATION_COLUMNS = [
    "destination_catalog",
    "destination_schema",
    "destination_table",
]
_SOURCE_COLUMNS = [
    "source_catalog",
    "source_schema",
    "source_table",
    "table_configuration.driving_column",
]


@dataclass(frozen=True)
class ManifestEntry:
    """A table entry in a deployed manifest. All fields are nullable."""

    source_catalog: str | None
    source_schema: str | None
    source_table: str | None
    driving_column: str | None
    destination_catalog: str | None
    destination_schema: str | None
    destination_table: str | None


@dataclass(frozen=True)
class Deployment:
    """The spec settings required for ingestion."""

    spec_id: str
    connection_name: str | None
    entries: list[ManifestEntry]


def wanted_entries(control_df: DataFrame) -> DataFrame:
    """Return the enabled control rows, each with its manifest `entry` struct.

    Raise ConfigurationError if none are enabled, since an empty manifest would stop all polling.
    """
    enabled_df = get_enabled_tables(control_df)
    if enabled_df.isEmpty():
        raise ConfigurationError(
            "The control table has no enabled row; refusing to deploy an empty table list."
        )
    table_sql = f"""
        struct(source_database AS source_catalog, source_schema, source_table, {", ".join(_DESTINATION_COLUMNS)},
               struct(driving_column) AS table_configuration)
    """
    return enabled_df.selectExpr("*", f"struct({table_sql} AS table) AS entry")


def build_manifest_entries(control_df: DataFrame) -> list[ManifestEntry]:
    """Build a manifest entry for each enabled control row."""
    source_columns = [
        "source_database",
        "source_schema",
        "source_table",
        "driving_column",
    ]
    return [
        ManifestEntry(*row)
        for row in get_enabled_tables(control_df)
        .select(*source_columns, *_DESTINATION_COLUMNS)
        .collect()
    ]


def export_list(control_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the sorted desired entries to one JSON Lines file in a new directory and return them with positions."""
    entries_df = wanted_entries(control_df).select(
        F.rank().over(Window.orderBy(*MANIFEST_SORT_COLUMNS)).alias("list_position"),
        "destination_table",
        F.to_json("entry").alias("entry"),
    )
    entries_df.sortWithinPartitions("list_position", "entry").select(
        "entry"
    ).write.text(output_dir)
    return entries_df


def deploy_spec(
    specs: StoredTable, spec_name: str, connection_name: str
) -> StoredTable:
    """Create a spec with no manifest, unless a spec with that name already exists."""
    if (
        specs.exists
        and not specs.read().filter(F.col("spec_name") == spec_name).isEmpty()
    ):
        return specs
    definition = {"connection_name": connection_name, "objects": None}
    return specs.append(
        create_small_dataframe(
            specs.spark, [(spec_name, spec_name, None, None, definition)], SPEC_SCHEMA
        )
    )


def read_deployment(specs_df: DataFrame, spec_name: str) -> Deployment:
    """Read the connection and manifest of the named spec. If several match, use the one with the lowest ID."""
    fields_sql = ", ".join(
        f"entry.table.{name}" for name in [*_SOURCE_COLUMNS, *_DESTINATION_COLUMNS]
    )
    matching_df = specs_df.filter(F.col("spec_name") == spec_name).selectExpr(
        "spec_id",
        "ingestion_definition.connection_name",
        f"transform(ingestion_definition.objects, entry -> array({fields_sql})) AS entries",
    )
    spec = matching_df.orderBy("spec_id").first()
    if spec is None:
        raise ConfigurationError(f"No deployed spec is named {spec_name!r}.")
    return Deployment(
        spec.spec_id,
        spec.connection_name,
        [ManifestEntry(*values) for values in spec.entries or []],
    )


def preview_reconcile(
    control_df: DataFrame, specs_df: DataFrame, spec_name: str
) -> DataFrame:
    """Return the planned reconciliation `action` (add, remove, change or keep) and entry counts per destination."""

    def build_sources_sql(predicate: str) -> str:
        return f"sort_array(array_distinct(collect_list(array({', '.join(_SOURCE_COLUMNS)})) FILTER (WHERE {predicate})))"

    action_sql = f"""
        CASE WHEN every(is_wanted) THEN 'add'
             WHEN NOT some(is_wanted) THEN 'remove'
             WHEN {build_sources_sql("is_wanted")} = {build_sources_sql("NOT is_wanted")} THEN 'keep'
             ELSE 'change' END AS action
    """
    by_destination = _union_desired_and_deployed(
        control_df, specs_df, spec_name
    ).groupBy(*_DESTINATION_COLUMNS)
    count_exprs = (
        "count_if(is_wanted) AS wanted_entries",
        "count_if(NOT is_wanted) AS deployed_entries",
    )
    return by_destination.agg(*map(F.expr, [action_sql, *count_exprs]))


def diff_manifest_fields(
    control_df: DataFrame, specs_df: DataFrame, spec_name: str
) -> DataFrame:
    """Return a field-level diff of the deployed (`old_value`) and desired (`new_value`) manifests.

    Entries present in both are excluded. The rest are numbered per destination and manifest, ordered by their fields,
    and matched by row number. Matched pairs report only changed fields; added and removed entries report all fields.
    """
    by_entry = _union_desired_and_deployed(control_df, specs_df, spec_name).groupBy(
        *_DESTINATION_COLUMNS, F.struct(*_SOURCE_COLUMNS).alias("origin")
    )
    membership_df = by_entry.agg(
        F.every("is_wanted").alias("is_wanted"),
        F.some("is_wanted").alias("is_ever_wanted"),
    )
    entry_no = F.row_number().over(
        Window.partitionBy(*_DESTINATION_COLUMNS, "is_wanted").orderBy("origin")
    )
    numbered_df = membership_df.filter("is_wanted = is_ever_wanted").withColumn(
        "entry_no", entry_no
    )
    pairs_df = numbered_df.groupBy(*_DESTINATION_COLUMNS, "entry_no").agg(
        F.expr("max(origin) FILTER (WHERE NOT is_wanted) AS old"),
        F.expr("max(origin) FILTER (WHERE is_wanted) AS new"),
    )
    field_names = pairs_df.schema["old"].dataType.names
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in field_names)
    unpivoted_df = pairs_df.selectExpr(
        "*",
        "CASE WHEN old IS NULL THEN 'add' WHEN new IS NULL THEN 'remove' ELSE 'change' END AS action",
        f"stack({len(field_names)}, {stack_args}) AS (field_name, old_value, new_value)",
    )
    diff_df = unpivoted_df.filter(
        "action != 'change' OR old_value IS DISTINCT FROM new_value"
    )
    return diff_df.select(
        *_DESTINATION_COLUMNS,
        "entry_no",
        "field_name",
        "action",
        "old_value",
        "new_value",
    )


def apply_manifest(
    control_df: DataFrame, specs: StoredTable, spec_name: str
) -> StoredTable:
    """Replace a spec's manifest with the enabled control rows, leaving other settings and specs unchanged."""
    specs_df = specs.read()
    desired_df = wanted_entries(control_df)
    objects = desired_df.selectExpr(
        f"sort_array(collect_list(struct({', '.join(MANIFEST_SORT_COLUMNS)}, entry))).entry"
    ).scalar()
    definition = F.struct(
        "ingestion_definition.connection_name", objects.alias("objects")
    )
    is_target_spec = F.col("spec_id") == read_deployment(specs_df, spec_name).spec_id
    updated_definition = F.when(is_target_spec, definition).otherwise(
        F.col("ingestion_definition")
    )
    return specs.replace(
        specs_df.withColumn("ingestion_definition", updated_definition)
    )


def reconcile(
    control_df: DataFrame, specs: StoredTable, spec_name: str, apply: bool = False
) -> DataFrame:
    """Return the `preview_reconcile` result for a stored spec, and replace its manifest if `apply` is true."""
    actions_df = preview_reconcile(control_df, specs.read(), spec_name)
    if apply:
        apply_manifest(control_df, specs, spec_name)
    return actions_df


def describe_specs(specs_df: DataFrame) -> DataFrame:
    """Return each spec's settings, manifest entry count and destination tables."""
    objects = F.col("ingestion_definition.objects")
    return specs_df.select(
        *specs_df.drop("ingestion_definition").columns,
        "ingestion_definition.connection_name",
        F.array_size(objects).alias("object_count"),
        F.array_join(objects["table"]["destination_table"], ",").alias("destinations"),
    )


def _union_desired_and_deployed(
    control_df: DataFrame, specs_df: DataFrame, spec_name: str
) -> DataFrame:
    """Union and flatten the desired and deployed entries, flagging the desired ones with `is_wanted`."""
    desired_df = wanted_entries(control_df).selectExpr("entry", "true AS is_wanted")
    target_spec_df = specs_df.filter(
        F.col("spec_id") == read_deployment(specs_df, spec_name).spec_id
    )
    deployed_df = target_spec_df.selectExpr(
        "explode(ingestion_definition.objects) AS entry", "false AS is_wanted"
    )
    return desired_df.unionByName(deployed_df).select("entry.table.*", "is_wanted")
