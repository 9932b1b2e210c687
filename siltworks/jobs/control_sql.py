"""Expected results of the control table and manifest jobs."""

import string

_NAME_COLUMNS = """[source_database, source_schema, source_table,
             destination_catalog, destination_schema, destination_table, driving_column]"""
_BLANK_NAME = f"len([name FOR name IN {_NAME_COLUMNS} IF trim(name, ' ') = '']) > 0"
_BAD_KEYS = "len(primary_keys) = 0 OR len([name FOR name IN primary_keys IF coalesce(trim(name, ' '), '') = '']) > 0"
_NORMALIZED_DESTINATION = f"translate(destination_table, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_MANIFEST_ORDER = "source_schema, source_table, source_database, destination_table"
_PROD_SPEC_ID = (
    "(SELECT min(spec_id) FROM deployed_specs WHERE spec_name = 'ingest-prod')"
)
_AUDIT_TIMESTAMP = "TIMESTAMP '2025-01-06 06:00:00'"

DEPLOYED_ENTRIES = f"""(
    SELECT * EXCLUDE (table_configuration), table_configuration.driving_column FROM (
        SELECT unnest(entry."table") FROM (
            SELECT unnest(ingestion_definition.objects) AS entry
            FROM deployed_specs WHERE spec_id = {_PROD_SPEC_ID})))"""

CONTROL_VALIDATION = f"""
    WITH settings AS (SELECT DISTINCT * EXCLUDE (updated_by, updated_at) FROM ingestion_control WHERE enabled)
    SELECT DISTINCT source_database, source_schema, source_table, destination_table, problem FROM (
        SELECT *, 'blank_name' AS problem FROM settings WHERE {_BLANK_NAME}
        UNION ALL SELECT *, 'bad_keys' FROM settings WHERE {_BAD_KEYS}
        UNION ALL SELECT *, 'bad_scd_type' FROM settings WHERE scd_type NOT IN (1, 2)
        UNION ALL SELECT *, 'shared_destination' FROM settings
        WHERE {_NORMALIZED_DESTINATION} IN (SELECT {_NORMALIZED_DESTINATION} FROM settings GROUP BY 1 HAVING count(*) > 1))
"""

CONTROL_INSERT = f"""
    WITH checked AS (
        SELECT *, {_NORMALIZED_DESTINATION} AS folded,
               CASE WHEN list_count({_NAME_COLUMNS}) < 7 OR primary_keys IS NULL OR scd_type IS NULL OR enabled IS NULL
                    THEN 'null_field'
                    WHEN {_BLANK_NAME} THEN 'blank_name'
                    WHEN {_BAD_KEYS} THEN 'bad_keys'
                    WHEN scd_type NOT IN (1, 2) THEN 'bad_scd_type' END AS fault
        FROM (SELECT DISTINCT * FROM control_inserts)),
    taken AS (
        SELECT {_NORMALIZED_DESTINATION} FROM ingestion_control WHERE enabled
        UNION SELECT folded FROM checked WHERE enabled AND fault IS NULL GROUP BY 1 HAVING count(*) > 1)
    SELECT source_database, source_schema, source_table, destination_table, scd_type, enabled,
           coalesce(fault, if(enabled AND is_taken, 'destination_taken', 'inserted')) AS verdict,
           if(verdict = 'inserted', 'loader', NULL) AS updated_by,
           if(verdict = 'inserted', {_AUDIT_TIMESTAMP}, NULL) AS updated_at
    FROM (SELECT *, folded IN (FROM taken) AS is_taken FROM checked)
"""

CONTROL_UPDATE = f"""
    SELECT * REPLACE (
        coalesce(list_aggregate(primary_keys, 'string_agg', ','), '') AS primary_keys,
        enabled AND source_table <> 'Orders' AS enabled,
        if(source_table = 'Orders', 'loader', updated_by) AS updated_by,
        if(source_table = 'Orders', {_AUDIT_TIMESTAMP}, make_timestamp(epoch_us(updated_at))) AS updated_at)
    FROM ingestion_control
"""

INGESTION_MANIFEST_EXPORT = f"""
    SELECT rank() OVER (ORDER BY {_MANIFEST_ORDER})::INT AS list_position, destination_table,
           to_json(struct_pack("table" := struct_pack(
               source_catalog := source_database, source_schema, source_table,
               destination_catalog, destination_schema, destination_table,
               table_configuration := struct_pack(driving_column))))::VARCHAR AS entry
    FROM ingestion_control WHERE enabled
"""

MANIFEST_RECONCILE_PREVIEW = f"""
    WITH wanted AS (
        SELECT [destination_catalog, destination_schema, destination_table] AS destination, count(*) AS entries,
               list_sort(list(DISTINCT [source_database, source_schema, source_table, driving_column])) AS origins
        FROM ingestion_control WHERE enabled GROUP BY 1),
    deployed AS (
        SELECT [destination_catalog, destination_schema, destination_table] AS destination, count(*) AS entries,
               list_sort(list(DISTINCT [source_catalog, source_schema, source_table, driving_column])) AS origins
        FROM {DEPLOYED_ENTRIES} GROUP BY 1)
    SELECT destination[1] AS destination_catalog, destination[2] AS destination_schema,
           destination[3] AS destination_table,
           CASE WHEN deployed.entries IS NULL THEN 'add' WHEN wanted.entries IS NULL THEN 'remove'
                WHEN wanted.origins IS NOT DISTINCT FROM deployed.origins THEN 'keep' ELSE 'change' END AS action,
           coalesce(wanted.entries, 0) AS wanted_entries, coalesce(deployed.entries, 0) AS deployed_entries
    FROM wanted FULL JOIN deployed USING (destination)
"""

_ENTRY_FIELDS = ["source_catalog", "source_schema", "source_table", "driving_column"]
_ENTRY_ORDER = ", ".join(f"origin[{index}] NULLS FIRST" for index in (1, 2, 3, 4))
_SELECT_NUMBERED_ENTRIES = f"SELECT *, row_number() OVER (PARTITION BY destination ORDER BY {_ENTRY_ORDER})::INT AS entry_no"
MANIFEST_FIELD_CHANGES = f"""
    WITH wanted AS (
        SELECT [destination_catalog, destination_schema, destination_table] AS destination,
               [source_database, source_schema, source_table, driving_column] AS origin
        FROM ingestion_control WHERE enabled),
    deployed AS (
        SELECT [destination_catalog, destination_schema, destination_table] AS destination,
               [{", ".join(_ENTRY_FIELDS)}] AS origin
        FROM {DEPLOYED_ENTRIES}),
    fields AS (
        SELECT destination[1] AS destination_catalog, destination[2] AS destination_schema,
               destination[3] AS destination_table, entry_no, {_ENTRY_FIELDS}[place] AS field_name,
               CASE WHEN d.origin IS NULL THEN 'add' WHEN w.origin IS NULL THEN 'remove' ELSE 'change' END AS action,
               d.origin[place] AS old_value, w.origin[place] AS new_value
        FROM ({_SELECT_NUMBERED_ENTRIES} FROM (FROM wanted EXCEPT FROM deployed)) w
        FULL JOIN ({_SELECT_NUMBERED_ENTRIES} FROM (FROM deployed EXCEPT FROM wanted)) d USING (destination, entry_no),
             (VALUES (1), (2), (3), (4)) places(place))
    SELECT * FROM fields WHERE action <> 'change' OR old_value IS DISTINCT FROM new_value
"""

MANIFEST_RECONCILE_APPLY = f"""
    WITH specs AS (
        SELECT *, if(spec_id = {_PROD_SPEC_ID},
                     (SELECT list(destination_table ORDER BY {_MANIFEST_ORDER}) FROM ingestion_control WHERE enabled),
                     [entry."table".destination_table FOR entry IN ingestion_definition.objects]) AS listed
        FROM deployed_specs)
    SELECT spec_id, spec_name, target_catalog, target_schema, ingestion_definition.connection_name,
           len(listed)::INT AS object_count,
           if(listed IS NULL, NULL, coalesce(list_aggregate(listed, 'string_agg', ','), '')) AS destinations
    FROM specs
"""
