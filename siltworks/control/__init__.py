"""The control table, with one row per source table, and the ingestion manifest deployed from it."""
