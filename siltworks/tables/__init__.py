"""Lake tables, each stored as a Parquet folder with metadata describing its current state."""
