"""Built-in jobs for an order database's data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory is treated as read-only. It contains `source_<table>.parquet` exports, `bronze_<table>.parquet`
archives of ingested records, `ingestion_control.parquet` and `deployed_specs.parquet`. Jobs that persist tables write
to the given `lake`, or to a new lake in the session's shared scratch storage. Jobs that read only bronze also accept
a lake root as the data directory.

Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL; the tests compare their results.
"""
