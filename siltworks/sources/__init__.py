"""Source systems polled during ingestion: relational databases and folders of Parquet exports."""
