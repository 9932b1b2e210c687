"""Pipeline jobs: ingestion, transform, and the daily refresh that runs them in sequence."""
