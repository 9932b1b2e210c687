"""Data quality checks and monitors for any source, bronze or silver table."""
