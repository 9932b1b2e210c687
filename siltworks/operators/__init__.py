"""DataFrame transformations for change data, defined by key and sequence columns and independent of business tables."""
