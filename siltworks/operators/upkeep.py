"""Deduplication and retention that shrink a growing bronze table while preserving the silver data built from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import column, quote_identifiers, internal_name
from siltworks.operators.joins import lookup_join
from siltworks.operators.scd import POLLED_AT, Versioning

_LATEST = internal_name("newest")


def collapse_duplicates(bronze: DataFrame) -> DataFrame:
    """Deduplicate source rows, adding the number of `copies` and the first and last poll timestamps."""
    return bronze.groupBy(*quote_identifiers(bronze.drop(POLLED_AT).columns)).agg(
        F.count("*").alias("copies"),
        F.min(POLLED_AT).alias("first_polled_at"),
        F.max(POLLED_AT).alias("last_polled_at"),
    )


def apply_retention(
    bronze: DataFrame, versioning: Versioning, keep_from: Column
) -> DataFrame:
    """Drop bronze rows that were ingested before `keep_from` and have been superseded by a newer version.

    This preserves the current state but not the full history.
    """
    sequence = column(versioning.sequence)
    latest_sequences = bronze.groupBy(*quote_identifiers(versioning.keys)).agg(
        F.max(sequence).alias(_LATEST)
    )
    may_expire = (F.col(POLLED_AT) < keep_from) & sequence.isNotNull()
    expiry_candidates = lookup_join(
        bronze.filter(may_expire), latest_sequences, versioning.keys
    )
    current_rows = expiry_candidates.filter(
        F.isnull(_LATEST) | (sequence == F.col(_LATEST))
    ).drop(_LATEST)
    return bronze.filter(~may_expire).unionByName(current_rows)
