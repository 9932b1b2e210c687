"""Query-based change data capture: select the source rows that a poll needs to ingest."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import column, quoted
from siltworks.functions.cursors import CursorValue, cursor_literal
from siltworks.operators.joins import anti_join
from siltworks.runtime import collect_aggregates


def compute_cursor(df: DataFrame, cursor_col: str) -> CursorValue | None:
    """Return the maximum value of the cursor column, or None if it has no non-null values."""
    return collect_aggregates(df, greatest=f"max({quoted(cursor_col)})")["greatest"]


def filter_from_bound(
    df: DataFrame, cursor_col: str, bound: CursorValue | None
) -> DataFrame:
    """Keep rows whose cursor value is at least `bound`, or is non-null if there is no bound."""
    return df.filter(_meets_bound(cursor_col, bound))


def extract_new_rows(
    source: DataFrame, ingested: DataFrame, cursor_col: str, bound: CursorValue | None
) -> DataFrame:
    """Return the source rows at or above `bound` that have not been ingested yet.

    The bound is inclusive because rows may commit after a poll with the same cursor value as rows it already read.
    Both sides are filtered by the bound before they are compared, and it is pushed down to the source as a literal.
    """
    return anti_join(
        filter_from_bound(source, cursor_col, bound),
        filter_from_bound(ingested, cursor_col, bound),
    )


def count_rows_per_bound(
    source: DataFrame,
    ingested: DataFrame,
    cursor_col: str,
    bounds: Mapping[int, CursorValue | None],
) -> DataFrame:
    """Count the rows that a poll would read and ingest for each candidate bound, identified by `choice`."""
    min_bound = min(bounds.values(), key=lambda bound: (bound is not None, bound))
    cursor_sql = quoted(cursor_col)
    read_rows = filter_from_bound(source, cursor_col, min_bound).selectExpr(
        cursor_sql, "false AS _lands"
    )
    new_rows = extract_new_rows(source, ingested, cursor_col, min_bound).selectExpr(
        cursor_sql, "true AS _lands"
    )
    counts = (
        F.struct(
            F.lit(choice).alias("choice"),
            F.count_if(_meets_bound(cursor_col, bound) & ~F.col("_lands")).alias(
                "rows_read"
            ),
            F.count_if(_meets_bound(cursor_col, bound) & F.col("_lands")).alias(
                "rows_landed"
            ),
        )
        for choice, bound in bounds.items()
    )
    return (
        read_rows.union(new_rows)
        .agg(F.array(*counts).alias("_yields"))
        .select(F.inline("_yields"))
    )


def _meets_bound(cursor_col: str, bound: CursorValue | None) -> Column:
    value = column(cursor_col)
    return value.isNotNull() if bound is None else value >= cursor_literal(bound)
