"""Bitemporal history: when a version was valid at the source (valid time) and when the lake knew it (system time).

Rebuilding the history after every poll would cost O(polls * versions). However, ingesting a version changes only two
end times: its own, and that of its predecessor among the versions known at that point. It is therefore enough to
find each version's predecessor and successor once, as of its ingestion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    is_distinct_from,
    quoted,
    quote_identifiers,
    struct_of,
)
from siltworks.operators.joins import lookup_join
from siltworks.operators.polls import change_feed
from siltworks.operators.scd import (
    END_AT,
    POLLED_AT,
    START_AT,
    Versioning,
    prune_columns,
)
from siltworks.operators.slices import IS_SLICED, SLICE, Slices, drop_slice_columns
from siltworks.runtime import materialize, run_concurrently, union_all


def bitemporal_history(
    bronze: DataFrame, versioning: Versioning, columns: Sequence[str]
) -> DataFrame:
    """Return one row per version and range of consecutive polls in which its `columns` and `__END_AT` were unchanged.

    The range spans `known_from` to `known_to`. Rows with a null `known_to` form the current history.
    """
    keys = quote_identifiers(versioning.keys)
    (values, value_metrics), (polls, poll_metrics) = run_concurrently(
        bronze.sparkSession,
        [
            lambda: materialize(_value_events(bronze, versioning, columns)),
            lambda: materialize(_numbered_polls(bronze)),
        ],
    )
    new_versions = values.filter("_is_new").select(*keys, START_AT, POLLED_AT)
    slices = Slices.sample(
        new_versions, versioning.keys, F.col(START_AT), value_metrics["rows"]
    )
    new_versions = lookup_join(
        new_versions, polls, [POLLED_AT], row_count=value_metrics["rows"]
    )
    neighbours = _with_neighbours_at_ingestion(
        new_versions, slices, poll_metrics["rows"]
    )
    ends_sql = f"array(struct({START_AT}, _after AS {END_AT}), struct(_before AS {START_AT}, {START_AT} AS {END_AT}))"
    end_events = neighbours.selectExpr(*keys, POLLED_AT, f"inline({ends_sql})").dropna(
        subset=[START_AT, END_AT]
    )

    # A version has at most one value event and two end events per poll. Its end time can only decrease.
    poll_window = Window.partitionBy(*keys, START_AT).orderBy(POLLED_AT)
    history = union_all([values.drop("_is_new"), end_events]).select(
        *keys,
        START_AT,
        F.col(POLLED_AT).alias("known_from"),
        F.lead(POLLED_AT).over(poll_window).alias("known_to"),
        F.min(END_AT).over(poll_window).alias(END_AT),
        F.last("_values", ignorenulls=True).over(poll_window).alias("_values"),
    )
    return (
        history.filter(is_distinct_from(F.col("known_from"), F.col("known_to")))
        .select("*", "_values.*")
        .drop("_values")
    )


def _value_events(
    bronze: DataFrame, versioning: Versioning, columns: Sequence[str]
) -> DataFrame:
    """Return an event for each poll in which a version was first ingested or a conflicting row changed its `columns`."""
    per_version = Versioning(tuple(versioning.version_columns), versioning.sequence)
    unchanged = " AND ".join(
        f"{name} <=> replaced.{name}" for name in quote_identifiers(columns)
    )
    feed = change_feed(prune_columns(bronze, versioning, columns), per_version).filter(
        f"replaced IS NULL OR NOT ({unchanged})"
    )
    return feed.select(
        *quote_identifiers(versioning.keys),
        column(versioning.sequence).alias(START_AT),
        POLLED_AT,
        struct_of(columns).alias("_values"),
        F.isnull("replaced").alias("_is_new"),
    )


def _numbered_polls(bronze: DataFrame) -> DataFrame:
    polls = bronze.select(POLLED_AT).distinct()
    return polls.withColumn("_poll", F.row_number().over(Window.orderBy(POLLED_AT)) - 1)


def _with_neighbours_at_ingestion(
    versions: DataFrame, slices: Slices, poll_count: int
) -> DataFrame:
    """Add `_before` and `_after`: the adjacent start times among the key's versions ingested up to the same poll."""
    if not slices.has_hot_keys:
        return _find_known_neighbours(versions, slices.keys, poll_count)
    # A version with both neighbours in its own slice cannot be a neighbour of a version in another slice. The
    # remaining boundary versions, at most two per poll and slice, get a second pass across the whole key.
    labelled = slices.label(versions, F.col(START_AT))
    within_slice, _ = materialize(
        _find_known_neighbours(labelled, [*slices.keys, SLICE], poll_count)
    )
    is_boundary = F.expr(f"{IS_SLICED} AND (_before IS NULL OR _after IS NULL)")
    across_slices = _find_known_neighbours(
        within_slice.filter(is_boundary), slices.keys, poll_count
    )
    return drop_slice_columns(
        within_slice.filter(~is_boundary).unionByName(across_slices)
    )


def _find_known_neighbours(
    versions: DataFrame, group_keys: Sequence[str], poll_count: int
) -> DataFrame:
    """Find each version's neighbours using a single shuffle, plus one local sort per bit of the poll number.

    At the highest bit where two poll numbers differ, the earlier has a 0 and the later has a 1. Each bit therefore
    defines one window, partitioned by the higher bits, in which rows with a 1 look up the nearest rows with a 0.
    """

    def build_neighbour_sql(window_func: str, start_expr: str, shift: int) -> str:
        window = f"PARTITION BY {', '.join(map(quoted, group_keys))}, shiftright(_poll, {shift}) ORDER BY {START_AT}"
        return f"{window_func}({start_expr}) IGNORE NULLS OVER ({window})"

    # Each window subdivides the groups differently, so only partitioning by the group keys satisfies all of them.
    result = versions.repartition(*quote_identifiers(group_keys)).withColumns(
        {
            "_before": F.expr(build_neighbour_sql("lag", START_AT, 0)),
            "_after": F.expr(build_neighbour_sql("lead", START_AT, 0)),
        }
    )
    for bit in range(max(poll_count - 1, 0).bit_length()):
        is_later = f"getbit(_poll, {bit}) = 1"
        earlier_start = f"IF(getbit(_poll, {bit}) = 0, {START_AT}, NULL)"
        result = result.withColumns(
            {
                "_before": F.expr(
                    f"greatest(_before, IF({is_later}, {build_neighbour_sql('lag', earlier_start, bit + 1)}, NULL))"
                ),
                "_after": F.expr(
                    f"least(_after, IF({is_later}, {build_neighbour_sql('lead', earlier_start, bit + 1)}, NULL))"
                ),
            }
        )
    return result
