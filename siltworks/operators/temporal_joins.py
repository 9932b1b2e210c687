"""As-of and interval joins against a history that avoid joining each row to every version of its key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    quoted,
    quote_identifiers,
    struct_of,
    row_sort_key,
)
from siltworks.operators import scd
from siltworks.operators.joins import sampling_hash, lookup_join, row_hash
from siltworks.operators.scd import END_AT, START_AT, Versioning
from siltworks.operators.slices import Slices
from siltworks.runtime import materialize, run_concurrently, union_all

VERSION_START = "version_start"
VERSIONS_PER_BLOCK = 64


def join_as_of(
    facts: DataFrame,
    changes: DataFrame,
    versioning: Versioning,
    at: Column,
    columns: Sequence[str],
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join each fact to the version of its key valid at time `at`, adding `columns` and `version_start`.

    `changes` may be raw changes or a history. Each fact is returned exactly once, with nulls in the added columns if
    its key or `at` is null or no version matches. `sample_from` is a cheaper DataFrame to sample instead of `facts`
    for hot key detection, and `row_count` is the combined row count of that DataFrame and `changes`.
    """
    end_columns = [END_AT] if END_AT in changes.columns else []
    matched = _with_version(
        facts, changes, versioning, at, [*columns, *end_columns], sample_from, row_count
    )
    is_valid = at.isNotNull()
    if end_columns:
        is_valid &= F.isnull(f"_version.{END_AT}") | (at < F.col(f"_version.{END_AT}"))
    return matched.withColumn(
        "_version", F.when(is_valid, F.col("_version"))
    ).selectExpr(
        *quote_identifiers(facts.columns),
        *(f"_version.{quoted(name)}" for name in columns),
        f"_version.{quoted(versioning.sequence)} AS {VERSION_START}",
    )


def join_overlapping(
    intervals: DataFrame,
    changes: DataFrame,
    versioning: Versioning,
    columns: Sequence[str],
    block_size: int = VERSIONS_PER_BLOCK,
) -> DataFrame:
    """Join each interval to its key's history, returning one row per overlapping version with its `columns`.

    Intervals are half-open, [`__START_AT`, `__END_AT`), and are clipped to the overlap. Consecutive versions are
    grouped into blocks, and each interval is joined only to the blocks it spans, so the cost scales with the
    output size.
    """
    blocks = _version_blocks(changes, versioning, columns, block_size)
    steps = [partial(materialize, intervals), partial(materialize, blocks)]
    (intervals, interval_metrics), (blocks, block_metrics) = run_concurrently(
        intervals.sparkSession, steps
    )
    row_count = interval_metrics["rows"] + block_metrics["rows"]

    # Most keys have a single block, so join every interval to its key's first block and search only for later ones.
    later_lookups, metrics = materialize(
        _explode_later_blocks(intervals, blocks, versioning, row_count)
    )
    lookups = intervals.selectExpr("*", "0L AS _block").unionByName(later_lookups)
    join_keys = [*versioning.keys, "_block"]
    joined = lookup_join(
        lookups,
        blocks.drop(START_AT),
        join_keys,
        "inner",
        row_count=row_count + metrics["rows"],
    )
    clipped = joined.withColumn("_piece", F.explode("_versions")).withColumns(
        {
            START_AT: F.greatest(START_AT, f"_piece.{START_AT}"),
            END_AT: F.least(END_AT, f"_piece.{END_AT}"),
        }
    )
    overlaps = clipped.filter(f"{END_AT} IS NULL OR {START_AT} < {END_AT}")
    return overlaps.selectExpr(
        *quote_identifiers(intervals.columns),
        *(f"_piece.{quoted(name)}" for name in columns),
    )


def _version_blocks(
    changes: DataFrame, versioning: Versioning, columns: Sequence[str], block_size: int
) -> DataFrame:
    """Group each key's history into blocks of up to `block_size` versions, each with a 0-based index and a start."""
    slices = scd.version_slices(changes, versioning)
    versions = scd.sliced_history(
        scd.prune_columns(changes, versioning, columns), versioning, slices
    )
    numbered = slices.row_number(versions, "_number", [column(versioning.sequence)])
    return numbered.groupBy(
        *quote_identifiers(versioning.keys),
        F.expr(f"(_number - 1) DIV {block_size} AS _block"),
    ).agg(
        F.min(START_AT).alias(START_AT),
        F.collect_list(struct_of([START_AT, END_AT, *columns])).alias("_versions"),
    )


def _explode_later_blocks(
    intervals: DataFrame, blocks: DataFrame, versioning: Versioning, row_count: int
) -> DataFrame:
    """Explode each interval into one row per `_block` from its start to its end, excluding the key's first block."""
    keys = quote_identifiers(versioning.keys)
    block_versioning = Versioning(versioning.keys, START_AT)
    block_starts = blocks.filter("_block > 0").selectExpr(*keys, "_block", START_AT)
    spans = lookup_join(
        intervals,
        block_starts.filter("_block = 1").select(*keys),
        versioning.keys,
        "semi",
        row_count=row_count,
    )
    for bound, name in ((START_AT, "_first"), (END_AT, "_last")):
        spans = _with_version(
            spans,
            block_starts,
            block_versioning,
            F.col(bound),
            ["_block"],
            intervals,
            row_count,
        )
        spans = spans.withColumn(name, F.col("_version._block")).drop("_version")
    return spans.selectExpr(
        *quote_identifiers(intervals.columns),
        "explode(sequence(coalesce(_first, 1), _last)) AS _block",
    )


def _with_version(
    facts: DataFrame,
    changes: DataFrame,
    versioning: Versioning,
    at: Column,
    columns: Sequence[str],
    sample_from: DataFrame | None,
    row_count: int | None,
) -> DataFrame:
    """Add the `_version` struct by forward-filling over a timeline of facts and versions. A null `at` sorts last."""
    keys_not_null = " AND ".join(
        f"{key} IS NOT NULL" for key in quote_identifiers(versioning.keys)
    )
    changes = scd.prune_columns(
        scd.filter_sequenced(changes, versioning).filter(keys_not_null),
        versioning,
        columns,
    )
    sort_columns = ["_is_endless", "_time", "_spread"]

    sampling_timeline = _timeline(
        facts if sample_from is None else sample_from,
        changes,
        versioning,
        at,
        sampling_hash(),
        columns,
    )
    slices = Slices.sample(
        sampling_timeline, versioning.keys, struct_of(sort_columns), row_count
    )
    if slices.crowded and END_AT not in changes.columns:
        changes = scd.deduplicate(changes, versioning)

    timeline = slices.label(
        _timeline(facts, changes, versioning, at, row_hash(facts), columns),
        struct_of(sort_columns),
    )
    matched = slices.last_before(
        timeline,
        "_version",
        column("_offer"),
        [column(name) for name in [*sort_columns, "_tie"]],
    )
    return matched.filter("_offer IS NULL").selectExpr(
        *quote_identifiers(facts.columns), "_version"
    )


def _timeline(
    facts: DataFrame,
    changes: DataFrame,
    versioning: Versioning,
    at: Column,
    salt: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Union facts and versions. Versions have a null salt (`_spread`), so they sort before facts with the same time."""
    versions = changes.select(
        *quote_identifiers(versioning.keys),
        F.lit(False).alias("_is_endless"),
        column(versioning.sequence).alias("_time"),
        row_sort_key(
            changes, [versioning.sequence, *versioning.payload(changes)]
        ).alias("_tie"),
        struct_of([versioning.sequence, *columns]).alias("_offer"),
    )
    return union_all(
        [
            facts.withColumns(
                {"_is_endless": at.isNull(), "_time": at, "_spread": salt}
            ),
            versions,
        ]
    )
