"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into
fixed-size blocks. Slot `i` is assigned to the source whose share of the unit interval contains the `i`-th point of the
golden-ratio sequence, and a source's n-th slot gets its n-th block. Any contiguous range of slots then matches each
source's share to within a few blocks, whereas random sampling would deviate by the square root of the range's length.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.errors import ConfigurationError
from siltworks.functions.columns import column, quoted
from siltworks.llm.batches import Batches, Columns, map_batches
from siltworks.llm.prefix_sums import with_exclusive_prefix_sum
from siltworks.llm.words import word_count
from siltworks.runtime import materialize

# The sources table is collected to the driver and broadcast, so mixes with more sources are rejected.
MAX_SOURCES = 1_000_000
_ROWS_PER_BUCKET = 250_000
# The fractional part of the golden ratio in 64-bit fixed point, which keeps the arithmetic exact for any slot number.
_GOLDEN_RATIO_STEP = np.uint64(0x9E3779B97F4A7C15)

Weights = Callable[[Sequence[str | None]], Sequence[float]]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    return lambda sources: [weights.get(source, 0.0) for source in sources]


def repeating_weights(*pattern: float) -> Weights:
    """Assign weights by cycling through `pattern`, with sources in code point order and nulls last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


@dataclass(frozen=True)
class Recipe:
    """Mix configuration. Sources split `budget` times the corpus size by weight, each capped at `max_epochs` epochs."""

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    block_size: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A mix plan, independent of input partitioning and row order.

    sources    source_no, source, source_size, target
    documents  doc_id, source_no, size
    spans      `length` units of `doc_id` from offset `start` in an `epoch`, placed at `slot_offset` within `slot`.
               Slot numbers have gaps only near the end, once some sources are exhausted.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source_size, target, units `taken` across all epochs, and source."""
        totals_df = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        usage_df = self.documents.join(totals_df, "doc_id", "left").fillna(0, "taken")
        enriched_df = usage_df.join(F.broadcast(self.sources), "source_no")
        return enriched_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def arrange(self, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Return the rows of `docs` in schedule order, once for each epoch that includes them.

        Rows are never split, so the one document truncated by a source's target is kept if at least half of it is used.
        Rows with the same id are adjacent, and all of them appear in each epoch that includes that id.
        """
        first_position = F.min(F.struct("slot", "slot_offset")).alias("place")
        epochs_df = self.spans.groupBy("doc_id", "epoch", "size").agg(
            first_position, F.sum("length").alias("taken")
        )
        epochs_df = (
            epochs_df.filter("2 * taken >= size")
            .select("doc_id", "place")
            .alias("passes")
        )
        scheduled_df = docs.alias("docs").join(
            epochs_df, F.expr(f"docs.{quoted(id_col)} = passes.doc_id")
        )
        return scheduled_df.orderBy("passes.place").select("docs.*")


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
) -> Mix:
    """Plan a mix in which each source contributes its target size, rounded to a whole unit.

    `size` measures a document in units such as tokens; it defaults to the word count of `text`. A null source is
    treated as its own source. Documents of null or zero size are never sampled, and long ones span several blocks.
    Rows with a null id are dropped. Rows are deduplicated by id, keeping the source and size of the largest.
    Empty input produces an empty mix, and other columns are ignored.
    """
    size = F.greatest(
        word_count("text") if size is None else size.cast("long"), F.lit(0)
    )
    metadata = F.struct(
        size.alias("size"), column(source_col).cast("string").alias("source")
    ).alias("facts")
    metadata_df = docs.select(column(id_col).alias("doc_id"), metadata).filter(
        "doc_id IS NOT NULL"
    )
    sizes_df, metrics = materialize(
        metadata_df.groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )

    plan = _plan_sources(sizes_df, recipe)
    sources = docs.sparkSession.createDataFrame(plan)
    joined_df = sizes_df.join(
        F.broadcast(sources), sizes_df["source"].eqNullSafe(sources["source"])
    )
    blocks = _assign_blocks(
        joined_df.select("doc_id", "size", "source_no", "source_size", "quota"),
        metrics["rows"],
        recipe,
    )
    slots = schedule_blocks(
        docs.sparkSession, -(-plan["quota"].to_numpy() // recipe.block_size)
    )
    spans = blocks.join(slots, ["source_no", "block"])
    return Mix(
        sources.drop("quota"),
        joined_df.select("doc_id", "source_no", "size"),
        spans.drop("block"),
    )


def allocate_budget(
    weights: np.ndarray, limits: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, redistributing any excess over `limits` to uncapped entries."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (budget - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_limit = shares > limits
        if not exceeds_limit.any():
            break
        shares[exceeds_limit], is_active = (
            limits[exceeds_limit],
            is_active & ~exceeds_limit,
        )
    return shares


def schedule_blocks(spark: SparkSession, block_counts: np.ndarray) -> DataFrame:
    """Assign a `slot` to each `block` of each `source_no`.

    The largest gap among n golden-ratio points is below 2 / n, so twice as many slots as blocks covers every source.
    """
    total_blocks = int(block_counts.sum())
    broadcast_boundaries = spark.sparkContext.broadcast(np.cumsum(block_counts))

    def assign_sources(batches: Batches) -> Iterator[Columns]:
        for slot_ids in (batch["id"].to_numpy() for batch in batches):
            points = (
                (slot_ids + 1).astype(np.uint64) * _GOLDEN_RATIO_STEP >> np.uint64(11)
            ) / 2.0**53
            yield slot_ids, np.searchsorted(
                broadcast_boundaries.value, points * total_blocks, "right"
            )

    slots = map_batches(
        spark.range(2 * total_blocks), assign_sources, "slot long, source_no long"
    )
    slots_per_bucket = max(
        2 * total_blocks // _bucket_count(spark, 2 * total_blocks), 1
    )
    bucketed_df = slots.withColumn("stretch", F.expr(f"slot DIV {slots_per_bucket}"))
    return with_exclusive_prefix_sum(
        bucketed_df, "block", F.lit(1), "source_no", ["slot"]
    )


def _plan_sources(sizes_df: DataFrame, recipe: Recipe) -> pa.Table:
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if totals.num_rows > MAX_SOURCES:
        raise ConfigurationError(
            f"A mix can have {MAX_SOURCES} sources at most; group them first."
        )
    totals = totals.sort_by("source")
    sizes = totals["source_size"].to_numpy()
    weights = np.array(recipe.weights(totals["source"].to_pylist()), float)
    targets = allocate_budget(
        weights, recipe.max_epochs * sizes, recipe.budget * sizes.sum()
    )
    source_columns = {
        "source_no": np.arange(len(sizes)),
        "source": totals["source"],
        "source_size": sizes,
    }
    return pa.table(
        source_columns | {"target": targets, "quota": np.rint(targets).astype(np.int64)}
    )


def _assign_blocks(docs: DataFrame, row_count: int, recipe: Recipe) -> DataFrame:
    """Split documents into spans across each source's blocks, up to its quota. Each epoch is shuffled independently."""
    num_buckets = _bucket_count(docs.sparkSession, row_count)
    epochs_df = (
        docs.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1) DIV source_size))")
        )
        .withColumn(
            "lot",
            F.shiftrightunsigned(F.xxhash64("doc_id", "epoch", F.lit(recipe.seed)), 1),
        )
        .withColumn(
            "stretch",
            F.expr(f"epoch * {num_buckets} + lot DIV {2**63 // num_buckets + 1}"),
        )
    )
    offsets_df = with_exclusive_prefix_sum(
        epochs_df, "first", F.col("size"), "source_no", ["lot", "doc_id"]
    ).filter("first < quota")
    block_size = recipe.block_size
    return (
        offsets_df.withColumn("end", F.expr("least(first + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first DIV {block_size}, (end - 1) DIV {block_size}))"
            ),
        )
        .withColumn("position", F.expr(f"greatest(first, block * {block_size})"))
        .selectExpr(
            *("source_no", "block", "doc_id", "size", "epoch"),
            f"position - block * {block_size} AS slot_offset",
            "position - first AS start",
            f"least(end, (block + 1) * {block_size}) - position AS length",
        )
    )


def _bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count large enough to balance even a single source across all tasks. It never affects results."""
    return max(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / _ROWS_PER_BUCKET),
    )
