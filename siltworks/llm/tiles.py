"""Blocked pairwise comparison of selected group members against all others, in tiles of bounded size.

The selected members are called probes. Probes and non-probes are hash-partitioned into blocks, and each probe block is
paired with every block once to form a tile. A task compares two blocks as matrices and returns at most one row per
member, so pairs are never materialized and a large group is spread across many tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.llm.batches import Batches, Columns, map_batches, rebatch_by_group

TILE_KEYS = ["group", "probe_block", "partner_block"]

# Row slices for a tile's probe block and partner block. They are equal when a block is paired with itself.
Tile = tuple[slice, slice]


def deal_into_tiles(
    members: DataFrame, is_probe: Column, among_probes: bool = True
) -> DataFrame:
    """Replicate each row to its tiles. `members` needs `id`, `group`, and the group's `probe_blocks` and `other_blocks`.

    If `among_probes` is false, probes are paired only with non-probes, and every group must contain both.
    """
    hashed = F.xxhash64("id")
    block = F.when(is_probe, F.pmod(hashed, "probe_blocks")).otherwise(
        F.col("probe_blocks") + F.pmod(hashed, "other_blocks")
    )
    stop = F.col("probe_blocks") + F.when(is_probe, F.col("other_blocks")).otherwise(0)
    start = (
        F.lit(0)
        if among_probes
        else F.when(is_probe, F.col("probe_blocks")).otherwise(0)
    )
    replicated = members.withColumn("block", block).withColumn(
        "met", F.explode(F.sequence(start, stop - 1))
    )
    tile_cols = {
        "probe_block": F.least("block", "met"),
        "partner_block": F.greatest("block", "met"),
    }
    return replicated.withColumns(tile_cols).drop("met", "probe_blocks", "other_blocks")


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch, list[Tile]], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles."""

    def compare_tiles(batch_iter: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batch_iter, *TILE_KEYS):
            yield compare(batch, list(_iter_tiles(batch, offsets)))

    return map_batches(
        tiled_df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block"),
        compare_tiles,
        schema,
    )


def _iter_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Tile]:
    blocks, probe_blocks, partner_blocks = (
        batch[name].to_numpy() for name in ("block", *TILE_KEYS[1:])
    )
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        if probe_blocks[start] == partner_blocks[start]:
            if stop - start > 1:
                yield slice(start, stop), slice(start, stop)
        elif blocks[start] != blocks[stop - 1]:
            boundary = start + int(
                np.searchsorted(blocks[start:stop], partner_blocks[start])
            )
            yield slice(start, boundary), slice(boundary, stop)
