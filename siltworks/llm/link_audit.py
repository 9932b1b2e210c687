"""Estimate the recall of vector similarity links by brute-force comparison of a sample against the full table.

Vectors with many links or a very close neighbour are almost always found, so a single average would hide missed
pairs. Recall is therefore measured per stratum (`kind`), and the sample grows until it has enough low-degree vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.batches import Batches, Columns, map_batches
from siltworks.llm.vectors import Directions, vectors_per_broadcast
from siltworks.runtime import materialize, union_all

# Summation order can put a cosine this close to the threshold on either side, so the ground truth excludes it.
_COSINE_TOLERANCE = 1e-12
_TILE_ROWS = 512


@dataclass(frozen=True)
class LinkAudit:
    """Ground-truth sampler for link recall.

    A vector is sparse with fewer than `few` neighbours, dense with at least `many`, and intermediate otherwise.
    """

    dimensions: int
    threshold: float
    few: int
    many: int

    def draw(
        self, points: DataFrame, batch_size: int, min_sparse: int, seed: int
    ) -> DataFrame:
        """Return the `id`, `kind` and `expected` link count of each sampled point that has links.

        Sample in batches, starting at `batch_size` points, until `min_sparse` sparse points have been found or the
        table is exhausted.
        """
        hashed_df = points.select(
            "id", "vector", F.xxhash64("id", F.lit(seed)).alias("lot")
        )
        remaining_df = hashed_df
        truth_dfs = []
        sparse_count = 0
        while True:
            sample = remaining_df.orderBy("lot").limit(batch_size).toArrow()
            truth_df, metrics = materialize(
                self._true_links(points, sample),
                sparse=F.expr("count_if(kind.is_sparse)"),
            )
            truth_dfs.append(truth_df)
            sparse_count += metrics["sparse"]
            if sparse_count >= min_sparse or sample.num_rows < max(batch_size, 1):
                return union_all(truth_dfs)
            remaining_df = hashed_df.filter(F.col("lot") > sample["lot"][-1].as_py())
            batch_size = max(
                batch_size, min(2 * batch_size, vectors_per_broadcast(self.dimensions))
            )

    def _true_links(self, points: DataFrame, sample: pa.Table) -> DataFrame:
        directions = Directions.of(sample["vector"].combine_chunks(), self.dimensions)
        broadcast_sample = points.sparkSession.sparkContext.broadcast(
            (sample["id"].to_numpy(), directions)
        )

        def count_links(batches: Batches) -> Iterator[Columns]:
            (ids, queries), step = broadcast_sample.value, _TILE_ROWS
            (neighbour_counts, link_counts), max_cosines = np.zeros(
                (2, len(ids)), np.int64
            ), np.full(len(ids), -1.0)
            for tile in (
                batch[start : start + step]
                for batch in batches
                for start in range(0, batch.num_rows, step)
            ):
                candidates = Directions.of(tile["vector"], self.dimensions)
                for start in range(0, len(ids), step):
                    cosines = queries[start : start + step].cosines(candidates)
                    cosines[
                        ids[start : start + step, None] == tile["id"].to_numpy()
                    ] = -np.inf
                    tile_max = cosines.max(axis=1)
                    hits = np.flatnonzero(
                        tile_max >= self.threshold + _COSINE_TOLERANCE
                    )
                    is_linked = cosines[hits] >= self.threshold + _COSINE_TOLERANCE
                    neighbour_counts[start + hits] += is_linked.sum(axis=1)
                    link_counts[start + hits] += is_linked @ tile["copies"].to_numpy()
                    max_cosines[start + hits] = np.maximum(
                        max_cosines[start + hits], tile_max[hits]
                    )
            yield [
                values[link_counts > 0]
                for values in (ids, neighbour_counts, link_counts, max_cosines)
            ]

        schema = "id long, partners long, links long, closest double"
        stratum = F.struct(
            (F.sum("partners") < self.few).alias("is_sparse"),
            (F.sum("partners") >= self.many).alias("is_dense"),
            # The nearest neighbour is within half the threshold angle.
            (F.max("closest") >= math.sqrt((1 + self.threshold) / 2)).alias(
                "has_close_partner"
            ),
        )
        counts_df = map_batches(
            points.select("id", "vector", "copies"), count_links, schema
        )
        return counts_df.groupBy("id").agg(
            stratum.alias("kind"), F.sum("links").alias("expected")
        )


def compute_recalls(
    expected_df: DataFrame, actual_df: DataFrame
) -> tuple[float, float]:
    """Return the mean per-vector recall (`n_links / expected`) of the non-dense vectors and of the worst stratum.

    The first value is the dense vectors' mean recall instead if that is lower.
    """
    mean_recall = F.expr("avg(least(coalesce(n_links, 0) / expected, 1.0d)) AS share")
    joined_df = expected_df.join(actual_df.select("id", "n_links"), "id", "left")
    strata = (
        joined_df.groupBy("kind")
        .agg(mean_recall, F.count("*").alias("vectors"))
        .collect()
    )
    groups = (
        [row for row in strata if row.kind.is_dense == is_dense]
        for is_dense in (False, True)
    )
    means = (
        sum(row.share * row.vectors for row in rows) / sum(row.vectors for row in rows)
        for rows in groups
        if rows
    )
    return min(means, default=1.0), min((row.share for row in strata), default=1.0)
