"""Near-duplicate detection for embeddings, using the connected components of a nearest-neighbour graph.

A component is dense if one of its vectors has more edges than a neighbour list can hold. Its core is the set of
vectors within half the threshold angle of its centroid. By the triangle inequality the core is a clique, so a large
group of near-duplicates takes linear time. Its boundary is the remaining vectors with full neighbour lists, which are
compared pairwise in tiles.

The core and the boundary each have a bounding ball around the centroid. A ball's members are compared exactly with
every vector that cannot be pruned by its centre and radius, so their edges do not depend on the neighbour lists.
Components connected by these edges are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.batches import Batches, Columns, map_batches
from siltworks.llm.components import connected_components, with_root
from siltworks.llm.neighbour_descent import DescentSettings, build_graph
from siltworks.llm.tiles import Tile, deal_into_tiles, map_tiles
from siltworks.llm.vectors import (
    ANGLE_TOLERANCE,
    Directions,
    is_finite,
    deduplicate_vectors,
    vectors_per_broadcast,
)
from siltworks.runtime import materialize, union_all


def find_similar_embeddings(
    df: DataFrame,
    descent: DescentSettings = DescentSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link the pairs found by NN-descent whose double-precision cosine similarity is at least the threshold.

    Returns one row per id with `n_links`, `component_id` (the smallest id in the component), `kept` (whether the id
    equals `component_id`) and the run's `audited_recall`. Identical vectors share one graph node and count as linked.
    Counts are not capped.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and duplicate ids keep the greatest vector. Empty input gives an
    empty result, and other columns are ignored.
    """
    vectors = deduplicate_vectors(df, id_col, vector_col)
    is_valid = is_finite(F.col("vector")) & F.exists("vector", lambda value: value != 0)
    # Use a 16-byte digest instead of the full vector as the key for joining results back to exact duplicates.
    digest = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    masked_cols = {
        "vector": F.when(is_valid, F.col("vector")),
        "digest": F.when(is_valid, digest),
    }
    vectors, _ = materialize(vectors.withColumns(masked_cols))
    distinct = (
        vectors.dropna()
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    points, metrics = materialize(
        distinct, dimensions=F.coalesce(F.max(F.size("vector")), F.lit(1))
    )

    dimensions = metrics["dimensions"]
    graph = build_graph(
        points, dimensions, descent, partial(_count_links, points, dimensions, descent)
    )
    digest_stats = graph.counted.selectExpr(
        "digest", "n_links + copies - 1 AS n_links", "component AS component_id"
    )
    valid_df = vectors.join(digest_stats, "digest").select(
        "id", "n_links", "component_id"
    )
    invalid_df = vectors.filter("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    result_cols = {
        "kept": F.expr("id = component_id"),
        "audited_recall": F.lit(graph.recall),
    }
    return (
        valid_df.unionByName(invalid_df)
        .withColumns(result_cols)
        .withColumnRenamed("id", id_col)
    )


def _count_links(
    points: DataFrame, dimensions: int, descent: DescentSettings, lists: DataFrame
) -> DataFrame:
    """Return each point's `digest`, `copies`, `component` and `n_links` to other points, including their duplicates."""
    components = connected_components(
        lists.select("id", F.explode("anchors").alias("anchor"))
    )
    is_full = F.coalesce(F.col("links") >= descent.max_neighbours, F.lit(False))
    flagged = points.join(lists, "id", "left").select(
        "id", "digest", "copies", is_full.alias("is_full")
    )
    nodes, metrics = materialize(
        with_root(flagged, "id", components, "component"),
        full_lists=F.count_if("is_full"),
    )

    counts = nodes.selectExpr("id", "0L AS n_links")
    sparse_nodes = nodes
    edges = lists.filter(~is_full).select(
        "id", F.expr("explode(slice(neighbours, 1, int(links))) AS neighbour")
    )
    if metrics["full_lists"]:
        members, centres = _ball_members(nodes, points, dimensions, descent)
        exact_counts = _count_exact_links(members, centres, points, dimensions, descent)
        counts = counts.union(exact_counts.select("id", "n_links"))
        sparse_nodes = nodes.join(members, "id", "anti")
        edges = edges.join(sparse_nodes, "id", "semi")
        component_edges = (
            with_root(exact_counts, "id", components, "reached")
            .select("component", "reached")
            .distinct()
        )
        nodes = with_root(
            nodes, "component", connected_components(component_edges), "component"
        )
    neighbour_copies = sparse_nodes.select(F.col("id").alias("neighbour"), "copies")
    counts = counts.union(
        edges.join(neighbour_copies, "neighbour").select("id", "copies")
    )
    return materialize(
        nodes.drop("is_full").join(
            counts.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id"
        )
    )[0]


def _ball_members(
    nodes: DataFrame, points: DataFrame, dimensions: int, descent: DescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the core and boundary vectors with `is_core` and `angle` to the centre, and each component's `centre`."""

    def compute_angles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            directions = Directions.of(batch["vector"], dimensions)
            centres = _centres(batch["centre"], dimensions)
            cosines = (directions.vectors * centres.vectors).sum(axis=1) / (
                directions.lengths * centres.lengths
            )
            yield batch["id"], np.arccos(cosines.clip(-1, 1)) + ANGLE_TOLERANCE

    # Materialize first: Spark only splits skewed join keys when both sides are plain tables.
    dense_ids, _ = materialize(nodes.filter("is_full").select("component").distinct())
    dense, _ = materialize(
        nodes.drop("digest")
        .join(dense_ids, "component")
        .join(points.select("id", "vector"), "id")
    )
    values = dense.filter("is_full").select(
        "component", F.posexplode("vector").alias("dimension", "value")
    )
    means = values.groupBy("component", "dimension").agg(F.avg("value").alias("value"))
    centre = F.expr(
        "sort_array(collect_list(struct(dimension, value))).value AS centre"
    )
    centres, _ = materialize(means.groupBy("component").agg(centre))
    angles, _ = materialize(
        map_batches(
            dense.join(centres, "component"), compute_angles, "id long, angle double"
        )
    )
    classified = dense.join(angles, "id").withColumn(
        "is_core", F.col("angle") < math.acos(descent.threshold) / 2
    )
    return (
        materialize(classified.filter("is_core OR is_full").drop("is_full"))[0],
        centres,
    )


def _count_exact_links(
    members: DataFrame,
    centres: DataFrame,
    points: DataFrame,
    dimensions: int,
    descent: DescentSettings,
) -> DataFrame:
    """Count all edges with an endpoint in a ball, as `n_links` for both endpoint `id`s, with the ball's `component`."""

    def count_tile_links(batch: pa.RecordBatch, tiles: list[Tile]) -> Columns:
        directions = Directions.of(batch["vector"], dimensions)
        copies = batch["copies"].to_numpy()
        counts = np.zeros(batch.num_rows, np.int64)
        for probes, targets in tiles:
            adjacency = (
                directions[probes].cosines(directions[targets]) >= descent.threshold
            )
            if probes == targets:
                np.fill_diagonal(adjacency, False)
            else:
                counts[targets] += copies[probes] @ adjacency
            counts[probes] += adjacency @ copies[targets]
        return (
            batch["id"].filter(counts > 0),
            batch["component"].filter(counts > 0),
            counts[counts > 0],
        )

    num_blocks = F.ceil(F.count("*") / descent.leaf_size)
    ball_stats = members.groupBy("component", "is_core").agg(
        F.min("id").alias("group"),
        F.max("angle").alias("radius"),
        F.sum("copies").alias("all_copies"),
        num_blocks.alias("probe_blocks"),
    )
    balls, metrics = materialize(ball_stats.join(centres, "component"))
    members, _ = materialize(
        members.join(balls.drop("centre", "radius"), ["component", "is_core"])
    )
    assignments = points.select("id", "vector").join(
        members.select("id", F.col("group").alias("home")), "id", "left"
    )
    num_shards = math.ceil(metrics["rows"] / vectors_per_broadcast(dimensions))
    shards = (
        balls.filter(F.pmod(F.xxhash64("group"), F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    candidates = union_all(
        _find_ball_candidates(assignments, shard, dimensions, descent)
        for shard in shards
    )
    candidate_blocks = candidates.groupBy("group").agg(num_blocks.alias("other_blocks"))
    block_counts, _ = materialize(
        candidate_blocks.join(
            balls.select("group", "component", "probe_blocks"), "group"
        )
    )

    cols = ["group", "id", "vector", "copies"]
    member_rows = members.select(*cols, F.lit(True).alias("is_host"))
    candidate_rows, _ = materialize(
        candidates.join(points, "id").select(*cols, F.lit(False).alias("is_host"))
    )
    tile_input = member_rows.join(block_counts, "group").union(
        candidate_rows.join(block_counts, "group")
    )
    cross_tiles = deal_into_tiles(
        tile_input, F.col("is_host"), among_probes=False
    ).drop("is_host")
    boundary_tiles = deal_into_tiles(
        members.filter("NOT is_core").withColumn("other_blocks", F.lit(0)), F.lit(True)
    )
    degrees = map_tiles(
        cross_tiles.union(boundary_tiles.select(cross_tiles.columns)),
        count_tile_links,
        "id long, component long, n_links long",
    )
    return materialize(
        degrees.union(
            members.filter("is_core").selectExpr(
                "id", "component", "all_copies - copies"
            )
        )
    )[0]


def _find_ball_candidates(
    assignments: DataFrame, balls: DataFrame, dimensions: int, descent: DescentSettings
) -> DataFrame:
    """Return (`group`, `id`) pairs for vectors outside a ball that are close enough to link to one of its members.

    An edge between two balls would be found from both sides, so to avoid double counting, a ball member is only
    matched to balls with a smaller `group` than its own (`home`).
    """
    ball_table = balls.select("group", "centre", "radius").toArrow()
    max_angles = ball_table["radius"].to_numpy() + math.acos(descent.threshold)
    min_cosines = np.where(max_angles < math.pi, np.cos(max_angles), -np.inf)
    directions = _centres(ball_table["centre"].combine_chunks(), dimensions)
    balls_bc = assignments.sparkSession.sparkContext.broadcast(
        (ball_table["group"].to_numpy(), directions, min_cosines)
    )

    def find_candidates(batches: Batches) -> Iterator[Columns]:
        (groups, centres, thresholds), step = balls_bc.value, descent.leaf_size
        for block in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            queries = Directions.of(block["vector"], dimensions)
            own_group = block["home"].fill_null(0).to_numpy()[:, None]
            is_unassigned = np.asarray(block["home"].is_null())[:, None]
            for chunk in (
                slice(start, start + step) for start in range(0, len(groups), step)
            ):
                in_range = queries.cosines(centres[chunk]) >= thresholds[chunk]
                row_indices, ball_indices = np.nonzero(
                    in_range & (is_unassigned | (groups[chunk] < own_group))
                )
                if len(row_indices):
                    yield groups[chunk][ball_indices], block["id"].take(row_indices)

    candidates, _ = materialize(
        map_batches(assignments, find_candidates, "group long, id long")
    )
    balls_bc.unpersist()
    return candidates


def _centres(means: pa.ListArray, dimensions: int) -> Directions:
    """Convert means to ball centres. Any direction is valid, so zero or non-finite means fall back to all ones."""
    vectors = Directions.of(means, dimensions).vectors
    vectors[~(np.isfinite(vectors).all(axis=1) & vectors.any(axis=1))] = 1
    return Directions(vectors, np.linalg.norm(vectors, axis=1))
