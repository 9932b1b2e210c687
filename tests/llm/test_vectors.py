"""Tests for near-duplicate embeddings and top-k search, validated against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siltworks.llm.embedding_duplicates import find_similar_embeddings
from siltworks.llm.neighbour_descent import DescentSettings, build_graph
from siltworks.llm.vector_search import (
    MAX_SCORE,
    ApproximationFile,
    QuantizationGrid,
    ShardSearch,
    quantize,
)
from siltworks.llm.vectors import Directions
from siltworks.runtime import create_small_dataframe
from tests.llm.corpus import components, with_conflicting_columns
from tests.support import assert_rows_equal, get_query_plan, collect_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, embedding array<float>"
        ).coalesce(2)
    )


def generate_clustered_vectors(cluster_sizes, cluster_std, dimensions=24, seed=0):
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        rng.normal(size=(len(cluster_sizes), dimensions)), cluster_sizes, axis=0
    )
    return (centres + cluster_std * rng.normal(size=centres.shape)).astype(np.float32)


def compute_exact_adjacency(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def generate_pairs_with_similarity(cosines, seed=0):
    planes = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(cosines), 24, 2))
    )[0]
    angles = np.arccos(cosines)[:, None]
    return (
        planes[:, :, 0],
        np.cos(angles) * planes[:, :, 0] + np.sin(angles) * planes[:, :, 1],
    )


def brute_force_near_duplicates(vectors):
    adjacency = compute_exact_adjacency(vectors)
    roots = components(range(len(vectors)), zip(*np.triu(adjacency).nonzero()))
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root, 1.0)
        for vec_id, root in roots.items()
    ]


def test_link_counts_and_components_match_brute_force(spark):
    angles = np.linspace(0, 3, 9)
    chain = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)]
    ).astype(np.float32)
    dense_clusters = [
        generate_clustered_vectors([100], 0.05),
        generate_clustered_vectors([50], 0.01, seed=1),
    ]
    distinct = np.vstack(
        [
            generate_clustered_vectors([90, 12, 5, 2, 2, *[1] * 80], 0.3),
            chain,
            *dense_clusters,
        ]
    )
    vectors = np.vstack(
        [distinct, distinct[[0, 0, 0, 95, 150]], 2 * distinct[[1, 160]]]
    )
    adjacency = compute_exact_adjacency(vectors)
    invalid_rows = list(
        enumerate([*INVALID_VECTORS, [], [0.0, 0.0], [0.0, 0.0]], start=1000)
    )
    rows = [
        (vec_id, np.trim_zeros(vector, "b").tolist())
        for vec_id, vector in enumerate(vectors)
    ]
    roots = components(range(len(vectors)), zip(*adjacency.nonzero()))
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root, 1.0)
        for vec_id, root in roots.items()
    ]

    embeddings_df = embeddings(
        spark, [*rows, *rows[:3], *invalid_rows, (None, rows[0][1])]
    )
    result_df = find_similar_embeddings(
        embeddings_df,
        DescentSettings(neighbours=4, max_neighbours=32, leaf_size=40, trees=24),
    )
    assert adjacency.sum(axis=1).max() > 32
    assert_rows_equal(
        result_df,
        expected + [(vec_id, 0, vec_id, True, 1.0) for vec_id, _ in invalid_rows],
    )


def test_dense_clusters_are_linked_to_vectors_in_other_leaves(spark):
    first, second = generate_pairs_with_similarity([0.92, 0.92, 0.92, 0.9, 0.91, 0.9])
    centres = np.repeat(np.vstack([first, second[:4]]), 40, axis=0)
    clusters = centres + 0.002 * np.random.default_rng(1).normal(size=centres.shape)
    vectors = np.vstack(
        [
            clusters,
            clusters[[0, 0, 250]],
            second[4:],
            generate_clustered_vectors([1] * 2000, 0, seed=2),
        ]
    ).astype(np.float32)

    settings = DescentSettings(
        neighbours=4, max_neighbours=16, leaf_size=24, trees=3, max_attempts=1
    )
    result_df = find_similar_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), settings
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(vectors))


def test_recall_audit_counts_links_beyond_max_neighbours(spark):
    points_df = create_small_dataframe(
        spark,
        enumerate(generate_clustered_vectors([33], 0.01).tolist()),
        "id long, vector array<float>",
    )
    graph = build_graph(
        points_df,
        24,
        DescentSettings(max_neighbours=16, max_iterations=0, max_attempts=1),
    )
    assert graph.recall == 0.5


@pytest.mark.parametrize(
    ("sizes", "trees"),
    [([1000], 3), ([10] * 100, 6)],
    ids=["one_dense_group", "many_small_groups"],
)
def test_recall_audit_detects_missed_pairs_despite_near_duplicate_clusters(
    spark, sizes, trees
):
    pairs = generate_pairs_with_similarity(np.linspace(0.901, 0.95, 15), seed=3)
    vectors = np.vstack(
        [
            generate_clustered_vectors(sizes, 0.01),
            *pairs,
            generate_clustered_vectors([1] * 1970, 0, seed=2),
        ]
    ).astype(np.float32)

    settings = DescentSettings(
        neighbours=4,
        max_neighbours=16,
        trees=trees,
        leaf_size=40,
        max_iterations=0,
        audit_size=400,
    )
    result_df = find_similar_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), settings
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(vectors))


def test_pairs_within_quantization_error_of_threshold_use_exact_similarity(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.normal(size=(60, 24, 2)))[0]
    angles = np.arccos(0.9 + np.linspace(-3e-5, 3e-5, 60))[:, None]
    rotated = np.cos(angles) * planes[:, :, 0] + np.sin(angles) * planes[:, :, 1]
    vectors = np.vstack([planes[:, :, 0], rotated]).astype(np.float32)
    link_counts = compute_exact_adjacency(vectors).sum(axis=1)

    result_df = find_similar_embeddings(embeddings(spark, enumerate(vectors.tolist())))
    assert link_counts.sum() == 60
    assert_rows_equal(result_df.select("vec_id", "n_links"), enumerate(link_counts))


def test_single_borderline_pair_is_linked(spark):
    result_df = find_similar_embeddings(
        embeddings(spark, [(1, [1.0, 0.0]), (2, [0.9, 0.4358])])
    )
    assert_rows_equal(result_df, [(1, 1, 1, True, 1.0), (2, 1, 1, False, 1.0)])


@pytest.mark.parametrize("dimensions", [1, 3, 64, 4096, 70_000])
def test_quantization_error_is_within_reported_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    worst_case_vector = np.append(127, np.full(dimensions - 1, 0.499))
    vectors = [
        *rng.normal(size=(10, dimensions)),
        *rng.standard_cauchy((10, dimensions)),
        worst_case_vector,
    ]
    exact = Directions.of(pa.array(vectors), dimensions)
    quantized = Directions.of_codes(exact.codes(), dimensions)
    assert (
        np.arccos(np.diag(exact.cosines(quantized)).clip(-1, 1))
        <= quantized.rounding_angles()
    ).all()


def test_descent_improves_recall_and_failed_audit_adds_trees(spark):
    vectors = generate_clustered_vectors([20] * 30, 0.28)
    points_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id long, vector array<float>"
    ).coalesce(2)

    def measure_recall(**settings):
        graph = build_graph(
            points_df, 24, DescentSettings(trees=2, leaf_size=12, **settings)
        )
        return (
            graph.recall,
            collect_rows(graph.lists.agg(F.sum("links")))[0][0]
            / compute_exact_adjacency(vectors).sum(),
        )

    baseline = measure_recall(max_iterations=0, max_attempts=1)
    refined = measure_recall(max_iterations=4, max_attempts=1)
    assert baseline[1] < 0.7 and refined[1] > 0.9
    assert baseline[0] == pytest.approx(baseline[1], abs=0.05)
    assert measure_recall(max_iterations=0, max_attempts=3)[1] > 0.9


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0]), (2, None)]], ids=["empty", "one_usable"]
)
def test_fewer_than_two_valid_vectors_produce_no_links(spark, rows):
    assert_rows_equal(
        find_similar_embeddings(embeddings(spark, rows)),
        [(vec_id, 0, vec_id, True, 1.0) for vec_id, _ in rows],
    )


def search(spark, rows, k, **options):
    vectors_df = embeddings(spark, rows).withColumn(
        "embedding", quantize(F.col("embedding"), 256)
    )
    return ApproximationFile.build(vectors_df, bits=3).search(
        vectors_df.filter("vec_id % 5 = 0"), k, **options
    )


@pytest.mark.parametrize(("k", "block_rows"), [(5, 16_384), (5, 20), (500, 64)])
def test_top_k_matches_brute_force(spark, k, block_rows):
    valid_vectors = [
        *generate_clustered_vectors([30, *[1] * 100], 0.01, 6).tolist(),
        *[[0.5, -0.25]] * 12,
        [],
        [0.0] * 6,
        [4e6] * 6,
        [2.0**40],
    ]
    rows = list(enumerate(valid_vectors, start=-20))
    quantized = {
        vec_id: [math.floor(256 * value) for value in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        dot_products = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
        }
        scores = {
            vec_id: max(min(product, MAX_SCORE), -MAX_SCORE)
            for vec_id, product in dot_products.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]

    edge_case_rows = [
        *zip(range(1000, 2000, 5), INVALID_VECTORS),
        (None, [1.0]),
        *rows[:7],
    ]
    result_df = search(
        spark, rows + edge_case_rows, k, skip_own_id=True, block_rows=block_rows
    )
    assert_rows_equal(result_df, expected)
    assert "Join" not in get_query_plan(result_df)


def test_search_without_candidates_returns_no_rows(spark):
    assert_rows_equal(search(spark, [], 5), [])
    assert_rows_equal(search(spark, [(0, [1.0])], 5, skip_own_id=True), [])


@pytest.mark.parametrize(
    ("vector", "score"), [([], 0), ([3e38, -3e38], MAX_SCORE)], ids=["empty", "huge"]
)
def test_extreme_vector_matches_itself(spark, vector, score):
    assert_rows_equal(search(spark, [(0, vector)], 5), [(0, 1, 0, score)])


def test_score_bounds_prune_most_exact_vector_reads():
    vectors = np.floor(32 * generate_clustered_vectors([1] * 5000, 0, 32)).astype(
        np.int64
    )
    bin_edges = np.quantile(vectors, np.linspace(0, 1, 129), axis=0, method="lower").T
    shard = ShardSearch(
        QuantizationGrid(bin_edges),
        np.arange(5000),
        QuantizationGrid(bin_edges).cells(vectors),
        vectors,
    )
    hits = shard.top(np.arange(20), vectors[:20], 5, skip_own_id=False)
    assert (
        hits[:, 2].tolist()
        == np.sort(vectors[:20] @ vectors.T)[:, :-6:-1].ravel().tolist()
    )
    assert shard.exact_reads < 0.01 * 20 * 5000
