"""Tests for near-duplicate document detection, validated against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from siltworks.errors import ConfigurationError
from siltworks.llm import near_duplicates
from siltworks.llm.batches import lists_to_matrix
from siltworks.llm.components import connected_components, local_roots
from siltworks.llm.minhash import Sets, MinHasher, pairwise_hamming_distances
from siltworks.llm.near_duplicates import Similarity, find_near_duplicates
from siltworks.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    generate_long_text,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, session_settings

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split_words(text and text.translate(ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}
    non_empty_ids = [doc_id for doc_id in sets if sets[doc_id]]
    edges = [
        (a, b)
        for a, b in combinations(non_empty_ids, 2)
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in components(sets, edges).items()
    ]


def generate_near_duplicate_texts(rng):
    """Generate duplicates, a long chain, pairs at and just below the threshold, and a cluster that straddles it."""
    chain_words = generate_words(rng, 400)
    prefix = generate_words(rng, 64)
    unique = [f"w{i}" for i in range(400)]
    texts = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [prefix + generate_words(rng, rng.randint(7, 28)) for _ in range(80)]
    texts += [
        unique[:104],
        unique[:79],
        unique[200:304],
        unique[200:278],
        *[generate_words(rng, 30)] * 20,
    ]
    texts += [generate_words(rng, rng.randint(1, 50)) for _ in range(30)]
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        " a B c ",
        "É b c",
        "é b c",
    ]


@pytest.mark.parametrize("as_if_large", [False, True], ids=["small", "large"])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, as_if_large):
    rng = random.Random(as_if_large)
    texts = generate_near_duplicate_texts(rng)
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [*rows[:40], (None, texts[0])]
    similarity, settings = Similarity(), {}
    if as_if_large:
        monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
        similarity = Similarity(block_documents=4, crowded_blocks=2)
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    with session_settings(spark, settings):
        assert_rows_equal(
            find_near_duplicates(documents(spark, rows), similarity),
            brute_force_near_duplicates(rows),
        )


def test_documents_sharing_only_boilerplate_are_pruned_before_tiling(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_deal_into_tiles = near_duplicates.deal_into_tiles
    multi_block_counts = []
    boilerplate = generate_words(rng, 100)
    rows = [
        (doc_id, " ".join(boilerplate + generate_words(rng, 40)))
        for doc_id in range(150)
    ]

    def tiling_spy(members_df, is_probe):
        multi_block_counts.append(members_df.filter("probe_blocks > 1").count())
        return original_deal_into_tiles(members_df, is_probe)

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", tiling_spy)
    result_df = find_near_duplicates(
        documents(spark, rows), Similarity(block_documents=8, crowded_blocks=1)
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(rows))
    assert multi_block_counts == [0]


def test_long_texts_are_compared_without_truncation(spark):
    suffix = " ".join(f"end{i}" for i in range(2000))
    rows = [
        (1, generate_long_text()),
        (2, f"{generate_long_text()} {suffix}"),
        (3, f"{generate_long_text()} the end"),
    ]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)), brute_force_near_duplicates(rows)
    )


def test_lower_threshold_requires_compatible_lsh_bands(spark):
    with pytest.raises(ConfigurationError, match="28.1% of the pairs"):
        Similarity(threshold=0.5)
    # The texts in a pair have 30 shingles each and share 20, giving a Jaccard similarity of exactly 0.5.
    words = [[f"p{pair}w{position}" for position in range(44)] for pair in range(30)]
    rows = [
        (doc_id, " ".join(words[doc_id // 2][10 * (doc_id % 2) :][:34]))
        for doc_id in range(60)
    ]
    result_df = find_near_duplicates(
        documents(spark, rows),
        Similarity(0.5, sketcher=MinHasher(bands=80, band_rows=3)),
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"), [(i, i - i % 2) for i in range(60)]
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (Similarity, {"threshold": 75}),
        (MinHasher, {"bands": 200}),
        (MinHasher, {"bits": 1000}),
    ],
)
def test_invalid_settings_are_rejected_at_construction(kind, settings):
    with pytest.raises(ConfigurationError):
        kind(**settings)


def test_empty_table_has_no_duplicates(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_shingle_set_and_intersection_sizes_are_exact():
    texts = [text or "" for text in generate_near_duplicate_texts(random.Random(2))]
    sets = Sets.of_shingles(pa.array(texts), 5)
    expected = list(map(shingles, texts))
    assert sets.sizes.tolist() == list(map(len, expected))
    overlaps = sets.part(slice(20, 40)).intersection_sizes(sets)
    assert overlaps.tolist() == [
        [len(left & right) for right in expected] for left in expected[20:40]
    ]


@pytest.mark.parametrize(("shared", "own"), [(120, 20), (180, 10), (198, 1)])
def test_sketch_estimates_and_band_collision_rates_match_theory(shared, own):
    hasher = MinHasher()
    similarity = shared / (shared + 2 * own)
    num_pairs = 400
    values = (
        np.random.default_rng(shared)
        .integers(0, 2**63, (num_pairs, shared + 2 * own))
        .astype(np.uint64)
    )
    offsets = np.arange(num_pairs + 1) * (shared + own)
    left, right = (
        hasher.summarize(Sets(side.ravel(), offsets))
        for side in (values[:, own:], values[:, :-own])
    )

    sketches = (
        lists_to_matrix(side.field("sketch"), hasher.bits // 64)
        for side in (left, right)
    )
    estimates = hasher.similarity(np.diag(pairwise_hamming_distances(*sketches)))
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() == pytest.approx(hasher.standard_error(similarity), rel=0.15)
    bands = [
        lists_to_matrix(side.field("bands"), hasher.bands) for side in (left, right)
    ]
    assert (bands[0] == bands[1]).mean() == pytest.approx(
        similarity**hasher.band_rows, abs=0.02
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(100), 100)
    edges = [*pairwise(nodes[:60]), *((nodes[60], leaf) for leaf in nodes[60:90])]
    expected = components(range(100), edges)
    assert local_roots(100, *np.array(edges).T).tolist() == list(expected.values())
    result_df = connected_components(
        create_small_dataframe(spark, edges, "one long, other long")
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )
