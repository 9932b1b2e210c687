"""Tests for mixing sources to meet their target word counts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from siltworks.llm.mixing import (
    Recipe,
    mix_sources,
    named_weights,
    repeating_weights,
    schedule_blocks,
    allocate_budget,
)
from siltworks.runtime import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import assert_rows_equal, collect_rows, session_settings

RECIPE = Recipe(repeating_weights(5, 2, 1), budget=1.5, max_epochs=2, block_size=16)
# In code point order, the sources have weights 5, 2, 1, 5 and 2. The first two and the empty source hit their caps,
# and the other two split the remaining 2,250 - 200 - 400 words in a 1:2 ratio.
SIZES = {"B": 100, "a": 200, "\uff5e": 500, "\U0001f600": 0, None: 700}
TARGETS = {"B": 200, "a": 400, "\uff5e": 550, "\U0001f600": 0, None: 1100}


def corpus():
    rng, rows = random.Random(0), []
    for source, size in SIZES.items():
        boundaries = sorted([0, *(rng.randint(0, size // 2) for _ in range(20)), size])
        rows += [(" w\n" * length, source) for length in np.diff(boundaries)] + [
            (None, source)
        ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def table(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, source string")
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        table(spark, [*corpus(), *corpus()[:5], (None, "no id", "a")]), RECIPE
    )


@pytest.mark.parametrize(
    ("weights", "limits", "budget", "shares"),
    [
        ([5, 2, 1], [10, 30, 100], 60, [10, 30, 20]),
        ([1, 0], [5, 5], 8, [5, 0]),
        ([3, 1], [9, 9], 4, [3, 1]),
    ],
)
def test_redistributes_budget_exceeding_source_limits(weights, limits, budget, shares):
    assert (
        allocate_budget(np.array(weights), np.array(limits), budget).tolist() == shares
    )


def test_each_source_meets_target_and_samples_documents_evenly(mix):
    usage_rows = collect_rows(mix.usage())
    words_by_source = Counter()
    expected = [
        (doc_id, len(split_words(text)), SIZES[source], TARGETS[source])
        for doc_id, text, source in corpus()
    ]
    assert sorted(row[:4] for row in usage_rows) == expected
    for _, doc_size, source_size, target, sampled_words, source in usage_rows:
        words_by_source[source] += sampled_words
        epochs = target / max(source_size, 1)
        assert (
            doc_size * np.floor(epochs) <= sampled_words <= doc_size * np.ceil(epochs)
        )
    assert words_by_source == Counter(TARGETS)


def test_each_slot_contains_one_contiguous_block_from_one_source(mix):
    spans_by_slot = defaultdict(list)
    for slot, *span in sorted(
        collect_rows(mix.spans.select("slot", "slot_offset", "length", "source_no"))
    ):
        spans_by_slot[slot].append(span)
    for spans in spans_by_slot.values():
        offsets, lengths, sources = zip(*spans)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and len(set(sources)) == 1
    block_size_counts = Counter(
        sum(length for _, length, _ in spans) for spans in spans_by_slot.values()
    )
    assert block_size_counts == {16: 139, 200 % 16: 1, 550 % 16: 1, 1100 % 16: 1}


def test_every_schedule_prefix_approximates_source_proportions(spark):
    counts = np.array([3000, 0, 1, 999, 1000])
    _, sources, blocks = np.array(
        sorted(
            collect_rows(
                schedule_blocks(spark, counts).select("slot", "source_no", "block")
            )
        )
    ).T
    for source, count in enumerate(counts):
        assert blocks[sources == source][:count].tolist() == list(range(count))
        expected_cumulative = np.arange(1, len(sources) + 1) * count / counts.sum()
        assert np.abs(np.cumsum(sources == source) - expected_cumulative).max() < 5


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = mix_sources(
            table(spark, corpus()[::-1]).repartition(5), RECIPE
        )
        assert_rows_equal(repartitioned_mix.spans, collect_rows(mix.spans))
    reseeded_mix = mix_sources(
        table(spark, corpus()), Recipe(**vars(RECIPE) | {"seed": 1})
    )
    assert set(collect_rows(reseeded_mix.usage())) != set(collect_rows(mix.usage()))


def test_arrange_repeats_and_interleaves_whole_documents(spark, mix):
    arranged_df = mix.arrange(table(spark, corpus()))
    rows = [row[:3] for row in collect_rows(arranged_df)]
    repeat_counts = {
        doc_id: int(sampled_words / doc_size + 0.5)
        for doc_id, doc_size, _, _, sampled_words, _ in collect_rows(mix.usage())
        if doc_size
    }
    assert arranged_df.columns == table(spark, []).columns
    assert Counter(rows) == Counter(
        {row: repeat_counts.get(row[0], 0) for row in corpus()}
    )
    assert len({source for _, _, source in rows[:30]}) > 2


def test_arrange_keeps_duplicate_ids_adjacent(spark, mix):
    original_rows, duplicated_rows = (
        [row[:3] for row in collect_rows(mix.arrange(table(spark, corpus() * copies)))]
        for copies in (1, 2)
    )
    assert duplicated_rows[::2] == duplicated_rows[1::2] == original_rows


def test_excludes_unweighted_sources_and_handles_empty_input(spark):
    recipe = Recipe(named_weights({"a": 1}))
    usage_df = mix_sources(
        table(spark, [(1, "x y", "a"), (2, "z", "b")]), recipe
    ).usage()
    assert_rows_equal(usage_df, [(1, 2, 2, 2.0, 2, "a"), (2, 1, 1, 0.0, 0, "b")])
    assert_rows_equal(mix_sources(table(spark, []), recipe).usage(), [])
