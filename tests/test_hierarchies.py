"""Tests for hierarchy operators, checked against a naive traversal of parent links."""

import random
from collections import Counter

import pytest

from siltworks.operators.hierarchy import find_roots, roll_up
from siltworks.runtime import create_small_dataframe
from tests.support import assert_rows_equal


def generate_random_parents(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *[0] * 30, *range(60)]) for node in range(60)}


HIERARCHIES = {
    "long chain": {node: node - 1 for node in range(150)},
    "loops with tails": {
        0: 0,
        1: 0,
        2: 3,
        3: 2,
        **{node: node + 1 for node in range(4, 40)},
        40: 28,
    },
    "loop as long as a jump": {node: (node + 1) % 8 for node in range(8)},
    "one parent of a third": generate_random_parents(6),
}
parametrize_hierarchies = pytest.mark.parametrize(
    "parents", HIERARCHIES.values(), ids=HIERARCHIES
)


def get_ancestor_path(parents, node):
    """Return the node followed by its ancestors, stopping before any node repeats."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@parametrize_hierarchies
def test_find_roots_returns_root_or_flags_cycle(spark, parents):
    def get_expected_result(node):
        path = get_ancestor_path(parents, node)
        return (
            (None, None, True)
            if parents[path[-1]] in parents
            else (path[-1], len(path) - 1, False)
        )

    nodes_df = create_small_dataframe(
        spark, parents.items(), "id bigint, parent bigint"
    )
    assert_rows_equal(
        find_roots(nodes_df, "id", "parent"),
        [(node, *get_expected_result(node)) for node in parents],
    )


@parametrize_hierarchies
def test_roll_up_counts_each_node_once_per_ancestor(spark, parents):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(get_ancestor_path(parents, node), node**2 + 1))
    nodes_df = create_small_dataframe(
        spark, parents.items(), "id bigint, parent bigint"
    ).selectExpr("*", "id * id + 1 AS worth")
    assert_rows_equal(roll_up(nodes_df, "id", "parent", ["worth"]), totals.items())
