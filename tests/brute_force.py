"""Pure-Python reference implementation of the SCD versioning rules, with a random change generator."""

import random
from collections.abc import Iterable
from itertools import groupby, pairwise

from siltworks.operators.scd import Versioning

CHANGE_SCHEMA = "id bigint, name string, amount int, seq bigint"
VERSIONING = Versioning(("id",), "seq")

Change = tuple[int | None, str | None, int | None, int | None]


def generate_random_changes(
    rng: random.Random, count: int = 150, keys: int = 25
) -> list[Change]:
    """Generate change records with many ties, duplicates and nulls. About a third are skewed to key 0."""

    def generate_change() -> Change:
        key = 0 if rng.random() < 1 / 3 else rng.choice([None, *range(1, keys)])
        name = rng.choice([None, "", "a", "B", "é"])
        amount = rng.choice([None, -1, 1])
        return key, name, amount, rng.choice([None, None, *range(40)])

    return [generate_change() for _ in range(count)]


def history(changes: Iterable[Change]) -> list[tuple]:
    """Return the SCD Type 2 history: each version followed by its start and end sequence values."""
    sorted_changes = sorted(
        (row for row in changes if row[-1] is not None),
        key=lambda row: _rank(row[0], row[-1], *row[1:-1]),
    )
    deduplicated = {(row[0], row[-1]): row for row in sorted_changes}.values()
    return [
        (*version, version[-1], next_version and next_version[-1])
        for _, versions in groupby(deduplicated, key=lambda row: row[0])
        for version, next_version in pairwise([*versions, None])
    ]


def current_state(changes: Iterable[Change]) -> list[Change]:
    return [version[:-2] for version in history(changes) if version[-1] is None]


def _rank(*values: object) -> list[tuple]:
    return [(value is not None, value) for value in values]
