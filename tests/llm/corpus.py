"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.runtime import create_small_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wä".split()
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "id score predicted size token_ids n_tokens component_id kept group first vector rule host".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 12:30 — we'VE   PAID €4.50, d'accord?! 'tis ''s",
    "cafe\u0301 caf\u00e9 \u0301alone İstanbul ΟΔΟΣ Straße ǅ ×÷ 2² ½",
    "no\u00a0break\u2003em\u0085next\u001cseparator\u200bzero\x00null",
    "漢字とかな 🙂🙂 \U0001f468\u200d\U0001f469 Привет, мир",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> ##ing",
    "a" * 3001 + " " + "!" * 500,
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def build_sentences(rng: random.Random, words: list[str]) -> str:
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def generate_long_text() -> str:
    """Generate a text larger than the chunks a task processes."""
    return " ".join(generate_words(random.Random(0), 3000) * 250)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with the operators' columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}
