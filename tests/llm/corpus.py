"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "node other component leader identity _identity copy found content removed start end score scan result "
    "n_tokens piece bucket rank block host path rule length toxic _salt odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Straße, ÀÉÎÕÜ. µª camelCase x×y",
    "It's 1234 o'clock, isn't it?! WE'LL see...",
    "ΟΔΟΣ İstanbul ǅ ß ſ K J\u030c e\u0301 \u0301a",
    "日本語のテキスト 👩‍👩‍👧 \U0001fae8",
    "no\u00a0break\u2028line\x85next\x1cfile\x00zero\u200bwide\ufeff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfghklmnprstvzaeiou", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"changed{rng.getrandbits(32)}"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def load_sample_texts(sample_data) -> dict[int, str]:
    table = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def compute_component_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
