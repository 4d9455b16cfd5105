"""Helpers for building small synthetic text datasets in tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.sources.tables import create_dataframe

# Synthetic edge cases covering nulls, whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 --- !!!",
    "ÄÖÜ İstanbul ǅ ß ﬁ e\u0301 \u00a0x\u2028 y\u3000 z",
    "😀😀 𝔘𝔫𝔦 日本語のテキスト\x00nul",
    "  two  spaces \n\n it's  they'll,  a.b <|endoftext|> \n <s> ▁mark ",
]
# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "node",
    "doc",
    "_doc",
    "_lines",
    "_salt",
    "_item",
    "_tags",
    "_url",
    "root",
    "a.b`c",
]


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def mutate_words(rng: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` as map columns, which cannot be hashed or sorted."""
    return df.withColumns(
        {name: F.create_map(F.lit("kept"), F.lit(name)) for name in COLLIDING_COLUMNS}
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert all(
        row[name] == {"kept": name} for row in rows for name in COLLIDING_COLUMNS
    )


def brute_force_components(items: list, is_linked) -> list[int]:
    """Label each item with the lowest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            if labels[j] != labels[i] and is_linked(items[j], item):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels
