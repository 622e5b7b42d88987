"""Synthetic text and edge-case data for testing the corpus operators."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at en nd ing wh".split(),
    "de": "sch ei ung ch en er ü ä ge ver keit pf".split(),
    "fr": "é ou eau le re qu è ai ment on eux ç".split(),
}

INTERNAL_COLUMN_NAMES = (
    "fields doc numbers member turn node leader row plan source_key ticket bucket budget line leaf "
    "template language rate mentions digest vector first value kind pattern count"
).split()
"""Names of the temporary columns that the operators use internally."""


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_colliding_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to 'mine' for ``names``, all internal names and a name that needs quoting."""
    extra = [
        name
        for name in (*names, *INTERNAL_COLUMN_NAMES, "a.b c")
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in extra))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    for row in df.collect():
        assert {row[name] for name in (*INTERNAL_COLUMN_NAMES, "a.b c")} == {"mine"}


def column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def reference_components(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    adjacency = defaultdict(set)
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    component_by_node: dict[int, int] = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_by_node:
                component_by_node[node] = start
                frontier += adjacency[node]
    return component_by_node
