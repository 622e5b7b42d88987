"""Tests for source mixing against a reference that sorts each source by its sampling key."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stallbook.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from stallbook.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import bag, collect_rows

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"
BUDGETS = (0.1, 0.5, 1.0)


@pytest.fixture(scope="module")
def mixes(spark):
    """Return the mix for each budget. One source is large enough to need boundary bucket refinement."""
    rng = random.Random(1)
    sources = ["big"] * 30_000 + ["medium"] * 9_000 + ["small"] * 4_000 + [None] * 100
    rows = [(n, source, rng.choice([0, 5, 20, 90])) for n, source in enumerate(sources)]
    docs = create_local_df(spark, rows, DOCUMENT_SIZE_SCHEMA).repartition(3)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)), F.col("size"), BUDGETS)
    docs = docs.withColumn("lot", mix.ticket)
    return {budget: mix.with_copies(docs, budget).collect() for budget in BUDGETS}


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs = create_texts_df(spark, [None, "", " \t\n", "a\xa0b  c\x0bd\x0ce\r"])
    assert collect_rows(docs.select(word_count())) == [(0,), (0,), (0,), (4,)]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = [("b",), (None,), ("B",), ("😀",), ("～",), ("",), ("b",)]
    weights_df = assign_cyclic_weights(
        create_local_df(spark, sources, "source string"), (1, 2, 3)
    )
    assert dict(collect_rows(weights_df)) == {
        "": 1,
        "B": 2,
        "b": 3,
        "～": 1,
        "😀": 2,
        None: 3,
    }


@pytest.mark.parametrize("budget", BUDGETS)
def test_redistributes_shortfall_from_capped_sources(mixes, budget):
    weights, sizes, capped = {"big": 1, "medium": 2, "small": 3, None: 1}, Counter(), {}
    for row in mixes[budget]:
        sizes[row.source] += row.size
    for _ in weights:
        remaining_budget = budget * sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {
            name: remaining_budget * weight / uncapped_weight
            for name, weight in weights.items()
        } | capped
        capped |= {
            name: 3 * sizes[name] for name in weights if targets[name] > 3 * sizes[name]
        }

    assert capped and {row.source: row.source_size for row in mixes[budget]} == sizes
    assert {row.source: row.target for row in mixes[budget]} == pytest.approx(targets)


@pytest.mark.parametrize("budget", BUDGETS)
def test_each_source_threshold_yields_size_closest_to_target(mixes, budget):
    for source in {row.source for row in mixes[budget]}:
        rows = sorted(
            (row for row in mixes[budget] if row.source == source), key=lambda r: r.lot
        )
        target, copies = round(rows[0].target), [row.copies for row in rows]
        cumulative_sizes = accumulate([row.size for row in rows] * 3, initial=0)

        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            copies[-1] + 1, 3
        )
        abs_error = abs(sum(row.size * row.copies for row in rows) - target)
        assert abs_error == min(abs(size - target) for size in cumulative_sizes)


def test_smaller_budget_samples_are_subsets_of_larger_ones(mixes):
    small, medium, large = (
        {row.doc_id: row.copies for row in mixes[b]} for b in BUDGETS
    )
    assert all(small[doc_id] <= medium[doc_id] <= large[doc_id] for doc_id in small)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", None),
        (2, "blank", 0),
        (3, "unweighted", 20),
    ]
    docs = with_colliding_columns(
        create_local_df(spark, rows, DOCUMENT_SIZE_SCHEMA), "copies", "target"
    )
    weights_df = create_local_df(
        spark, [("a", 1.0), ("blank", 5.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    mix = plan_mix(docs, weights_df, F.col("size"))
    sampled_df = mix.take(docs)

    assert bag(sampled_df.select("doc_id", "source", "size")) == Counter(rows[:3] * 2)
    assert sampled_df.columns == docs.columns and sampled_df.first().copies == "mine"
    assert_colliding_columns_preserved(sampled_df)
    assert bag(
        mix.with_copies(docs).select("source", "target", "copies").distinct()
    ) == Counter([("a", 40.0, 2), ("blank", 0.0, 0), ("unweighted", 0.0, 0)])


def test_empty_input_returns_empty_mix(spark):
    docs = create_local_df(spark, [], DOCUMENT_SIZE_SCHEMA)
    assert (
        plan_mix(docs, assign_cyclic_weights(docs, (1,)), F.col("size"))
        .take(docs)
        .collect()
        == []
    )
