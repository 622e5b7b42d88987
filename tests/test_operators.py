"""Tests for the generic operators against brute-force references and under key skew."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import combinations, pairwise
from statistics import median_low

import numpy
import pytest
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import ratio
from stallbook.operators.components import connected_components
from stallbook.operators.cooccurrence import find_cooccurring_items
from stallbook.operators.dedup import first_per_key
from stallbook.operators.joins import lookup, semi_join, make_key_filter, anti_join
from stallbook.operators.ranking import (
    lower_median,
    with_descending_rank,
    with_surrogate_keys,
)
from stallbook.operators.sets import diff_rows, compare_counts
from stallbook.session import create_local_df
from tests.support import (
    LARGE_SCALE_SETTINGS,
    bag,
    physical_plan,
    collect_rows,
    settings,
)


def reference_components(edges):
    neighbours = defaultdict(set)
    for left, right in edges:
        if left != right:
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_by_node = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_by_node:
                component_by_node[node] = start
                frontier += neighbours[node]
    return component_by_node


@pytest.mark.parametrize("scale", [2, 3, 4])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, scale):
    rng = random.Random(scale)
    cases = [("2.01", 2), ("-2.01", 2), ("2.01", -2), ("20101", 20001), ("202", 201)]
    cases += [("100499999999999.99", 10**14), ("99999999999999.98", 3)]
    cases += [
        (f"{rng.randint(-9999, 9999)}e-2", rng.randint(1, 400)) for _ in range(500)
    ]
    pairs = [(Decimal(num), denom) for num, denom in cases]
    with localcontext(prec=60):
        quantum = Decimal(1).scaleb(-scale)
        expected = [
            ((num / denom).quantize(quantum, ROUND_HALF_UP),) for num, denom in pairs
        ]

    df = create_local_df(
        spark, [*pairs, (Decimal(1), 0)], "top decimal(18,2), bottom bigint"
    )
    assert collect_rows(df.selectExpr(ratio("top", "bottom", scale=scale))) == [
        *expected,
        (None,),
    ]


def test_first_per_key_keeps_smallest_row_with_nulls_last(spark):
    rows = [
        (1, None, 0),
        (1, "b", 1),
        (1, "a", None),
        (1, "a", 9),
        (2, None, None),
        (None, "z", 1),
    ]
    df = create_local_df(spark, rows, "id int, name string, size int").repartition(3)

    assert bag(first_per_key(df, ["id"], count_as="copies")) == Counter(
        [(1, "a", 9, 4), (2, None, None, 1), (None, "z", 1, 1)]
    )
    assert (1, None, 0) in collect_rows(
        first_per_key(df, ["id"], order_by=["size + 0"])
    )
    assert (1, None, 0) in collect_rows(first_per_key(df, ["id"], order_by=["size"]))


def test_null_join_keys_never_match(spark):
    left = create_local_df(
        spark, [("x", 1), ("y", 2), ("z", None)], "name string, id int"
    )
    right = create_local_df(spark, [(1,), (1,), (None,)], "id int")

    assert collect_rows(semi_join(left, right, "id")) == [("x", 1)]
    assert bag(anti_join(left, right, "id")) == Counter([("y", 2), ("z", None)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_skewed_partition_when_parent_is_too_large_to_broadcast(
    spark, how
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        skewed_df = spark.range(0, 150_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id % 5000) AS parent", "md5(STRING(id)) AS payload"
        )
        duplicates_df = spark.range(10_000).selectExpr("id % 5000 AS parent", "id")
        parent_df = first_per_key(duplicates_df, ["parent"])
        partition_counts = (
            lookup(skewed_df, parent_df, "parent", how=how)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("payload"))
        )
        partition_sizes = [partition.rows for partition in partition_counts.collect()]

    assert "skew=true" in physical_plan(partition_counts)
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 15_000


@pytest.mark.parametrize("unique", [False, True])
def test_semi_join_deduplicates_keys_unless_declared_unique(spark, unique):
    with settings(spark, LARGE_SCALE_SETTINGS):
        duplicate_keys = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
        matched_df = semi_join(spark.range(9), duplicate_keys, "id", unique=unique)
        assert sorted(collect_rows(matched_df)) == [
            (0,),
            (1,),
            (2,),
            (4,),
            (5,),
            (7,),
            (8,),
        ]

    assert ("HashAggregate" in physical_plan(matched_df)) != unique


@pytest.mark.parametrize("batch_rows", [0, 3, 5_000])
def test_key_filter_keeps_matching_rows_for_any_batch_size(spark, batch_rows):
    batch_df = spark.range(batch_rows).selectExpr("nullif(2 * id, 2) AS id")
    filtered_df = make_key_filter(batch_df)(spark.range(9), "id")
    assert sorted(collect_rows(filtered_df)) == [
        (n,) for n in (0, 4, 6, 8) if n < 2 * batch_rows
    ]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    names = spark.range(50_000).selectExpr("md5(STRING(id)) AS name")
    baseline, repartitioned = (
        dict(
            collect_rows(
                with_surrogate_keys(
                    names.repartition(num_partitions), "name", "key", above=70
                )
            )
        )
        for num_partitions in (1, 7)
    )
    assert baseline == repartitioned and len(baseline) == 50_000 and min(baseline) > 70


def test_ranks_and_medians_are_exact(spark):
    rng = random.Random(3)
    spreads = {"ties": 3, "close": 500, "wide": 10**15}
    rows = [
        (
            group,
            Decimal(rng.randint(-spread, spread) + 10**6 * (group == "close")).scaleb(
                -2
            ),
        )
        for size, (group, spread) in enumerate(spreads.items(), start=200)
        for _ in range(size)
    ]
    rows.append(("alone", Decimal(0)))
    df = create_local_df(spark, rows, "name string, amount decimal(18,2)")

    assert bag(with_descending_rank(df, "amount", "place")) == Counter(
        (name, amount, 1 + sum(other > amount for _, other in rows))
        for name, amount in rows
    )
    assert dict(collect_rows(lower_median(df, "amount", ["name"]))) == {
        group: median_low(amount for name, amount in rows if name == group)
        for group in [*spreads, "alone"]
    }


def test_median_distributes_sort_for_skewed_group_with_narrow_range(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        points = spark.range(100_001).selectExpr(
            "'hot' AS place", "-23.55D + id / 1e12 AS lat"
        )
        medians = lower_median(points, "lat", ["place"])
        assert collect_rows(medians) == [("hot", -23.55 + 50_000 / 1e12)]

    band_counts = spark.read.parquet(*medians.inputFiles()).groupBy("band").count()
    assert max(size for _, size in collect_rows(band_counts)) < 10_000


def test_snapshot_diff_detects_inserts_updates_and_deletes(spark):
    ddl = "id int, name string"
    before = create_local_df(spark, [(1, None), (2, "a"), (3, "b"), (4, None)], ddl)
    after = create_local_df(spark, [(1, None), (2, None), (4, "c"), (5, "d")], ddl)

    changes = dict(
        collect_rows(diff_rows(before, after, ["id"]).select("id", "change"))
    )
    assert changes == {2: "update", 3: "delete", 4: "update", 5: "insert"}
    assert collect_rows(compare_counts(before, after)) == [(4, 4, 3)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = list(pairwise(range(300))) + list(
        pairwise(rng.sample(range(1000, 1200), 200))
    )
    edges += [(2500, spoke) for spoke in range(2000, 3000)]
    edges += [(rng.randint(4000, 4400), rng.randint(4000, 4400)) for _ in range(250)]
    edges += [(9000, 9000), (1, 0), (1, 0)]

    components = connected_components(create_local_df(spark, edges, "a int, b int"))
    assert bag(components) == Counter(reference_components(edges).items())


@pytest.mark.parametrize("largest_listed", [2, 4, 64])
def test_cooccurrence_matches_brute_force_pair_counts(spark, largest_listed):
    rng = random.Random(largest_listed)
    # Basket IDs deliberately overlap with item IDs; the operator must not conflate them.
    baskets = [rng.sample(range(120), rng.choice([1, 2, 3, 4])) for _ in range(150)]
    baskets += [[0, *rng.sample(range(120), 2)] for _ in range(60)]
    baskets += [list(range(start, start + 30)) for start in (10, 20, 25, 200, 200)]
    basket_items = [
        (str(i), str(item)) for i, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(
        pair
        for items in baskets
        for pair in combinations(sorted(set(map(str, items))), 2)
    )
    edges = [pair for pair, count in pair_counts.items() if count >= 2]

    df = create_local_df(
        spark, basket_items + basket_items[:40], "basket string, item string"
    )
    result = find_cooccurring_items(df, largest_listed)
    assert dict(collect_rows(result.counts)) == Counter(
        item for pair in edges for item in pair
    )
    assert reference_components(
        collect_rows(result.spanning_pairs)
    ) == reference_components(edges)


def test_cooccurrence_counts_large_baskets_without_enumerating_pairs(spark):
    basket_items = spark.range(200_000).selectExpr(
        "STRING(id % 2) AS basket", "STRING(id DIV 2) AS item"
    )
    result = find_cooccurring_items(basket_items)

    assert collect_rows(result.counts.groupBy("links").count()) == [(99_999, 100_000)]
    assert result.spanning_pairs.count() <= 100_000


@pytest.mark.parametrize(
    ("orders", "products", "share"),
    [(150, 200, 1), (500, 1_000, 1), (150, 900, 0.1), (300, 600, 0.8)],
)
def test_cooccurrence_handles_identical_and_overlapping_bulk_orders(
    spark, orders, products, share
):
    incidence = numpy.random.default_rng(orders).random((orders, products)) < share
    pair_counts = incidence.T.astype(float) @ incidence
    numpy.fill_diagonal(pair_counts, 0)
    expected = {
        str(item): degree
        for item, degree in enumerate((pair_counts >= 2).sum(axis=1))
        if degree
    }

    basket_items = numpy.argwhere(incidence).astype(str).tolist()
    result = find_cooccurring_items(
        create_local_df(spark, basket_items, "basket string, item string")
    )
    assert dict(collect_rows(result.counts)) == expected
