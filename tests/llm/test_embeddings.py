"""Tests for near-duplicate vector clustering against a brute-force cosine similarity matrix."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.embeddings import find_near_duplicate_vectors
from stallbook.llm.pivots import (
    MAX_BLOCK_ROWS,
    ROWS_PER_BATCH,
    PivotIndex,
    SimilarityThreshold,
)
from stallbook.session import create_local_df
from tests.llm.corpus import reference_components, with_colliding_columns
from tests.support import bag, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosine):
    vectors, noise = unit(vectors), rng.standard_normal(vectors.shape)
    noise = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


@pytest.fixture(scope="module")
def matrix():
    """Return chains of similar vectors, pairs just below the threshold and one large cluster."""
    rng = np.random.default_rng(1)
    anchors = rng.standard_normal((150, 32))
    neighbours = vectors_at_cosine(rng, anchors[:100], 0.905)
    cluster = vectors_at_cosine(rng, np.repeat(anchors[:1], 200, axis=0), 0.99)
    others = [
        vectors_at_cosine(rng, neighbours, 0.93) * 7,
        vectors_at_cosine(rng, anchors[100:], 0.8999),
    ]
    return rng.permutation(
        np.vstack([anchors, neighbours, cluster, cluster[:20], *others])
    )


def describe_vectors(index, vectors, field_name):
    return index.describe(pa.array(vectors.tolist())).field(field_name).to_pylist()


def expected_rows(adjacency):
    np.fill_diagonal(adjacency, False)
    component_ids = reference_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, row.sum(), component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]


@pytest.mark.parametrize("sublists, block_rows", [(1, 512), (3, 40)])
def test_links_each_similar_candidate_pair_once(spark, matrix, sublists, block_rows):
    index = PivotIndex(64, sublists, prefix=6, min_shared=3, block_rows=block_rows)
    has_pivot = np.zeros((len(matrix), index.pivots))
    nearest = np.array(describe_vectors(index, matrix, "nearest"))
    np.put_along_axis(has_pivot, nearest, 1, axis=1)
    adjacency = (has_pivot @ has_pivot.T >= 3) & (unit(matrix) @ unit(matrix).T >= 0.9)

    vectors_df = create_local_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    assert sorted(
        collect_rows(find_near_duplicate_vectors(vectors_df, index=index))
    ) == expected_rows(adjacency)


@pytest.mark.parametrize("blocks", [1, 2])
def test_large_tile_links_each_pair_once(blocks):
    rng = np.random.default_rng(4)
    index = PivotIndex(64, prefix=3)
    nodes = np.arange(2 * ROWS_PER_BATCH + 300)
    vectors = vectors_at_cosine(rng, np.ones((len(nodes), 32)), 0.92)
    constant_columns = dict(
        pivot=0, sublist=0, low_block=0, high_block=blocks - 1, nearest=[2, 0, 1]
    )
    tile = pa.table(
        {name: [value] * len(nodes) for name, value in constant_columns.items()}
        | dict(
            node=nodes,
            block=nodes % blocks,
            copies=nodes % 3 + 1,
            vector=vectors.tolist(),
        )
        | dict(sides=describe_vectors(index, vectors, "sides"))
    )
    is_candidate = (
        nodes[:, None] != nodes if blocks == 1 else nodes[:, None] % 2 != nodes % 2
    )
    adjacency = is_candidate & (vectors @ vectors.T >= 0.9)
    threshold = SimilarityThreshold.at(0.9)
    result = index.link_tile(
        index.shortlist_tile(tile, threshold), threshold
    ).to_pydict()

    link_counts = np.bincount(result["node"], result["links"], len(nodes))
    assert (
        link_counts.any()
        and link_counts.tolist() == (adjacency @ (nodes % 3 + 1)).tolist()
    )
    assert reference_components(
        nodes, zip(result["node"], result["root"])
    ) == reference_components(nodes, np.argwhere(adjacency).tolist())


@pytest.mark.parametrize("table_rows", [10**5, 10**6, 8 * 10**6])
def test_average_posting_list_needs_no_replication_up_to_millions_of_vectors(
    table_rows,
):
    index = PivotIndex.sized_for(table_rows)
    assert index.sublists == 1
    assert (
        table_rows * index.prefix / index.pivots <= index.block_rows <= MAX_BLOCK_ROWS
    )


def test_default_index_has_high_recall_and_no_false_positives(spark, matrix):
    expected = expected_rows(unit(matrix) @ unit(matrix).T >= 0.9)
    vectors_df = create_local_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    actual = sorted(collect_rows(find_near_duplicate_vectors(vectors_df)))

    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert (
        np.mean(
            [
                actual_row == expected_row
                for actual_row, expected_row in zip(actual, expected)
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("table_rows", [500, 50_000, 10**9])
@pytest.mark.parametrize("length", [64, 384])
def test_recall_at_threshold_holds_across_table_sizes(table_rows, length):
    rng = np.random.default_rng(2)
    index = PivotIndex.sized_for(table_rows)
    vectors = rng.standard_normal((1_000, length))
    left, right = (
        describe_vectors(index, batch, "nearest")
        for batch in (vectors, vectors_at_cosine(rng, vectors, 0.9))
    )
    assert (
        np.mean([len({*a} & {*b}) >= index.min_shared for a, b in zip(left, right)])
        > 0.95
    )


@pytest.mark.parametrize("wanted, unrelated", [(0.7, 0.0), (0.9, 0.4), (1.0, 0.9)])
def test_hyperplane_filter_rejects_unrelated_vectors_and_keeps_similar_ones(
    wanted, unrelated
):
    rng = np.random.default_rng(3)
    index = PivotIndex(64)
    vectors = rng.standard_normal((5_000, 64))

    def compute_pass_rate(cosine):
        signatures = (
            describe_vectors(index, batch, "sides")
            for batch in (vectors, vectors_at_cosine(rng, vectors, cosine))
        )
        hamming_distances = [
            (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
            for a, b in zip(*signatures)
        ]
        return np.mean(
            np.array(hamming_distances) <= SimilarityThreshold.at(wanted).planes
        )

    assert compute_pass_rate(wanted) == 1 and compute_pass_rate(unrelated) < 0.01


def test_handles_edge_case_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, start=100))
    rows += [
        (5, [3.0, 4.0]),
        (5, [3.0, 4.0]),
        (None, [3e300, 4e300]),
        (6, [3e-310, 4e-310]),
    ]
    rows += [(1, [3.0, 4.0, 0.0]), (None, [-3.0, -4.0])]
    result_df = find_near_duplicate_vectors(
        with_colliding_columns(create_local_df(spark, rows, VECTOR_SCHEMA), "n_links")
    )

    assert bag(result_df) == Counter(
        [(n, 0, n, True) for n in range(100, 112)]
        + [(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (6, 3, 5, False)]
        + [(1, 0, 1, True), (None, 0, None, True)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
