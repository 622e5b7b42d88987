"""Test SimHash grouping and anchor search against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from stallbook.llm.covering import HammingCode, find_hamming_pairs
from stallbook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from stallbook.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_text,
    reference_components,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import bag, physical_plan, collect_rows, settings

EDGE_CASE_ROWS = [
    (7, "a b c"),
    (7, "a b c"),
    (7, "x y z"),
    (None, "A  B\tC"),
    (None, "alone"),
    (9, None),
]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


@pytest.mark.parametrize(
    "check_bits, free_bits, max_distance",
    [
        (3, 0, 3),
        (4, 0, 2),
        (5, 0, 2),
        (5, 0, 0),
        (6, 0, 2),
        (3, 9, 3),
        (5, 8, 2),
        (5, 32, 1),
    ],
)
def test_finds_each_pair_within_max_distance_once(
    spark, check_bits, free_bits, max_distance
):
    rng = random.Random(check_bits)
    fingerprints = [0, 2**64 - 1, 2**63] + [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(map(signed, fingerprints)))
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )

    pairs_df = find_hamming_pairs(
        fingerprints_df, max_distance, HammingCode(check_bits, free_bits)
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in collect_rows(pairs_df)) == expected


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_anchor_density_and_replication_are_bounded_for_any_table_size(fingerprints):
    code = HammingCode.sized_for(fingerprints)
    moves_per_syndrome = Counter(syndrome for syndrome, _ in code.moves(3))
    assert fingerprints <= 4 * 2 ** (code.length - code.check_bits)
    assert max(moves_per_syndrome.values()) < 400


def test_rejects_lookup_table_too_large_to_broadcast():
    with pytest.raises(ValueError, match="fewer check bits"):
        HammingCode(6).moves(6)


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one two",
        "ÉA éa\x0bz z",
        random_text(rng, 70_000),
    ]
    for _ in range(6):
        words = random_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = random_text(rng, 1)
            texts += [" ".join(words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    hashes = list(map(plain_simhash, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 2
    ]
    component_ids = reference_components(doc_ids, edges)

    assert any(
        hamming_distance(hashes[i], hashes[component_ids[i]]) > 2 for i in doc_ids
    )
    groups_df = near_duplicate_groups(create_texts_df(spark, texts))
    assert sorted(collect_rows(groups_df)) == [
        (i, hashes[i], component_ids[i]) for i in doc_ids
    ]


def test_grouping_handles_nulls_and_duplicate_ids(spark):
    docs_df = with_colliding_columns(
        create_local_df(spark, EDGE_CASE_ROWS, "doc_id long, text string"),
        "fingerprint",
    )
    assert bag(near_duplicate_groups(docs_df).drop("fingerprint")) == Counter(
        [(7, 7), (7, 7), (7, 7), (None, 7), (None, None), (9, 9)]
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, ""),
        *((doc_id, "the same again") for doc_id in range(100, 3_000)),
    ]
    docs_df = with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    assert bag(deduped_df.select("doc_id", "text")) == Counter(
        [(7, "a b c"), (7, "x y z"), (None, "alone"), (8, ""), (100, "the same again")]
    )
    assert_colliding_columns_preserved(deduped_df)


def test_texts_are_shuffled_once_when_duplicates_cannot_be_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            drop_near_duplicates(create_texts_df(spark, ["a", "a", "b"]))
        )
    plan_above_text_scan = plan[: plan.index("LocalTableScan")]
    assert plan_above_text_scan.count("Exchange") == 1


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).collect() == []
