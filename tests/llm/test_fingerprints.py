"""Tests for piecewise hashes: sensitivity to edits, and edit distance against a full DP table."""

import random

from hypothesis import given
from hypothesis import strategies as st

from stallbook.llm.fingerprints import (
    MOST_PIECES,
    edit_distance,
    compute_fingerprint,
    fingerprint_similarity,
    compute_similarity,
    with_fingerprint,
)
from stallbook.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    column_by_id,
    random_text,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_rows


def alike(left: str, right: str) -> float:
    return compute_similarity(
        compute_fingerprint(left.encode()), compute_fingerprint(right.encode())
    )


@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                previous_row[j]
                if left_char == right_char
                else 1 + min(previous_row[j + 1], row[j])
            )
    assert edit_distance(left, right) == row[-1]


def test_similarity_decreases_with_edit_size():
    rng = random.Random(1)
    for num_words in (60, 300, 2_000, 20_000):
        text = random_text(rng, num_words)
        other = random_text(rng, num_words)
        half = len(text) // 2
        small_edit_score = alike(text, f"A new start. {text[:half]}!{text[half:]}")
        half_replaced_score = alike(text, text[:half] + other[:half])
        assert (
            1
            > small_edit_score
            > 0.8
            > half_replaced_score
            > 0.3
            > alike(text, other)
            == 0
        )


def test_text_is_similar_to_its_first_half_across_lengths():
    text = random_text(random.Random(4), 1_000)
    assert all(
        alike(text[:size], text[: size // 2]) > 0.3 for size in range(100, 6_000, 26)
    )


def test_adjacent_block_sizes_are_comparable_and_distant_ones_score_zero():
    assert compute_similarity("6:ABCDEFGHIJ:abcdefgh", "12:abcdefgX:YZ") == 1 - 2 / 16
    assert compute_similarity("12:abcdefgX:YZ", "6:ABCDEFGHIJ:abcdefgh") == 1 - 2 / 16
    assert compute_similarity("6:abcdefgh:abcdefgh", "24:abcdefgh:abcdefgh") == 0


def test_appending_to_long_text_changes_fingerprint():
    text = random_text(random.Random(2), 200_000)
    assert 0.9 < alike(text, text + " and more") < 1


def test_signature_length_is_bounded_for_repetitive_text():
    for text in (b"\0" * 500_000, b"ab" * 500_000, b"one line again\n" * 50_000):
        assert all(
            len(part) <= MOST_PIECES for part in compute_fingerprint(text).split(":")
        )


def test_handles_edge_case_rows_and_column_collisions(spark):
    texts = [None, "", "é", "é", random_text(random.Random(3), 400_000)]
    docs = with_colliding_columns(create_texts_df(spark, texts), "fingerprint")
    result_df = with_fingerprint(docs)

    assert column_by_id(result_df, "fingerprint") == [
        compute_fingerprint((t or "").encode()) for t in texts
    ]
    assert column_by_id(result_df, "fingerprint")[:2] == ["3::", "3::"]
    assert result_df.columns == docs.columns and "Exchange" not in physical_plan(
        result_df
    )
    assert_colliding_columns_preserved(result_df)
    assert with_fingerprint(docs.limit(0)).collect() == []


def test_fingerprint_similarity_column_expression(spark):
    pairs = [
        ("3::", "3::"),
        ("3::", "3:A:B"),
        (None, "3::"),
        ("3:abcdef:x", "3:abcdeg:y"),
    ]
    scores_df = create_local_df(spark, pairs, "a string, b string").select(
        fingerprint_similarity("a", "b")
    )
    assert collect_rows(scores_df) == [(1.0,), (0.0,), (None,), (1 - 2 / 12,)]
