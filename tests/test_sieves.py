"""Tests for probabilistic key filters, which reduce shuffle size without changing results."""

import pytest

from stallbook.operators import sieves
from stallbook.operators.dedup import first_per_key, deduplicate_by_key
from stallbook.operators.joins import semi_join, prefiltered_semi_join
from tests.support import bag


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    matched_df, unmatched_df = sieves.split(
        df, sieves.build_key_filter(df.filter("id % 10 = 0"), "id")
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 5_000 <= matched_df.count() == 50_000 - unmatched_df.count() < 5_050


@pytest.mark.parametrize("words", [1, sieves.SIEVE_WORDS])
def test_results_are_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    df = spark.range(900).selectExpr(
        "STRING(nullif(id % 700, 5)) AS name", "nullif(id, 3) AS n"
    )
    keys_df = df.filter("n % 3 = 2")

    assert bag(deduplicate_by_key(df, ["name"])) == bag(first_per_key(df, ["name"]))
    assert bag(prefiltered_semi_join(df, keys_df, "name")) == bag(
        semi_join(df, keys_df, "name")
    )
