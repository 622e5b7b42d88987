"""Bloom filters that isolate the few rows needing a shuffle, so the rest can skip it.

Each filter is stored as a DataFrame of 64-bit words. Its size is bounded, so it is always
broadcast. There are no false negatives; the false positive rate is about 1% at a million keys and
rises beyond that. Matches must be followed by an exact operation, so a saturated filter costs time
but never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs

SIEVE_WORDS = 1 << 18

_BIT_MASK = " | ".join(
    f"shiftleft(1L, INT(shiftright(key_hash, {offset}) & 63))"
    for offset in (40, 46, 52)
)


class BloomFilter(NamedTuple):
    """A Bloom filter over the ``key`` columns, with its bit array stored in ``words``."""

    key: Sequence[str]
    words: DataFrame


def build_key_filter(rows: DataFrame, *key: str) -> BloomFilter:
    """Build a Bloom filter of the keys in ``rows``. Probe columns must have the same types."""
    return BloomFilter(key, _build_filter_words(_hash_keys(rows, key)))


def build_duplicate_key_filter(rows: DataFrame, *key: str) -> BloomFilter:
    """Build a Bloom filter of the duplicate keys in ``rows``. Only key hashes are shuffled."""
    return BloomFilter(
        key,
        _build_filter_words(
            _hash_keys(rows, key).groupBy("key_hash").count().filter("count > 1")
        ),
    )


def of_missing_keys(rows: DataFrame, known_df: DataFrame, *key: str) -> BloomFilter:
    """Build a Bloom filter of the keys in ``rows`` whose hash is not in ``known_df``.

    Only hashes are shuffled, so a missing key is omitted if its 64-bit hash collides with that of
    a known key.
    """
    tagged_hashes = _hash_keys(rows, key).withColumn("is_known", F.lit(False))
    tagged_hashes = tagged_hashes.union(
        _hash_keys(known_df, key).withColumn("is_known", F.lit(True))
    )
    hashes = tagged_hashes.groupBy("key_hash").agg(
        *aliased_exprs(is_known="bool_or(is_known)")
    )
    return BloomFilter(key, _build_filter_words(hashes.filter("NOT is_known")))


def split(rows: DataFrame, *bloom_filters: BloomFilter) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match any of the Bloom filters and those that match none."""
    flagged_df = rows.withColumn("is_caught", F.lit(False))
    match_expr = (
        f"is_caught OR (~coalesce(sieve_bits, 0L) & ({_BIT_MASK})) = 0 AS is_caught"
    )
    for key, words in bloom_filters:
        flagged_df = (
            flagged_df.withColumn("key_hash", F.xxhash64(*key))
            .selectExpr("*", _word_index_expr())
            .join(F.broadcast(words), "sieve_word", "left")
            .selectExpr(*rows.columns, match_expr)
        )
    matched_df = flagged_df.filter("is_caught")
    unmatched_df = flagged_df.filter("NOT is_caught")
    return matched_df.drop("is_caught"), unmatched_df.drop("is_caught")


def prefilter_by_keys(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``other`` without shuffling it. May keep false positives."""
    return split(rows, build_key_filter(other, *key))[0]


def _hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*key).alias("key_hash"))


def _word_index_expr() -> str:
    return f"key_hash & {SIEVE_WORDS - 1} AS sieve_word"


def _build_filter_words(hashes: DataFrame) -> DataFrame:
    bit_masks = hashes.selectExpr(_word_index_expr(), f"{_BIT_MASK} AS bits")
    return bit_masks.groupBy("sieve_word").agg(
        *aliased_exprs(sieve_bits="bit_or(bits)")
    )
