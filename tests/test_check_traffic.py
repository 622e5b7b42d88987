"""Test the lightweight first pass of the integrity checks, using artificially long IDs."""

from stallbook.plans.integrity import check, declared_rules, enforce
from stallbook.schema import SELLERS, STAGING
from stallbook.sources.exports import read_exports
from tests.support import bag, generate_rows, long_text_sql, track_shuffle_bytes


def test_valid_key_passes_without_shuffling_key_values(spark):
    sellers_df = generate_rows(spark, SELLERS, 3_000, seller_id=long_text_sql())
    with track_shuffle_bytes(spark) as shuffle_bytes:
        enforce([SELLERS], {"sellers": sellers_df})
    assert sum(shuffle_bytes) < 3_000 * 1_024 / 10


def test_expect_clean_still_reports_all_violations(spark, messy_dir):
    rules = declared_rules(STAGING)
    raw_tables = read_exports(spark, messy_dir)
    assert bag(check(rules, raw_tables, expect_clean=True)) == bag(
        check(rules, raw_tables)
    )
