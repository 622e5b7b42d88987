"""Staging avoids shuffling valid rows. All IDs and text values are synthetic."""

import pytest

from stallbook.operators import sieves
from stallbook.plans.staging import refresh_staging, stage
from stallbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from stallbook.scratch import materialize
from stallbook.sources.exports import read_exports
from tests.support import (
    NO_BROADCASTS,
    bag,
    generate_rows,
    long_text_sql,
    track_scanned_rows,
    settings,
    track_shuffle_bytes,
)

HASH_STAGING_OPTIONS = {"store": materialize, "sift": True, "by_hash": True}


def test_only_duplicates_and_orphans_are_shuffled(spark, warehouse):
    order_exprs = {
        "order_id": "id % 1990",
        "customer_id": "nullif(id, 50)",
        "order_status": long_text_sql(),
    }
    raw = {
        "customers": generate_rows(spark, CUSTOMERS, 2_000, customer_id="id + 5"),
        "orders": generate_rows(spark, ORDERS, 2_000, **order_exprs),
    }
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        refresh_staging(warehouse, raw, [CUSTOMERS, ORDERS])

    assert sum(shuffle_bytes) < 2_000 * 1_024 / 4
    assert bag(warehouse.read(ORDERS)) == bag(stage(ORDERS, raw))


def test_matched_foreign_keys_are_shuffled_only_by_integrity_check(spark, warehouse):
    raw = {
        "customers": generate_rows(
            spark, CUSTOMERS, 1_990, customer_id=long_text_sql()
        ),
        "orders": generate_rows(
            spark, ORDERS, 2_000, order_id="id % 1995", customer_id=long_text_sql()
        ),
    }
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        refresh_staging(warehouse, raw, [CUSTOMERS, ORDERS])

    assert sum(shuffle_bytes) < 3 * 2_000 * 1_024
    assert bag(warehouse.read(ORDERS)) == bag(stage(ORDERS, raw))


def test_orphans_are_dropped_despite_hash_collisions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        sieves,
        "of_missing_keys",
        lambda df, _, column: sieves.build_key_filter(df.limit(0), column),
    )
    raw = {
        "customers": generate_rows(spark, CUSTOMERS, 10, customer_id="id"),
        "orders": generate_rows(
            spark, ORDERS, 20, order_id="id % 15", customer_id="id"
        ),
    }
    refresh_staging(warehouse, raw, [CUSTOMERS, ORDERS])

    assert warehouse.read(ORDERS).count() == 10
    assert bag(warehouse.read(ORDERS)) == bag(stage(ORDERS, raw))


def test_item_order_id_check_is_deferred_to_downstream_join(spark):
    item_exprs = {
        "order_id": long_text_sql(),
        "order_item_id": "1",
        "product_id": "id % 100",
    }
    raw = {
        "order_items": generate_rows(
            spark, ORDER_ITEMS, 2_000, seller_id="0", **item_exprs
        ),
        "products": generate_rows(spark, PRODUCTS, 99, product_id="id"),
        "sellers": generate_rows(spark, SELLERS, 1, seller_id="id"),
    }
    orders = generate_rows(spark, ORDERS, 1_990, order_id=long_text_sql()).select(
        "order_id"
    )
    options = {"parents": {"orders": orders}, "store": materialize}
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        staged_df = stage(ORDER_ITEMS, raw, **options, sift=True, joined_later=ORDERS)
        staged_df = materialize(staged_df, "items")

    assert sum(shuffle_bytes) < 2_000 * 1_024 / 4
    assert bag(staged_df.join(orders, "order_id")) == bag(
        stage(ORDER_ITEMS, raw, **options)
    )


def test_only_duplicate_key_reviews_are_checked_before_downstream_join(spark):
    reviews = generate_rows(
        spark, ORDER_REVIEWS, 2_000, review_id="id % 1980", order_id=long_text_sql()
    )
    orders = generate_rows(spark, ORDERS, 1_970, order_id=long_text_sql()).select(
        "order_id"
    )
    raw = {"order_reviews": reviews}
    options = {"parents": {"orders": orders}, "store": materialize}
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        staged_df = stage(ORDER_REVIEWS, raw, **options, sift=True, joined_later=ORDERS)
        staged_df = materialize(staged_df, "reviews")

    assert sum(shuffle_bytes) < 2_000 * 1_024 / 4
    joined_df = staged_df.join(orders, "order_id").select(staged_df.columns)
    assert bag(joined_df) == bag(stage(ORDER_REVIEWS, raw, **options))


def test_each_foreign_key_adds_one_child_table_scan(spark):
    row_count = 20_000
    item_exprs = {
        "order_id": "id % 500",
        "order_item_id": "id % 19990 DIV 500",
        "product_id": "id % 9",
    }
    raw = {
        "order_items": generate_rows(
            spark, ORDER_ITEMS, row_count, seller_id="if(id = 3, 1, 0)", **item_exprs
        ),
        "products": generate_rows(spark, PRODUCTS, 9, product_id="id"),
        "sellers": generate_rows(spark, SELLERS, 1, seller_id="id"),
    }
    parents = {
        "orders": generate_rows(spark, ORDERS, 499, order_id="id").select("order_id")
    }
    with track_scanned_rows(spark) as scanned:
        staged_rows = bag(
            stage(ORDER_ITEMS, raw, parents=parents, **HASH_STAGING_OPTIONS)
        )

    # The three extra scans find duplicate keys, potentially invalid rows and valid rows.
    assert sum(scanned) // row_count == len(ORDER_ITEMS.foreign_keys) + 3
    assert staged_rows == bag(stage(ORDER_ITEMS, raw, parents=parents))


@pytest.mark.parametrize("exports", ["messy_dir", "empty_dir"])
def test_hash_staging_matches_default_for_nulls_duplicates_and_orphans(
    spark, request, exports
):
    raw = read_exports(spark, request.getfixturevalue(exports))
    hash_staged_df = stage(ORDER_ITEMS, raw, count_as="copies", **HASH_STAGING_OPTIONS)
    assert bag(hash_staged_df) == bag(stage(ORDER_ITEMS, raw, count_as="copies"))
