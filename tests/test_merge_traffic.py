"""Shuffle size of an incremental merge, using synthetic IDs and review text."""

from stallbook.plans.incremental import _reviews_with_shared_ids
from stallbook.schema import ORDER_REVIEWS
from stallbook.scratch import temporary_workspace
from tests.support import (
    NO_BROADCASTS,
    generate_rows,
    long_text_sql,
    settings,
    track_shuffle_bytes,
)


def test_reviews_of_unaffected_orders_are_not_shuffled(spark):
    columns = {
        "review_id": "id % 2000",
        "order_id": "id",
        "review_comment_message": long_text_sql(),
    }
    raw = {"order_reviews": generate_rows(spark, ORDER_REVIEWS, 3_000, **columns)}
    affected_orders = spark.range(20).selectExpr("STRING(id) AS order_id")
    with settings(spark, NO_BROADCASTS), temporary_workspace(spark) as workspace:
        with track_shuffle_bytes(spark) as shuffle_bytes:
            reviews = _reviews_with_shared_ids(
                workspace, affected_orders, raw
            ).collect()

    assert sorted(int(row.order_id) for row in reviews) == [
        *range(20),
        *range(2_000, 2_020),
    ]
    assert sum(shuffle_bytes) < 3_000 * 1_024 / 10
