"""Test the shuffle volume of the fact table build, using artificially long IDs."""

from stallbook.plans.fact import build_fact
from stallbook.schema import (
    DIMENSIONS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
)
from tests.support import (
    NO_BROADCASTS,
    generate_rows,
    long_text_sql,
    collect_rows,
    settings,
    track_shuffle_bytes,
)

NOON = "TIMESTAMP_NTZ '2024-01-01 12:00:00'"


def test_review_id_is_not_shuffled_for_single_review_orders(spark):
    review_exprs = {
        "review_id": long_text_sql(),
        "order_id": "id % 1990",
        "review_score": "if(id < 1990, 1, 5)",
        "review_answer_timestamp": f"timestampadd(SECOND, id, {NOON})",
    }
    staging_tables = {
        "orders": generate_rows(
            spark, ORDERS, 1_991, order_id="id", order_purchase_timestamp=NOON
        ),
        "order_items": generate_rows(spark, ORDER_ITEMS, 1_991, order_id="id"),
        "order_payments": generate_rows(spark, ORDER_PAYMENTS, 0),
        "order_reviews": generate_rows(spark, ORDER_REVIEWS, 2_000, **review_exprs),
    }
    dimensions = {table.name: generate_rows(spark, table, 0) for table in DIMENSIONS}
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        scores = collect_rows(
            build_fact(staging_tables, dimensions).selectExpr(
                "INT(order_id)", "review_score"
            )
        )

    assert sorted(scores) == list(enumerate([5] * 10 + [1] * 1_980 + [None]))
    assert sum(shuffle_bytes) < 2_000 * 1_024 / 4
