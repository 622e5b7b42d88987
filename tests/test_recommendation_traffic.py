"""Check that recommendation candidates are shuffled with numeric keys. Buyer IDs are synthetic."""

from types import SimpleNamespace

from stallbook.models.recommendations import recommend
from tests.support import NO_BROADCASTS, long_text_sql, settings, track_shuffle_bytes


def test_long_ids_are_not_shuffled_with_every_candidate(spark):
    items = spark.range(2_000).selectExpr(
        f"{long_text_sql()} AS customer_unique_id",
        "DATE '2024-01-01' AS purchase_date",
        "0 AS order_purchase_ts",
        "STRING(id) AS order_id",
        "1 AS order_item_id",
        "STRING(id % 40) AS product_id",
        "STRING(id % 4) AS category",
    )
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        recommendations = recommend(SimpleNamespace(items=items.select))

    assert sum(shuffle_bytes) < 5 * 2_000 * 1_024
    assert recommendations.join(items, "customer_unique_id").count() == 5 * 2_000
