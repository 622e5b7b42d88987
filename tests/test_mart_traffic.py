"""Effect of the mart's join order on shuffle size, using synthetic long IDs."""

from stallbook.plans.sales import MartSales
from stallbook.schema import DIM_PRODUCT, DIM_SELLER, FACT_SALES
from tests.support import (
    NO_BROADCASTS,
    generate_rows,
    long_text_sql,
    settings,
    track_shuffle_bytes,
)


def test_product_join_does_not_shuffle_seller_ids(spark):
    mart = {
        "fact_sales": generate_rows(
            spark, FACT_SALES, 2_000, seller_sk="-id", product_sk="id % 7"
        ),
        "dim_seller": generate_rows(
            spark, DIM_SELLER, 2_000, seller_sk="-id", seller_id=long_text_sql()
        ),
        "dim_product": generate_rows(
            spark, DIM_PRODUCT, 7, product_sk="id", product_id="id"
        ),
    }
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        items = MartSales(mart).items("seller_id", "product_id").collect()

    assert len(set(items)) == 2_000 and sum(shuffle_bytes) < 1.5 * 2_000 * 1_024
