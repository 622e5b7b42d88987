"""Shuffle size of selective fact table queries, using synthetic long customer IDs."""

import pytest

from stallbook.plans import jobs
from stallbook.plans.fact import write_months
from stallbook.reports.requests import member_sales
from stallbook.schema import DIM_CUSTOMER, DIM_SELLER, FACT_SALES
from tests.support import (
    NO_BROADCASTS,
    bag,
    generate_rows,
    long_text_sql,
    settings,
    track_shuffle_bytes,
)


@pytest.fixture
def customers(spark, warehouse):
    customers = generate_rows(
        spark, DIM_CUSTOMER, 2_000, customer_sk="id", customer_id=long_text_sql()
    )
    sellers = generate_rows(spark, DIM_SELLER, 100, seller_sk="id", seller_id="id")
    for table, df in ((DIM_CUSTOMER, customers), (DIM_SELLER, sellers)):
        warehouse.append(table, warehouse.write(table, df))
    key_exprs = {"order_id": "id", "customer_sk": "id", "seller_sk": "id DIV 20"}
    date_id_expr = "if(id < 20, 20240101, 20240601)"
    fact_df = generate_rows(
        spark, FACT_SALES, 2_000, order_date_id=date_id_expr, **key_exprs
    )
    warehouse.publish({FACT_SALES: write_months(warehouse, fact_df)})
    return customers


def test_lookup_shuffles_only_matching_customers(spark, warehouse, customers):
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        actual = bag(
            member_sales(spark, warehouse.root, "seller", "0").select("customer_id")
        )

    assert actual == bag(customers.filter("customer_sk < 20").select("customer_id"))
    assert sum(shuffle_bytes) < 2_000 * 1_024 / 4


def test_date_range_query_shuffles_only_matching_customers(
    spark, warehouse, customers, monkeypatch
):
    monkeypatch.setattr(jobs, "scratch_mart", lambda *_: warehouse)
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        actual = bag(
            jobs.sales_in_date_range(spark, "", 20240101, 20240131).select(
                "customer_id"
            )
        )

    assert actual == bag(customers.filter("customer_sk < 20").select("customer_id"))
    assert sum(shuffle_bytes) < 2_000 * 1_024 / 4
