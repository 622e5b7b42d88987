"""Test the shuffle volume of a dashboard export, using artificially long order IDs."""

import json

from stallbook.plans.sales import MartSales
from stallbook.reports.export import export_dashboard
from stallbook.schema import DIM_CUSTOMER, DIM_PAYMENT_TYPE, DIM_PRODUCT, FACT_SALES
from tests.support import (
    NO_BROADCASTS,
    generate_rows,
    long_text_sql,
    settings,
    track_shuffle_bytes,
)


def test_export_reuses_joins_across_reports(spark, tmp_path):
    keys = {
        "order_id": long_text_sql(),
        "customer_sk": "id % 9",
        "product_sk": "id % 7",
    }
    measures = {"item_price": "2", "order_purchase_ts": "'2024-01-01 10:00:00'"}
    mart = {
        "fact_sales": generate_rows(spark, FACT_SALES, 2_000, **keys, **measures),
        "dim_customer": generate_rows(
            spark,
            DIM_CUSTOMER,
            9,
            customer_sk="id",
            customer_unique_id="id",
            customer_state="id",
        ),
        "dim_product": generate_rows(
            spark, DIM_PRODUCT, 7, product_sk="id", category_name="id"
        ),
        "dim_payment_type": generate_rows(
            spark, DIM_PAYMENT_TYPE, 1, payment_type_sk="id"
        ),
    }
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        export_dashboard(spark, MartSales(mart), str(tmp_path))

    assert sum(shuffle_bytes) < 6 * 2_000 * 1_024
    for name, group_count in {
        "state_key_metrics": 9,
        "category_key_metrics": 7,
    }.items():
        report = json.loads((tmp_path / f"{name}.json").read_text())
        assert len(report["rows"]) == group_count
        assert (report["total"]["total_orders"], report["total"]["gross_revenue"]) == (
            2_000,
            4_000,
        )
