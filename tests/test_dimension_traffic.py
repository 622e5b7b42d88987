"""Test the shuffle volume of a dimension reload, using artificially long city names."""

from stallbook.plans.dimensions import load_dimension, load_dimensions
from stallbook.schema import CUSTOMERS, DIM_CUSTOMER, STAGING
from tests.support import (
    NO_BROADCASTS,
    generate_rows,
    long_text_sql,
    settings,
    track_shuffle_bytes,
)


def test_attributes_of_existing_dimension_rows_are_not_shuffled(spark, warehouse):
    customers_df = generate_rows(
        spark, CUSTOMERS, 2_000, customer_id="id", customer_city=long_text_sql()
    )
    load_dimension(
        warehouse,
        DIM_CUSTOMER,
        {"customers": customers_df.filter("customer_id <> '7'")},
    )
    staging_tables = {table.name: generate_rows(spark, table, 0) for table in STAGING}
    with settings(spark, NO_BROADCASTS), track_shuffle_bytes(spark) as shuffle_bytes:
        load_dimensions(warehouse, {**staging_tables, "customers": customers_df})

    assert (
        sum(shuffle_bytes) < 2_000 * 1_024 / 10
        and warehouse.read(DIM_CUSTOMER).count() == 2_000
    )
