"""Scan and shuffle volume tests for micro-batches. All IDs and text values are synthetic."""

from contextlib import ExitStack

import pytest

from stallbook.operators.joins import make_key_filter
from stallbook.schema import CUSTOMERS, ORDERS
from stallbook.scratch import materialize
from stallbook.streaming.admission import admitted, pending_table
from stallbook.streaming.batches import MAX_FILE_WRITERS_CONF, StreamRun, read_feed
from stallbook.streaming.upserts import upsert
from tests.support import (
    generate_rows,
    long_text_sql,
    collect_rows,
    track_scanned_rows,
    settings,
    track_shuffle_bytes,
    write_parquet,
)

ROWS = 3_000
BYTES = ROWS * 1_024


def wide_orders(spark, **overrides):
    column_exprs = {
        "order_id": "id",
        "customer_id": "id",
        "order_status": long_text_sql(),
        **overrides,
    }
    return generate_rows(spark, ORDERS, ROWS, **column_exprs)


def test_upsert_shuffles_rows_once(spark, warehouse):
    upsert(warehouse, ORDERS, wide_orders(spark, customer_id="'m'"))
    with track_shuffle_bytes(spark) as shuffle_bytes:
        upsert(
            warehouse,
            ORDERS,
            wide_orders(spark, order_id="id + 2990", customer_id="'a'"),
        )

    assert sum(shuffle_bytes) < 2.5 * BYTES
    counts = dict(warehouse.read(ORDERS).groupBy("customer_id").count().collect())
    assert counts == {"a": ROWS, "m": ROWS - 10}


def test_large_batch_with_few_orphans_is_admitted_without_full_shuffle(
    spark, warehouse
):
    pending = pending_table("live", ORDERS)
    parents = {
        "customers": spark.range(5, ROWS).selectExpr("STRING(id) AS customer_id")
    }
    batch = wide_orders(spark).union(wide_orders(spark).filter("order_id = '0'"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        with track_shuffle_bytes(spark) as shuffle_bytes:
            with admitted(warehouse, ORDERS, batch, parents, pending) as admitted_df:
                assert admitted_df.count() == ROWS - 5

    assert sum(shuffle_bytes) < BYTES / 4
    assert sorted(row.order_id for row in warehouse.read(pending).collect()) == list(
        "01234"
    )


def test_admitted_rows_and_orphans_are_scanned_independently(spark, warehouse):
    pending = pending_table("live", ORDERS)
    parents = {
        "customers": spark.range(100, ROWS).selectExpr("STRING(id) AS customer_id")
    }
    with ExitStack() as stack:
        batch = wide_orders(spark)
        admitted_df = stack.enter_context(
            admitted(warehouse, ORDERS, batch, parents, pending)
        )
        with track_scanned_rows(spark) as admitted_scanned:
            assert admitted_df.count() == ROWS - 100
        with track_scanned_rows(spark) as orphans_scanned:
            stack.close()

    assert sum(admitted_scanned) == ROWS - 100
    assert sum(orphans_scanned) <= 3 * 100 and warehouse.read(pending).count() == 100


def test_batch_without_foreign_keys_is_admitted_in_one_stage(spark, warehouse):
    batch = generate_rows(spark, CUSTOMERS, ROWS, customer_id="nullif(id, 7)")
    with ExitStack() as stack:
        with track_scanned_rows(spark) as scanned:
            admitted_df = stack.enter_context(
                admitted(warehouse, CUSTOMERS, batch, {}, None)
            )
        assert scanned == [ROWS]
        assert (admitted_df.columns, admitted_df.count()) == (
            CUSTOMERS.columns,
            ROWS - 1,
        )


def test_small_batch_keys_are_collected_once(spark):
    key_filter = make_key_filter(
        materialize(spark.range(9).selectExpr("nullif(id % 3, 0) AS id"), "ids")
    )
    with track_scanned_rows(spark) as scanned:
        filtered_dfs = [
            key_filter(spark.range(row_count), "id") for row_count in (2, 5)
        ]

    assert sum(scanned) == 9
    assert [collect_rows(df) for df in filtered_dfs] == [[(1,)], [(1,), (2,)]]


@pytest.mark.parametrize(
    ("sent", "let_in", "kept_waiting"),
    [
        ([], [], []),
        ([("a", "x"), ("a", "x"), ("a", "")], [], [("a", ""), ("a", "x")]),
        ([("a", "c"), ("a", "c"), (None, "c"), ("b", None)], [("a", "c")] * 2, []),
        ([("", "c"), ("a", "x"), ("a", "c")], [("", "c"), ("a", "c")], [("a", "x")]),
    ],
)
def test_admission_handles_nulls_duplicates_and_empty_batches(
    spark, warehouse, tmp_path, sent, let_in, kept_waiting
):
    pending = pending_table("live", ORDERS)
    admitted_batches = []
    parents = {
        "customers": spark.sql("SELECT explode(array('c', 'c', NULL)) AS customer_id")
    }

    def admit_batch(batch, _):
        assert batch.sparkSession.conf.get(MAX_FILE_WRITERS_CONF) == "2"
        with admitted(warehouse, ORDERS, batch, parents, pending) as admitted_df:
            admitted_batches.append(
                sorted(collect_rows(admitted_df.select("order_id", "customer_id")))
            )

    write_parquet(tmp_path / "feed" / "0.parquet", ORDERS, sent)
    StreamRun(str(tmp_path / "run")).apply(
        read_feed(spark, ORDERS, str(tmp_path / "feed")), admit_batch
    )

    assert admitted_batches == [let_in]
    assert (
        sorted(row[:2] for row in collect_rows(warehouse.read(pending))) == kept_waiting
    )
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None
