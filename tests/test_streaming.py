"""Streaming results must match batch results regardless of batching, restarts and replays."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest
from stallbook.plans.dimensions import load_dimension
from stallbook.plans.fact import NATURAL_COLUMNS
from stallbook.plans.staging import refresh_staging, stage_all
from stallbook.schema import DIM_CUSTOMER, ORDERS, RAW, Table
from stallbook.session import create_local_df
from stallbook.sources.exports import read_exports
from stallbook.streaming import item_matching, sales_trend, tables, upserts
from stallbook.streaming.batches import StreamRun, read_feed
from tests import samples
from tests.support import (
    bag,
    collect_rows,
    track_scanned_rows,
    settings,
    write_parquet,
)


class CrashingRun(StreamRun):
    """A stream run that fails after applying a batch, forcing a replay on restart."""

    def apply(self, stream, action):
        def apply_then_fail(batch, name):
            action(batch, name)
            raise OSError("made-up crash")

        super().apply(stream, apply_then_fail)


class Feed:
    """A file-based streaming source for one raw table."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder / name
        self.table = RAW[name]
        self.folder.mkdir()

    def send(self, rows):
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )

    def stream(self):
        return read_feed(self.spark, self.table, str(self.folder), files_per_batch=1)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


def stream_messy_feed(spark, tmp_path, run, name, job):
    """Stream a messy feed in three random batches, including a restart and a batch replay."""
    rows = samples.messy_feeds(seed=1)[name]
    random.Random(2).shuffle(rows)
    feed = Feed(spark, tmp_path, name)
    feed.send(rows[0::3])
    job(feed.stream(), run)
    feed.send(rows[1::3])
    with pytest.raises(Exception, match="made-up crash"):
        job(feed.stream(), CrashingRun(run.checkpoint))
    feed.send(rows[2::3])
    job(feed.stream(), run)


def test_customer_stream_is_insert_only(spark, warehouse, shop_dir, tmp_path, run):
    initial_rows = bag(
        load_dimension(
            warehouse, DIM_CUSTOMER, stage_all(read_exports(spark, shop_dir))
        )
    )

    def stream_customers(customers, run):
        tables.stream_new_customers(warehouse, customers, run)

    stream_messy_feed(spark, tmp_path, run, "customers", stream_customers)
    stored_rows = bag(warehouse.read(DIM_CUSTOMER))
    inserted_rows = list((stored_rows - initial_rows).elements())
    source_rows = {
        (key, unique_id, *location)
        for key, unique_id, _, *location in samples.messy_feeds(1)["customers"]
    }

    assert initial_rows < stored_rows
    new_ids = {row[0] for row in source_rows} - {None, "c1", "c2", "c3"}
    assert sorted(row[1] for row in inserted_rows) == sorted(new_ids)
    assert all(row[1:] in source_rows for row in inserted_rows)
    assert len({row[0] for row in inserted_rows}) == len(inserted_rows)
    assert min(row[0] for row in inserted_rows) > max(row[0] for row in initial_rows)


def test_items_match_late_arriving_orders_across_restarts(
    spark, warehouse, tmp_path, run
):
    items = Feed(spark, tmp_path, "order_items")
    orders = Feed(spark, tmp_path, "orders")
    march = samples.at("2024-03-01")
    april = samples.at("2024-04-01")

    def ingest_and_get_matches(new_items, new_orders):
        items.send(new_items)
        orders.send(
            [
                (order_id, None, None, purchased_at)
                for order_id, purchased_at in new_orders
            ]
        )
        item_matching.stream_item_matches(
            warehouse, items.stream(), orders.stream(), run
        )
        return sorted(collect_rows(warehouse.read(item_matching.ITEM_MATCHES)))

    assert ingest_and_get_matches(
        [("a", 1), ("a", 1), ("b", 1), ("a", None), (None, 1)],
        [("b", None), ("c", april)],
    ) == [("a", 1, False, None), ("b", 1, True, None)]
    assert ingest_and_get_matches(
        [("c", 1), ("d", 1), ("a", 1)], [("b", april), (None, march)]
    ) == [
        ("a", 1, False, None),
        ("b", 1, True, april),
        ("c", 1, True, april),
        ("d", 1, False, None),
    ]
    assert ingest_and_get_matches(
        [("b", 2)], [("a", april), ("b", march), ("c", None)]
    ) == [
        ("a", 1, True, april),
        ("b", 1, True, march),
        ("b", 2, True, march),
        ("c", 1, True, april),
        ("d", 1, False, None),
    ]


def test_small_upsert_skips_unaffected_files_and_is_visible_in_sql(spark, warehouse):
    def add_missing_columns(df):
        return df.unionByName(
            create_local_df(spark, [], ORDERS.ddl), allowMissingColumns=True
        )

    warehouse.create_layers()
    initial_df = spark.range(50_000).selectExpr(
        "STRING(id) AS order_id", "'m' AS customer_id"
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        upserts.upsert(warehouse, ORDERS, add_missing_columns(initial_df))
    initial_files = set(warehouse.read(ORDERS).inputFiles())

    batch = [("17", "a"), ("40000", "z"), ("new", "b")]
    batch = add_missing_columns(
        create_local_df(spark, batch, "order_id string, customer_id string")
    )
    with track_scanned_rows(spark) as scanned:
        upserts.upsert(warehouse, ORDERS, batch)

    assert 0 < sum(scanned) < 7_500
    assert len(initial_files - set(warehouse.read(ORDERS).inputFiles())) == 2
    assert len(warehouse.unused_folders()) == 2
    for stored_df in (
        warehouse.read(ORDERS),
        spark.table(warehouse.sql_name("stg", "orders")),
    ):
        changed_df = stored_df.filter("customer_id <> 'm'").select(
            "order_id", "customer_id"
        )
        assert (stored_df.count(), bag(changed_df)) == (
            50_001,
            Counter([("17", "a"), ("new", "b")]),
        )


def test_small_files_are_compacted_across_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upserts, "SMALL_LOADS", 3)
    table = Table("live", "notes", {"id": "bigint", "note": "string"}, key=("id",))
    for row_id in range(4):
        upserts.upsert(
            warehouse, table, create_local_df(spark, [(row_id, "new")], table.ddl)
        )
    assert (
        len(warehouse.version(table).folders) == 1
        and warehouse.read(table).count() == 4
    )
