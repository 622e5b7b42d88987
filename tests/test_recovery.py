"""Tests for recovering from a failed fact load and comparing table snapshots."""

from unittest.mock import Mock

import pytest

from stallbook.operators.sets import compare_counts
from stallbook.plans import fact
from stallbook.plans.dimensions import load_dimensions
from stallbook.plans.refresh import RefreshError, refresh
from stallbook.plans.staging import delete_orders
from stallbook.schema import FACT_SALES, RAW
from stallbook.scratch import materialize
from stallbook.session import create_local_df
from tests.support import (
    generate_rows,
    long_text_sql,
    collect_rows,
    track_scanned_rows,
    track_shuffle_bytes,
)


def test_fact_checkpoint_is_reused_until_staging_changes(
    spark, warehouse, shop_dir, monkeypatch
):
    build_spy = Mock(wraps=fact.build_fact)
    monkeypatch.setattr(fact, "build_fact", build_spy)
    with monkeypatch.context() as patch:
        failing_write = Mock(side_effect=OSError("made-up outage"))
        patch.setattr(fact, "write_months", failing_write)
        with pytest.raises(RefreshError):
            refresh(warehouse, shop_dir, retry_wait=0)
        assert (build_spy.call_count, failing_write.call_count) == (1, 3)

        delete_orders(warehouse, spark.sql("SELECT 'o1' AS order_id"))
        with pytest.raises(OSError):
            fact.load_staged_fact(warehouse)
    fact.load_staged_fact(warehouse)

    assert build_spy.call_count == 2 and warehouse.read(FACT_SALES).count() == 3
    assert len(warehouse.unused_folders(fact.FACT_CHECKPOINT)) == 2


def test_restart_loads_dimensions_only_if_incomplete(warehouse, shop_dir, monkeypatch):
    failing_step = Mock(side_effect=OSError("made-up outage"))
    monkeypatch.setattr("stallbook.plans.refresh.load_dimensions", failing_step)
    with pytest.raises(RefreshError, match="dimensions"):
        refresh(warehouse, shop_dir, retries=0)

    load_spy = Mock(wraps=load_dimensions)
    monkeypatch.setattr("stallbook.plans.refresh.load_dimensions", load_spy)
    with monkeypatch.context() as patch, pytest.raises(RefreshError, match="fact"):
        patch.setattr(fact, "write_months", failing_step)
        refresh(warehouse, shop_dir, retries=0)
    refresh(warehouse, shop_dir, retries=0)

    assert load_spy.call_count == 1 and warehouse.read(FACT_SALES).count() == 5


def test_compare_counts_avoids_shuffling_unchanged_payloads(spark):
    # Use synthetic long text as the payload.
    before = spark.range(3_000).selectExpr("id", f"{long_text_sql()} AS note")
    after = before.filter("id <> 7").selectExpr("id", "if(id = 8, NULL, note) AS note")
    with track_shuffle_bytes(spark) as shuffle_bytes:
        counts = collect_rows(
            compare_counts(before.union(before.filter("id = 9")), after)
        )

    assert counts == [(3_001, 2_999, 3)]
    assert sum(shuffle_bytes) < 3_000 * 1_024 / 4


def test_compare_counts_scans_identical_tables_once_each(spark):
    before, after = (materialize(spark.range(1_000), "ids") for _ in range(2))
    with track_scanned_rows(spark) as scanned_rows:
        assert collect_rows(compare_counts(before, after)) == [(1_000, 1_000, 0)]
    assert sum(scanned_rows) == 2_000


def test_compare_counts_skips_diff_when_input_files_are_unchanged(spark, warehouse):
    table = RAW["sellers"]
    warehouse.append_once(
        table, generate_rows(spark, table, 100, seller_id="nullif(id % 9, 0)"), "a"
    )
    before = warehouse.read(table)
    with track_scanned_rows(spark) as scanned_rows:
        assert collect_rows(compare_counts(before, warehouse.read(table))) == [
            (100, 100, 0)
        ]
    assert sum(scanned_rows) == 100

    warehouse.append_once(table, generate_rows(spark, table, 5), "b")
    assert collect_rows(compare_counts(before, warehouse.read(table))) == [
        (100, 105, 0)
    ]
    assert collect_rows(compare_counts(warehouse.read(table), before)) == [
        (105, 100, 5)
    ]


@pytest.mark.parametrize(
    ("before", "after", "gone"),
    [
        ([], [], 0),
        ([], [None], 0),
        ([None, "a"], [], 2),
        ([None, None, "a"], [None, "", "a"], 1),
    ],
)
def test_compare_counts_handles_null_duplicate_and_missing_rows(
    spark, before, after, gone
):
    snapshots = (
        create_local_df(spark, list(zip(names)), "name string")
        for names in (before, after)
    )
    assert collect_rows(compare_counts(*snapshots)) == [(len(before), len(after), gone)]
