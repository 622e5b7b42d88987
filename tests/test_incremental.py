"""Test that incremental merges produce the same mart as a full rebuild."""

import random

import pytest

from stallbook.definitions import load_statement
from stallbook.plans import fact
from stallbook.plans.incremental import merge_new_loads
from stallbook.plans.integrity import enforce
from stallbook.plans.refresh import load_mart
from stallbook.plans.sales import MartSales
from stallbook.schema import FACT_SALES, MART
from stallbook.sources.exports import read_exports
from stallbook.sources.raw_layer import append_raw
from tests.samples import customer, item, order
from tests.support import (
    assert_matches_sql,
    run_sql,
    write_exports,
)


def append_feeds(warehouse, export_dir, feeds):
    exports = read_exports(warehouse.spark, write_exports(export_dir, feeds))
    append_raw(warehouse, {name: df for name, df in exports.items() if name in feeds})


def fact_files(warehouse):
    return set(warehouse.read(FACT_SALES).inputFiles())


def assert_fact_matches_rebuild(warehouse, raw_dir):
    reference_sql = load_statement("sales_fact")
    actual_df = MartSales(warehouse.snapshot("dm")).items(
        *run_sql(raw_dir, reference_sql).columns
    )
    assert_matches_sql(actual_df, raw_dir, reference_sql)
    enforce(MART, warehouse.snapshot("dm"))


def test_merge_rejects_mart_not_built_from_raw_layer(spark, warehouse, shop_dir):
    load_mart(warehouse, read_exports(spark, shop_dir))
    with pytest.raises(ValueError, match="own raw layer"):
        merge_new_loads(warehouse)
