"""Warehouse refresh tests: reruns, source changes, failures and fact table layout."""

from decimal import Decimal
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.sql import functions as F

from stallbook.plans import fact, jobs, staging
from stallbook.plans.dimensions import with_staleness
from stallbook.plans.integrity import IntegrityError, declared_rules, enforce
from stallbook.plans.refresh import RefreshError, load_mart, refresh, refresh_warehouse
from stallbook.plans.sales import MartSales, RawSales
from stallbook.reports.requests import REPORTS, member_sales, run_report
from stallbook.reports.views import KPI_VIEWS, publish_views
from stallbook.schema import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    MART,
    ORDERS,
    STAGING,
)
from stallbook.session import run_concurrently, create_local_df
from stallbook.sources.exports import read_exports
from stallbook.sources.warehouse import Warehouse
from tests import samples
from tests.support import bag, physical_plan, collect_rows, settings, write_exports


def contents(warehouse, tables=(*STAGING, *MART)):
    table_rows = run_concurrently(
        warehouse.spark, lambda table: bag(warehouse.read(table)), tables
    )
    return {table.name: rows for table, rows in zip(tables, table_rows)}


def query_table(warehouse, name):
    return collect_rows(warehouse.spark.sql(f"SELECT * FROM {warehouse.prefix}{name}"))


@pytest.fixture(scope="module")
def shop(spark, shop_dir, tmp_path_factory):
    """Build the small shop warehouse once for read-only tests."""
    return refresh_warehouse(
        spark, shop_dir, str(tmp_path_factory.mktemp("shop")), "shop_"
    )


def test_refresh_writes_expected_row_counts(shop):
    assert {name: rows.total() for name, rows in contents(shop).items()} == {
        "category_translation": 1,
        "customers": 3,
        "sellers": 1,
        "products": 3,
        "orders": 6,
        "order_items": 6,
        "order_payments": 4,
        "order_reviews": 4,
        "dim_date": 30,
        "dim_customer": 3,
        "dim_seller": 1,
        "dim_product": 3,
        "dim_order_status": 3,
        "dim_payment_type": 4,
        "fact_sales": 5,
    }


@pytest.mark.parametrize("view", KPI_VIEWS, ids=lambda view: view.name)
def test_published_view_matches_dataframe_result(spark, shop, shop_dir, view):
    expected_rows = collect_rows(view.over(RawSales(read_exports(spark, shop_dir))))
    assert query_table(shop, f"dm.{view.name}") == expected_rows


def test_single_column_projections_match_between_raw_and_mart(
    spark, warehouse, messy_dir
):
    raw = read_exports(spark, messy_dir)
    load_mart(warehouse, raw)
    raw_sales = RawSales(raw)
    mart_sales = MartSales(warehouse.snapshot("dm"))
    columns = ["order_id", "category", "seller_state", "customer_city", "order_status"]
    columns += ["item_price", "payment_installments", "review_score", "days_late"]
    for column in columns:
        assert bag(raw_sales.items(column)) == bag(mart_sales.items(column)), column


def test_subsequent_refreshes_overwrite_fact_and_append_to_dimensions(
    warehouse, tmp_path
):
    feeds = samples.small_shop()
    initial_dir = write_exports(tmp_path / "first", feeds)
    refresh(warehouse, initial_dir, retries=0)
    before = contents(warehouse)
    initial_snapshot = warehouse.snapshot("dm")
    assert query_table(warehouse, "dm.v_kpi_sales_by_state")[0] == (
        "SP",
        3,
        Decimal("200.00"),
    )

    refresh(warehouse, initial_dir, retries=0)
    assert contents(warehouse) == before

    feeds["customers"] = [
        samples.customer("c0", "u0", "BA"),
        samples.customer("c1", "u1", "SP"),
        samples.customer("c2", "u1", "MG"),
    ]
    feeds["category_translation"].append(("jogos", "games"))
    refresh(warehouse, write_exports(tmp_path / "second", feeds), retries=0)
    after = contents(warehouse)

    assert ("c2", "u1", None, None, "MG") in after["customers"]
    ((new_key, new_id, *_),) = after["dim_customer"] - before["dim_customer"]
    assert new_id == "c0" and new_key > max(row[0] for row in before["dim_customer"])
    assert before["dim_customer"] < after["dim_customer"]
    assert len(query_table(warehouse, "dm.dim_customer")) == 4
    assert after["dim_product"] == before["dim_product"]
    assert query_table(warehouse, "dm.v_kpi_sales_by_state") == [
        ("SP", 1, Decimal("160.00")),
        ("RJ", 1, Decimal("20.01")),
    ]
    assert bag(initial_snapshot["fact_sales"]) == before["fact_sales"]
    assert len(warehouse.unused_folders(FACT_SALES)) == 2


def test_failing_step_aborts_refresh_after_two_retries(
    spark, warehouse, shop_dir, monkeypatch
):
    build_fact, retry_delays = fact.build_fact, []
    with monkeypatch.context() as patch:
        # Inject a fault that only the integrity checks can detect: duplicate every fact row.
        patch.setattr(
            fact, "build_fact", lambda *args: build_fact(*args).union(build_fact(*args))
        )
        patch.setattr("stallbook.plans.refresh.sleep", retry_delays.append)
        with pytest.raises(RefreshError) as exc_info:
            refresh(warehouse, shop_dir, retry_wait=7)

    assert (exc_info.value.step, exc_info.value.attempts, retry_delays) == (
        "fact",
        3,
        [7, 7],
    )
    assert isinstance(exc_info.value.__cause__, IntegrityError)
    assert query_table(warehouse, "dm.fact_sales") == []
    assert not spark.catalog.tableExists(warehouse.sql_name("dm", "v_kpi_monthly"))

    rows_at_failure = contents(warehouse, [*STAGING, *MART[:-1]])
    refresh(warehouse, shop_dir, retries=0)
    assert contents(warehouse, [*STAGING, *MART[:-1]]) == rows_at_failure
    assert len(query_table(warehouse, "dm.fact_sales")) == 5


@pytest.mark.parametrize("exported_again", [False, True])
def test_restart_reuses_completed_staging_only_if_input_is_unchanged(
    warehouse, tmp_path, monkeypatch, exported_again
):
    feeds = samples.small_shop()
    raw_dir = write_exports(tmp_path / "exports", feeds)
    with monkeypatch.context() as patch, pytest.raises(RefreshError):
        patch.setattr(fact, "build_fact", Mock(side_effect=OSError("made-up outage")))
        refresh(warehouse, raw_dir, retries=0)
    version_at_failure = warehouse.version(ORDERS)

    if exported_again:
        feeds["order_items"].append(samples.item("o7", 1, "p1"))
        write_exports(tmp_path / "exports", feeds)
    refresh(warehouse, raw_dir, retries=0)

    assert (warehouse.version(ORDERS) != version_at_failure) == exported_again
    assert len(query_table(warehouse, "dm.fact_sales")) == (6 if exported_again else 5)


def test_create_layers_syncs_catalog_with_latest_release(spark, warehouse, shop_dir):
    warehouse.create_layers()
    other_writer = Warehouse(spark, warehouse.root, "elsewhere_")
    staging.refresh_staging(other_writer, read_exports(spark, shop_dir), [CUSTOMERS])
    assert query_table(warehouse, "stg.customers") == []

    warehouse.create_layers()
    assert len(query_table(warehouse, "stg.customers")) == 3


def test_mart_only_load_matches_full_refresh(spark, shop, warehouse, shop_dir):
    load_mart(warehouse, read_exports(spark, shop_dir))
    assert contents(warehouse, MART) == contents(shop, MART)


def test_failed_staging_load_leaves_tables_unchanged(
    spark, warehouse, shop_dir, messy_dir
):
    staging.refresh_staging(warehouse, read_exports(spark, shop_dir))
    before = contents(warehouse, STAGING)
    faulty_raw = dict(read_exports(spark, messy_dir))
    error_expr = F.raise_error("made-up fault").cast("int")
    faulty_raw["order_reviews"] = faulty_raw["order_reviews"].withColumn(
        "review_score", error_expr
    )

    with pytest.raises(Exception, match="made-up fault"):
        staging.refresh_staging(warehouse, faulty_raw)
    assert contents(warehouse, STAGING) == before


def test_parent_reload_that_orphans_child_rows_is_rejected(
    spark, warehouse, shop_dir, empty_dir
):
    staging.refresh_staging(
        warehouse, read_exports(spark, shop_dir), [CUSTOMERS, ORDERS]
    )
    with pytest.raises(IntegrityError, match=r"6 rows of stg.orders break foreign_key"):
        staging.refresh_staging(warehouse, read_exports(spark, empty_dir), [CUSTOMERS])
    assert warehouse.read(CUSTOMERS).count() == 3


def test_order_delete_cascades_to_child_tables(spark, warehouse, shop_dir):
    staging.refresh_staging(warehouse, read_exports(spark, shop_dir))
    delete_keys_df = spark.sql(
        "SELECT explode(array('o1', 'o1', 'unheard of', NULL)) AS order_id"
    )
    for _ in range(2):
        staging.delete_orders(warehouse, delete_keys_df)
        row_counts = [rows.total() for rows in contents(warehouse, STAGING).values()]
        assert row_counts == [1, 3, 1, 3, 5, 4, 2, 1]
    enforce(STAGING, warehouse.snapshot("stg"))


@pytest.mark.parametrize(
    ("table", "column", "value", "complaint"),
    [
        (FACT_SALES, "order_item_id", 1, r"^1 rows of dm.fact_sales break unique"),
        (
            FACT_SALES,
            "seller_sk",
            None,
            r"^5 rows of dm.fact_sales break not_null \(seller_sk\)$",
        ),
        (
            FACT_SALES,
            "order_date_id",
            20990101,
            r"^5 rows .* foreign_key \(order_date_id\)$",
        ),
        (
            FACT_SALES,
            "payment_type_sk",
            -1,
            r"^5 rows .* foreign_key \(payment_type_sk\)$",
        ),
        (DIM_PRODUCT, "product_id", "p1", r"^2 rows .* unique \(product_id\)$"),
        (
            DIM_DATE,
            "full_date",
            None,
            r"^30 rows of dm.dim_date break not_null \(full_date\)$",
        ),
    ],
)
def test_integrity_error_reports_violated_constraint(
    shop, table, column, value, complaint
):
    mart = dict(shop.snapshot("dm"))
    mart[table.name] = mart[table.name].withColumn(
        column, F.lit(value).cast(table.types[column])
    )
    with pytest.raises(IntegrityError, match=complaint):
        enforce(MART, mart)


def test_staging_and_mart_declare_21_unique_keys_and_12_foreign_keys():
    kinds = [rule.kind for rule in declared_rules([*STAGING, *MART])]
    assert (kinds.count("unique"), kinds.count("foreign_key")) == (21, 12)


def test_warehouse_can_be_reopened_from_root_directory(spark, shop):
    reopened = Warehouse(spark, shop.root, "reopened_")
    reopened.create_layers()
    publish_views(reopened)
    assert query_table(reopened, "dm.v_kpi_monthly") == query_table(
        shop, "dm.v_kpi_monthly"
    )


def test_catalog_prefix_cannot_be_reused_by_another_warehouse(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="isn't stored under"):
        Warehouse(spark, str(tmp_path), shop.prefix).create_layers()


def test_date_range_read_prunes_month_partitions(spark, warehouse, shop_dir, tmp_path):
    load_mart(warehouse, read_exports(spark, shop_dir))
    # Corrupt the January partition so that any read that scans it fails.
    for path in tmp_path.glob("**/order_month=201801/*.parquet"):
        path.write_bytes(b"not Parquet at all")

    february_df = fact.read_date_range(warehouse, 20180202, 20180228)
    assert collect_rows(february_df.select("order_id")) == [("o4",)]
    assert fact.read_date_range(warehouse, 20190101, 20191231).isEmpty()


def test_keys_without_dictionary_encoding_get_bloom_filters(
    spark, warehouse, shop_dir, tmp_path
):
    with settings(spark, {"parquet.enable.dictionary": "false"}):
        load_mart(warehouse, read_exports(spark, shop_dir))

    metadata_sql = f"parquet_metadata('{tmp_path}/*/dm/fact_sales/*/*/*.parquet')"
    bloom_columns = duckdb.sql(
        f"SELECT path_in_schema FROM {metadata_sql} WHERE bloom_filter_length > 0"
    )
    assert set(bloom_columns.fetchall()) == {
        ("customer_sk",),
        ("seller_sk",),
        ("product_sk",),
    }


def test_only_superseded_versions_and_releases_are_listed_as_unused(spark, warehouse):
    def publish_empty_version(table):
        version = warehouse.write(table, create_local_df(spark, [], table.ddl))
        warehouse.publish({table: version})
        return f"{warehouse.folder(table)}/{version.folders[0]}"

    superseded_dir = publish_empty_version(CUSTOMERS)
    publish_empty_version(CUSTOMERS)
    publish_empty_version(FACT_SALES)

    assert warehouse.unused_folders() == [superseded_dir]
    assert warehouse.superseded_releases() == [
        f"{warehouse.root}/stg/_releases/0000000001.json"
    ]


def test_member_lookup_filter_is_pushed_down_to_scan(spark, shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        sales_df = fact.read_for_member(shop, DIM_CUSTOMER, "c3")
        assert "EqualTo(customer_sk" in physical_plan(sales_df)
    assert sorted(row.order_id for row in sales_df.collect()) == ["o3", "o4"]
    assert fact.read_for_member(shop, DIM_PRODUCT, "p1").count() == 3
    assert fact.read_for_member(shop, DIM_SELLER, "nobody").isEmpty()
    assert member_sales(spark, shop.root, "seller", None).isEmpty()


def test_reports_query_stored_tables_without_modifying_them(spark, shop):
    def collect_report(name):
        return collect_rows(run_report(spark, shop.root, name).rows)

    versions = [shop.version(table) for table in (*STAGING, *MART)]
    results = dict(zip(REPORTS, run_concurrently(spark, collect_report, REPORTS)))

    assert results["transaction_by_year"] == [(2018, Decimal("220.01"))]
    assert {row[:2] for row in results["sales_by_state_and_category"]} == {
        ("SP", "books"),
        ("SP", "jogos"),
        ("SP", "unknown"),
        ("RJ", "books"),
    }
    assert versions == [shop.version(table) for table in (*STAGING, *MART)]


def test_dimension_member_is_stale_when_attribute_changes(shop):
    stored_df = shop.read(DIM_PRODUCT)
    latest_df = stored_df.replace("jogos", "games", "category_name")
    flagged_df = with_staleness(DIM_PRODUCT, stored_df, latest_df).select(
        "product_id", "is_stale"
    )
    assert dict(collect_rows(flagged_df)) == {"p1": False, "p2": True, "p3": False}


def test_items_are_shuffled_twice_when_no_parent_can_be_broadcast(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "24k"}):
        items = jobs.staged_items(spark, str(data_dir / "sf0.1"))
        plan = physical_plan(items)
    assert plan[: plan.index("FileScan")].count("Exchange") == 2
    assert not [file for file in items.inputFiles() if "raw_products" in file]
