"""Tests for reports on the small shop dataset against hand-computed results."""

import json

import pytest

from stallbook.plans.sales import exported_sales
from stallbook.reports import dashboard, jobs
from stallbook.reports.export import NO_STATUS_NOTE, export_dashboard
from tests.support import physical_plan, collect_rows, settings

EXPECTED_REPORTS = {
    jobs.monthly_kpis: "2018 1 2 180.01 4.33; 2018 2 2 40.00 None",
    jobs.sales_by_state: "SP 3 200.00; RJ 1 20.01",
    jobs.category_item_revenue: "books 3 120.00; jogos 1 50.00; unknown 1 30.00",
    jobs.delivery_by_month: "2018 1 2 1.33; 2018 2 1 None",
    jobs.last_payment_mix: "transfer 1 35.00;  1 20.01; voucher 1 20.00; unknown 1 0.00",
    jobs.monthly_gmv: "2018-01-01 180.01 2 90.01; 2018-02-01 40.00 2 20.00",
    jobs.review_distribution: "3 1 33.33; 5 2 66.67",
    jobs.delivery_by_state: "RJ 0.00 0.00 1; SP 2.00 100.00 2",
    jobs.category_shares: "books 135.01 61.37 3; jogos 50.00 22.73 1; unknown 35.00 15.91 1",
    jobs.overview: "4 220.01 2 4.333",
    jobs.daily_trend: "2018-01-06 1 160.00; 2018-01-07 1 20.01; "
    "2018-02-01 1 35.00; 2018-02-02 1 5.00",
    jobs.hourly_trend: "2018-01-06 10:00 1 160.00; 2018-01-07 23:00 1 20.01; "
    "2018-02-01 00:00 1 35.00; 2018-02-02 10:00 1 5.00",
    jobs.sales_by_year: "2018 220.01",
    jobs.best_categories: "books 3; jogos 1; unknown 1",
    jobs.items_by_payment_type: "unknown 2; voucher 2; transfer 1",
    jobs.sales_by_weekday: "4 Thu 1 35.00; 5 Fri 1 5.00; 6 Sat 1 160.00; 7 Sun 1 20.01",
    jobs.sales_by_hour: "0 1 35.00; 10 2 165.00; 23 1 20.01",
    jobs.state_table: "False SP 3 200.00 66.67; False RJ 1 20.01 20.01; True Total 4 220.01 55.00",
    jobs.category_table: "False books 3 135.01 45.00 1.00 None; "
    "False jogos 1 50.00 50.00 1.00 None; False unknown 1 35.00 35.00 1.00 None; "
    "True Total 4 220.01 55.00 1.25 None",
    jobs.category_cancellations: "False books 3 135.01 45.00 1.00 0.0000; "
    "False jogos 1 50.00 50.00 1.00 0.0000; False unknown 1 35.00 35.00 1.00 1.0000; "
    "True Total 4 220.01 55.00 1.25 0.2500",
}


@pytest.mark.parametrize("job", EXPECTED_REPORTS)
def test_report_matches_expected_output(spark, shop_dir, job):
    rows = collect_rows(job(spark, shop_dir))
    assert "; ".join(" ".join(map(str, row)) for row in rows) == EXPECTED_REPORTS[job]


@pytest.mark.parametrize(
    ("given", "meant"),
    [("HOUR", "hour"), ("day", "day"), ("week", "day"), (None, "day")],
)
def test_parse_grain_defaults_to_day(given, meant):
    assert dashboard.parse_grain(given) == meant


@pytest.mark.parametrize(
    ("given", "meant"), [(0, 1), (99, 30), ("8", 8), ("abc", 10), (2.5, 10), (None, 10)]
)
def test_parse_limit_clamps_to_range_or_uses_default(given, meant):
    assert dashboard.parse_limit(given) == meant


def test_report_prunes_unused_tables_and_columns(spark, shop_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(jobs.daily_trend(spark, shop_dir))
    assert plan.count("FileScan") == 5
    for unused in (
        "raw_order_reviews",
        "raw_order_payments",
        "customer_city",
        "order_approved_at",
    ):
        assert unused not in plan


def export_and_read_documents(spark, raw_dir, output_dir, **options):
    export_dashboard(spark, exported_sales(spark, raw_dir), str(output_dir), **options)
    return {
        path.stem: json.loads(path.read_text()) for path in output_dir.glob("*.json")
    }


def test_exported_documents_match_dashboard_schema(spark, shop_dir, tmp_path):
    documents = export_and_read_documents(spark, shop_dir, tmp_path, limit="2")

    assert len(documents) == 10
    assert documents["kpi_overview"] == {
        "orders_cnt": 4,
        "gmv_brl": 220.01,
        "unique_customers": 2,
        "avg_review": 4.333,
    }
    assert documents["best_category_by_orders"] == {
        "labels": ["books", "jogos"],
        "orders": [3, 1],
        "limit": 2,
    }
    assert documents["orders_revenue_by_hour"] == {
        "labels": ["0", "10", "23"],
        "orders": [1, 2, 1],
        "gross_revenue": [35.0, 165.0, 20.01],
    }
    assert documents["sales_trend_hour"]["grain"] == "hour"
    assert documents["state_key_metrics"] == {
        "rows": [
            {"state": "SP", "total_orders": 3, "gross_revenue": 200.0, "aov": 66.67},
            {"state": "RJ", "total_orders": 1, "gross_revenue": 20.01, "aov": 20.01},
        ],
        "total": {
            "state": "Total",
            "total_orders": 4,
            "gross_revenue": 220.01,
            "aov": 55.0,
        },
    }
    assert documents["category_key_metrics"]["total"]["cancel_rate"] is None
    assert documents["category_key_metrics"]["note"] == NO_STATUS_NOTE


def test_documents_without_sales_have_empty_lists_and_zero_totals(
    spark, empty_dir, tmp_path
):
    documents = export_and_read_documents(spark, empty_dir, tmp_path, with_status=True)

    assert documents["payment_mix"] == {"labels": [], "counts": []}
    assert documents["category_key_metrics"]["rows"] == []
    assert documents["category_key_metrics"]["total"]["cancel_rate"] == 0


def test_export_does_not_overwrite_existing_files(spark, shop_dir, tmp_path):
    (tmp_path / "payment_mix.json").write_text("{}")
    with pytest.raises(FileExistsError):
        export_and_read_documents(spark, shop_dir, tmp_path)
    assert [path.read_text() for path in tmp_path.glob("*.json")] == ["{}"]
