"""Tests for reconciliation, change history and data quality jobs against hand-computed results."""

from decimal import Decimal

import pytest

from stallbook.analytics import jobs as analytics
from stallbook.analytics.quality import SUSPECT_ROW_CHECKS
from stallbook.plans import history
from stallbook.plans import jobs as plans
from stallbook.schema import CUSTOMERS
from stallbook.session import create_local_df
from tests import samples
from tests.samples import at, customer, item, order
from tests.support import collect_rows, write_exports

FINDINGS = [
    (table, finding)
    for table, findings in SUSPECT_ROW_CHECKS.items()
    for finding in findings
]


def test_raw_item_value_reconciles_to_sold_and_rejected_items(spark, shop_dir):
    assert sorted(collect_rows(plans.item_value_by_outcome(spark, shop_dir))) == [
        ("sold", 5, Decimal("220.01"), Decimal("88.00")),
        ("undated_order", 1, Decimal("10.00"), Decimal("4.00")),
        ("unknown_order", 1, Decimal("10.00"), Decimal("4.00")),
        ("unknown_product", 1, Decimal("10.00"), Decimal("4.00")),
    ]


def test_quality_checks_flag_invalid_rows_but_not_valid_or_null_rows(spark, tmp_path):
    early, late = at("2024-01-01"), at("2024-01-02")
    # Synthetic violations: each table has four rows, and exactly one row fails each check.
    feeds = {
        "customers": [
            ("c", "u", "01000", "x", "SP"),
            ("c", "u", "1000", "x", "SP\n"),
            (),
            (),
        ],
        "sellers": [("s", "01000", "x", "SP"), ("s", "0100a", "x", "sp"), (), ()],
        "products": [("p", "café", 1, 1, 1, 1), ("p", "CAFÉ", 1, 1, 1, 0), (), ()],
        "orders": [
            ("o", "c", "delivered", early, early, late, late),
            ("o", "c", "shipped\t", late, early, late, early),
            order("o", "c", "delivered"),
            (),
        ],
        "order_items": [
            item("o", 1, "p", "0.01", "0"),
            item("o", 1, "p", "0", "-0.01"),
            (),
            (),
        ],
        "order_payments": [
            ("o", 1, "voucher", 1, Decimal(1)),
            ("o", 1, "", 0, Decimal(0)),
            (),
            (),
        ],
        "order_reviews": [
            ("r", "o", 5, None, None, early, early),
            ("r", "o", 0, None, None, late, early),
            ("r", "o", 1),
            (),
        ],
    }
    report = collect_rows(
        analytics.suspect_values(spark, write_exports(tmp_path, feeds))
    )
    assert sorted(report) == sorted(
        (*finding, 4, 1, Decimal(25)) for finding in FINDINGS
    )


def test_empty_feeds_have_no_suspect_rows(spark, empty_dir):
    report = collect_rows(analytics.suspect_values(spark, empty_dir))
    assert sorted(report) == sorted((*finding, 0, 0, None) for finding in FINDINGS)


def test_untranslated_category_is_matched_by_normalized_name(spark, tmp_path):
    feeds = samples.small_shop()
    feeds["category_translation"] += [(" JOGOS\t", "games"), ("Jogos", None)]
    feeds["products"][0] = ("p1", "revistas")
    assert collect_rows(
        analytics.untranslated_categories(spark, write_exports(tmp_path, feeds))
    ) == [
        ("revistas", 1, 3, Decimal("135.01"), None),
        ("jogos", 1, 1, Decimal("50.00"), "games"),
    ]


def test_customer_history_has_three_versions_after_reverted_change(spark, warehouse):
    def record_snapshot(export_no, **states):
        rows = [
            customer(customer_id, state=state) for customer_id, state in states.items()
        ]
        history.record_export(
            warehouse, create_local_df(spark, rows, CUSTOMERS.ddl), export_no
        )

    record_snapshot(8, mover="SP", settled=None, dormant="BA")
    record_snapshot(9, mover=None, settled=None, newcomer="RJ")
    record_snapshot(11, mover="SP", newcomer="RJ")
    record_snapshot(9, mover=None, settled=None, newcomer="RJ")
    with pytest.raises(ValueError, match="older"):
        record_snapshot(10, mover="MG")

    columns = ["customer_id", "from_export", "until_export", "customer_state"]
    assert sorted(
        collect_rows(history.customer_history(warehouse).select(columns))
    ) == [
        ("dormant", 8, None, "BA"),
        ("mover", 8, 9, "SP"),
        ("mover", 9, 11, None),
        ("mover", 11, None, "SP"),
        ("newcomer", 9, None, "RJ"),
        ("settled", 8, None, None),
    ]


def test_refresh_of_messy_feeds_satisfies_all_constraints(spark, messy_dir):
    audit_summary = (
        plans.audit_stored_tables(spark, messy_dir)
        .groupBy("kind", "violations")
        .count()
    )
    expected = [("foreign_key", 0, 12), ("not_null", 0, 32), ("unique", 0, 21)]
    assert sorted(collect_rows(audit_summary)) == expected
