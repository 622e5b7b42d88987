"""Test sketch estimates against exact results."""

import pytest

from stallbook.analytics import sketches
from stallbook.definitions import with_shared_ctes
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["large", "messy", "empty"])
def raw_dir(request, data_dir):
    if request.param == "large":
        return str(data_dir / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_rows(raw_dir, query):
    return run_sql(raw_dir, with_shared_ctes(query)).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_finds_best_sellers(result_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.product_id: row.items_est for row in result_rows}
    assert all(
        product_id in estimates
        for product_id, count in exact_counts.items()
        if count >= 0.002 * total
    )
    assert all(row.total_items == total for row in result_rows)
    for product_id, estimate in estimates.items():
        assert exact_counts[product_id] >= 0.001 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * total


def test_finds_best_sellers_when_cardinality_far_exceeds_sketch_capacity(spark):
    class LongTailSales:
        def items(self, *_):
            product_id_expr = "if(id % 5 = 0, 'hit' || INT(sqrt(id / 16)), STRING(id))"
            return spark.range(0, 400_000, 1, 40).selectExpr(
                f"{product_id_expr} AS product_id"
            )

    exact_counts = dict(
        collect_rows(LongTailSales().items().groupBy("product_id").count())
    )
    result_rows = sketches.best_sellers(LongTailSales()).collect()
    assert len(result_rows) > 20
    assert_finds_best_sellers(result_rows, exact_counts)
