"""Market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import aliased_exprs, percent
from stallbook.operators.components import connected_components
from stallbook.operators.cooccurrence import find_cooccurring_items
from stallbook.operators.joins import lookup
from stallbook.plans.sales import Sales
from stallbook.scratch import materialize


def product_families(sales: Sales) -> DataFrame:
    """Find connected components of products that are bought together in at least two orders.

    Returns one row per linked product with its degree (``links``), and its component's smallest
    product id and size.
    """
    cooccurrences = find_cooccurring_items(
        sales.items("order_id", "product_id").toDF("basket", "item")
    )
    components = connected_components(cooccurrences.spanning_pairs).toDF(
        "product_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        *aliased_exprs(group_size="count(*)")
    )
    return (
        lookup(components, group_sizes, "group_id")
        .join(
            cooccurrences.counts.withColumnRenamed("item", "product_id"), "product_id"
        )
        .select("product_id", "links", "group_id", "group_size")
    )


def frequent_categories(
    sales: Sales, min_orders: int = 5, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find category itemsets that appear in at least ``min_orders`` and ``min_share`` of orders.

    Parallel FP-growth only extends frequent itemsets, so it never enumerates a basket's subsets.
    """
    items = sales.items("order_id", "category").distinct()
    baskets = items.groupBy("order_id").agg(
        *aliased_exprs(items="collect_list(category)")
    )
    baskets = materialize(baskets.select("items"), "category-baskets")
    basket_count = baskets.count()
    min_support_count = max(min_orders, math.ceil(min_share * basket_count), 1)
    if min_support_count > basket_count:
        itemsets = baskets.selectExpr("items", "0L AS freq").limit(0)
    else:
        # FP-growth takes a fraction and rounds the count up; subtract 0.5 to absorb float error.
        itemsets = (
            FPGrowth(minSupport=(min_support_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.selectExpr(
        "array_join(sort_array(items), '|') AS categories",
        "size(items) AS set_size",
        "freq AS orders",
        f"{percent('freq', str(basket_count))} AS support_pct",
    )
