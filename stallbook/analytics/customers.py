"""Buyers as persons: a non-null ``customer_unique_id``, across all of its customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import money_total, aliased_exprs, percent, ratio
from stallbook.functions.measures import GMV, ORDER_COUNT
from stallbook.operators.components import connected_components
from stallbook.operators.joins import lookup
from stallbook.plans.sales import Sales
from stallbook.scratch import materialize


def lifetime_value(sales: Sales) -> DataFrame:
    """Return purchase dates, orders and spend per customer, with recency as of the latest sale."""
    customer_totals = (
        sales.items("customer_unique_id", "order_id", "purchase_date", "item_value")
        .groupBy("customer_unique_id")
        .agg(
            *aliased_exprs(
                first_purchase="min(purchase_date)",
                last_purchase="max(purchase_date)",
                orders=ORDER_COUNT,
                gmv=GMV,
            )
        )
    )
    customer_totals = materialize(customer_totals, "buyers")
    latest_sale_date = customer_totals.agg(F.max("last_purchase")).scalar()
    return customer_totals.filter("customer_unique_id IS NOT NULL").select(
        "customer_unique_id",
        "first_purchase",
        "last_purchase",
        F.datediff(latest_sale_date, "last_purchase").alias("recency_days"),
        "orders",
        "gmv",
        *aliased_exprs(aov=ratio("gmv", "orders")),
    )


def cohorts(sales: Sales) -> DataFrame:
    """Compute monthly retention and GMV for cohorts defined by month of first purchase."""
    customer_window = Window.partitionBy("customer_unique_id")
    monthly_sales = (
        sales.items("customer_unique_id", "purchase_month", "item_value")
        .filter("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id", "purchase_month")
        .agg(*aliased_exprs(gmv=GMV))
        .withColumn("cohort_month", F.min("purchase_month").over(customer_window))
    )
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    retention = percent("customers", "max(customers) OVER (PARTITION BY cohort_month)")
    months_since = "INT(months_between(purchase_month, cohort_month))"
    return (
        monthly_sales.groupBy("cohort_month", *aliased_exprs(months_since=months_since))
        .agg(*aliased_exprs(customers="count(*)", gmv=money_total("gmv")))
        .select(
            "cohort_month",
            "months_since",
            "customers",
            *aliased_exprs(retention_pct=retention),
            "gmv",
        )
    )


def identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group ``customer_unique_id`` values that are transitively linked by a shared ``customer_id``.

    Each unique id gets an edge only to the smallest unique id with the same ``customer_id``, which
    yields the same connected components as linking every pair.
    """
    edges = raw_customers.selectExpr("customer_id", "customer_unique_id AS node")
    edges = edges.dropna().distinct()
    canonical_ids = edges.groupBy("customer_id").agg(*aliased_exprs(owner="min(node)"))
    edges = materialize(
        lookup(edges, canonical_ids, "customer_id").select("node", "owner"), "claims"
    )

    nodes = edges.groupBy("node").agg(*aliased_exprs(owned="count_if(node = owner)"))
    nodes = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "node AS customer_unique_id", "coalesce(component, node) AS group_id", "owned"
    )
    nodes = materialize(nodes, "persons")
    group_stats = nodes.groupBy("group_id").agg(
        *aliased_exprs(group_size="count(*)", customer_ids="sum(owned)")
    )
    return lookup(nodes, group_stats, "group_id").select(
        "customer_unique_id", "group_id", "group_size", "customer_ids"
    )
