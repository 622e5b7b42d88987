"""Model tests covering held-out data, simple baselines and edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from stallbook.definitions import with_shared_ctes
from stallbook.models import (
    delivery,
    forecast,
    jobs,
    recommendations,
    reviews,
    segments,
)
from stallbook.plans.sales import RawSales, exported_sales
from stallbook.schema import ORDER_REVIEWS
from stallbook.scratch import temporary_workspace
from stallbook.session import create_local_df
from stallbook.sources.exports import read_exports
from tests import samples
from tests.support import collect_rows, run_sql, write_exports

MESSY_CUT_OFF = date(2017, 10, 20)

DELIVERED_ORDERS = """
    SELECT DISTINCT
        order_id,
        purchase_date,
        (delivered_customer_ts::DATE - purchase_date)::INT AS actual_days,
        days_late > 0 AS is_late
    FROM sold_items
"""


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def query_exact_rows(raw_dir, query):
    return run_sql(raw_dir, with_shared_ctes(query)).fetchall()


def area_under_curve(rows):
    """Return the ROC AUC: the probability that a random positive outranks a random negative."""
    scores = pandas.DataFrame(rows, columns=["id", "positive", "score"])
    positives = scores.positive.sum()
    negatives = (~scores.positive).sum()
    rank_sum = scores.score.rank()[scores.positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def scored_orders(label_expr, condition, cutoff):
    holdout_sql = (
        f"FROM ({DELIVERED_ORDERS}) WHERE {condition} AND purchase_date >= '{cutoff}'"
    )
    return with_shared_ctes(f"SELECT order_id, {label_expr} {holdout_sql}")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_delivery_model_meets_auc_threshold(spark, data_dir, scale):
    assert (
        area_under_curve(
            collect_rows(jobs.late_deliveries(spark, str(data_dir / scale)))
        )
        >= 0.62
    )


def test_features_do_not_leak_holdout_outcomes(spark, marketplace_dir):
    raw = dict(read_exports(spark, marketplace_dir))

    def build_feature_matrix():
        orders = delivery.build_order_features(
            RawSales(raw), raw["geolocation"], jobs.TRAIN_BEFORE
        )
        return numpy.array(
            [row.features for row in orders.orderBy("order_id").collect()]
        )

    baseline = build_feature_matrix()
    delay_expr = (
        f"if(order_purchase_timestamp >= '{jobs.TRAIN_BEFORE}', 30, 0) * INTERVAL 1 DAY"
    )
    delivered_col = "order_delivered_customer_date"
    raw["orders"] = raw["orders"].withColumn(
        delivered_col, F.expr(f"{delivered_col} + {delay_expr}")
    )
    numpy.testing.assert_allclose(build_feature_matrix(), baseline, atol=1e-9)


def test_review_model_uses_full_text_and_ignores_case(spark):
    train_ts = datetime(2024, 1, 1)
    test_ts = datetime(2024, 8, 1)
    # Synthetic review text.
    texts = [(f"bad{i}", 1, None, "péssimo weiß", train_ts) for i in range(9)]
    texts += [(f"good{i}", 5, "ótimo", "chegou", train_ts) for i in range(19)]
    texts += [
        ("plain", 5, None, "péssimo weiß", test_ts),
        ("shouted", 1, None, "PÉSSIMO WEISS", test_ts),
        ("at the very end", 3, None, "bla " * 20_000 + "péssimo, weiß!", test_ts),
        ("titled", 3, "Ótimo", "bla", test_ts),
        ("unseen", 3, None, "行", test_ts),
        ("no letters", 3, "ótimo", "123 📦", test_ts),
        ("off the scale", 0, None, "ótimo", test_ts),
        ("undated", 3, None, "ótimo", None),
    ]
    rows = [(review_id, "o", *rest, None) for review_id, *rest in texts]
    staged_df = create_local_df(spark, rows, ORDER_REVIEWS.ddl)
    predictions = reviews.predict_low_scores(staged_df, jobs.TRAIN_BEFORE)
    low_prob = {row.review_id: row.low_probability for row in predictions.collect()}

    assert len(low_prob) == 5
    assert low_prob["plain"] == low_prob["shouted"] == low_prob["at the very end"] > 0.8
    assert low_prob["titled"] < low_prob["unseen"] == pytest.approx(1 / 3)


def test_forecast_ignores_orders_after_training_period(spark, messy_dir):
    sales = exported_sales(spark, messy_dir)

    class SalesBeforeCutoff:
        def items(self, *columns):
            return sales.items(*columns).where(f"purchase_date < '{MESSY_CUT_OFF}'")

    with_future, without_future = (
        sorted(
            collect_rows(
                forecast.forecast_state_orders(source, MESSY_CUT_OFF).drop(
                    "actual_orders"
                )
            )
        )
        for source in (sales, SalesBeforeCutoff())
    )
    assert with_future == without_future != []
    assert all(0 <= orders < math.inf for *_, orders in without_future)


@pytest.mark.parametrize("spends", [[5, 5, 5], [-3, 0, 900, 900]])
def test_identical_buyers_share_a_segment_in_small_datasets(spark, spends):
    ddl = "recency_days int, orders int, gmv int"
    buyers = create_local_df(spark, [(7, 1, gmv) for gmv in spends], ddl)
    actual = {
        (max(row.gmv, 0), row.segment)
        for row in segments.segment_buyers(buyers).collect()
    }
    assert (
        len(actual)
        == len({segment for _, segment in actual})
        == len({max(g, 0) for g in spends})
    )


def test_personalized_recommendations_beat_best_seller_baseline(spark, tmp_path):
    # Each buyer purchases all four products in one category, one per month. The fourth is held out.
    histories = {
        f"u{buyer}": [
            f"{'abcdef'[buyer % 6]}{(buyer // 6 + month) % 4}" for month in range(4)
        ]
        for buyer in range(48)
    }
    purchases = [(buyer, month) for buyer in histories for month in range(3)]
    feeds = {
        "sellers": [("s1",)],
        "products": [
            (product, product[0])
            for products in histories.values()
            for product in products
        ],
        "customers": [samples.customer(buyer, buyer) for buyer in histories],
        "orders": [
            samples.order(f"{b}-{m}", b, bought=f"2024-0{m + 1}-01")
            for b, m in purchases
        ],
        "order_items": [
            samples.item(f"{b}-{m}", 1, histories[b][m]) for b, m in purchases
        ],
    }
    recs_by_buyer = defaultdict(list)
    for row in sorted(
        jobs.next_products(spark, write_exports(tmp_path, feeds)).collect()
    ):
        recs_by_buyer[row.customer_unique_id].append(row)

    # All 24 products sell equally, so a top-5 best-seller baseline has a hit rate of about 25%.
    for buyer, (*purchased, held_out) in histories.items():
        assert (recs_by_buyer[buyer][0].product_id, len(recs_by_buyer[buyer])) == (
            held_out,
            5,
        )
        assert recs_by_buyer[buyer][0].reason != "best_seller"
        assert not {rec.product_id for rec in recs_by_buyer[buyer]}.intersection(
            purchased
        )


class Baskets:
    """Sales stub built from (buyer, day, products). A product ID's first letter is its category."""

    def __init__(self, spark, baskets):
        rows = [
            (
                buyer,
                date(2024, 1, day),
                day,
                f"{buyer}-{day}",
                item_id,
                product,
                product[0],
            )
            for buyer, day, products in baskets
            for item_id, product in enumerate(products)
        ]
        ddl = """customer_unique_id string, purchase_date date, order_purchase_ts long,
            order_id string, order_item_id long, product_id string, category string"""
        self.items = create_local_df(spark, rows, ddl).select


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    # "zz" ranks 31st among each antecedent's successors, but first for a buyer of all three.
    antecedents = ["a", "b", "c"]
    rng = random.Random(1)
    baskets = [
        [antecedent, f"{antecedent}{n}"]
        for antecedent in antecedents
        for n in range(30)
    ] * 3
    baskets += [[antecedent, "zz"] for antecedent in antecedents] * 2 + [
        [f"z{n}"] for n in range(20)
    ] * 7
    catalogue = sorted({product for basket in baskets for product in basket})
    baskets += [rng.sample(catalogue[:-1], rng.randint(1, 6)) for _ in range(30)]
    baskets = [antecedents, ["a", *(f"a{n}" for n in range(27))], *baskets]
    monkeypatch.setattr(recommendations, "learn_weights", lambda *_: [0.2, 0.1, 0.7])
    sales = Baskets(spark, [(str(n), 1, basket) for n, basket in enumerate(baskets)])
    recs_by_buyer = defaultdict(dict)
    for row in sorted(recommendations.recommend(sales).collect()):
        recs_by_buyer[int(row.customer_unique_id)][row.product_id] = row.score

    buyer_counts = Counter(product for basket in baskets for product in basket)
    category_counts = Counter(product[0] for product in buyer_counts.elements())
    transitions = Counter(pair for basket in baskets for pair in pairwise(basket))
    antecedent_counts = Counter(antecedent for antecedent, _ in transitions.elements())

    def score_product(purchased, product):
        category_score = (
            sum(p[0] == product[0] for p in purchased)
            * buyer_counts[product]
            / category_counts[product[0]]
        )
        transition_score = sum(
            transitions[p, product] / antecedent_counts[p]
            for p in purchased
            if transitions[p, product] > 1
        )
        return 0.2 * buyer_counts[product] / category_counts.total() + (
            0.1 * category_score + 0.7 * transition_score
        ) / len(purchased)

    assert "zz" in recs_by_buyer[0]
    for buyer, purchased in enumerate(baskets):
        scores = {
            product: score_product(purchased, product)
            for product in catalogue
            if product not in purchased
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:5])
        assert list(recs_by_buyer[buyer].values()) == top_scores
        assert [scores[product] for product in recs_by_buyer[buyer]] == top_scores


def test_weight_learning_includes_rare_transitions(spark):
    train_baskets = [["a", f"b{n}"] for n in range(25)] * 3 + [["a", "c"]] * 2
    baskets = [(f"early{n}", 1, basket) for n, basket in enumerate(train_baskets)]
    baskets += [
        (f"late{n}", day, [p]) for n in range(100) for day, p in [(1, "a"), (2, "c")]
    ]
    with temporary_workspace(spark) as workspace:
        weights = recommendations.learn_weights(
            workspace, Baskets(spark, baskets).items("*")
        )
    assert weights == [0.1, 0.0, 0.9]


def test_predicts_multi_year_delivery_times(spark, tmp_path):
    feeds = samples.small_shop()
    feeds["orders"] = [
        samples.order("o1", "c1", "delivered", "2020-01-01", "2022-01-01"),
        samples.order("o2", "c2", "delivered", "2024-08-01", "2026-08-01"),
    ]
    (row,) = jobs.delivery_days(spark, write_exports(tmp_path, feeds)).collect()
    assert row.predicted_days == pytest.approx(731)


@pytest.mark.parametrize(
    "job",
    [
        jobs.late_deliveries,
        jobs.delivery_days,
        jobs.unhappy_reviews,
        jobs.orders_forecast,
        jobs.buyer_segments,
        jobs.next_products,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
