"""Predict delivery time and late-delivery probability at the time of purchase.

Both models are linear in a few features: distance, basket attributes, promised delivery time, and
target encodings of the seller and destination state. The encodings are aggregated from the training
orders, so model size does not grow with the number of sellers.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.analytics.delivery import ZIP_PREFIXES, with_distance
from stallbook.functions.arithmetic import aliased_exprs
from stallbook.models.fitting import fit_and_score, positive_probability
from stallbook.operators.joins import lookup
from stallbook.plans.sales import RawSales
from stallbook.scratch import materialize

PRIOR_ORDERS = 5
"""Pseudo-count that smooths target encodings towards the global mean when there are few orders."""

MAX_EXPONENT = 709.0
"""Upper bound on the exponent, so that exp() does not overflow a double."""

FOLDS = 5
REGULARIZATION = 0.01

_LOG_DAYS = "ln(1 + days_to_deliver)"
_TARGET_ENCODED_COLUMNS = ("seller_id", "customer_state")
_EFFECTS = ("delay", "reach")
_TARGET_ENCODINGS = tuple(
    f"{column}_{effect}" for column in _TARGET_ENCODED_COLUMNS for effect in _EFFECTS
)
_ORDER_COLUMNS = (
    "order_id",
    "is_training",
    "days_to_deliver",
    "days_late",
    "days_promised",
)
_FEATURES = (
    "distance_km / 1000",
    "sqrt(distance_km / 1000)",
    "distance_km IS NULL",
    "ln(1 + greatest(days_promised, 0))",
    "days_promised IS NULL",
    "ln(items_cnt)",
    "ln(sellers_cnt)",
    "ln(1 + greatest(freight_value, 0))",
    "ln(1 + greatest(weight_g, 0))",
    *_TARGET_ENCODINGS,
)


def predict_delivery_days(
    sales: RawSales, geolocation: DataFrame, train_before: date
) -> DataFrame:
    """Return actual and predicted delivery days for delivered orders from ``train_before`` on.

    The target is log-transformed, so the model predicts the typical delivery time and is not
    skewed by a few very slow deliveries.
    """
    orders = build_order_features(sales, geolocation, train_before).filter(
        "days_to_deliver >= 0"
    )
    scored = fit_and_score(
        orders.withColumn("label", F.expr(_LOG_DAYS)),
        LinearRegression(solver="normal", regParam=REGULARIZATION),
        lambda: F.col("prediction"),
        default=0.0,
    )
    predicted_days = F.expm1(
        F.least(F.greatest("score", F.lit(0.0)), F.lit(MAX_EXPONENT))
    )
    return scored.select(
        "order_id",
        F.col("days_to_deliver").alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )


def predict_lateness(
    sales: RawSales, geolocation: DataFrame, train_before: date
) -> DataFrame:
    """Return the late flag and its predicted probability for orders from ``train_before`` on."""
    orders = build_order_features(sales, geolocation, train_before).filter(
        "days_late IS NOT NULL"
    )
    scored = fit_and_score(
        orders.withColumn("label", F.expr("DOUBLE(days_late > 0)")),
        LogisticRegression(regParam=REGULARIZATION, maxIter=30),
        positive_probability,
        default=0.5,
    )
    return scored.selectExpr(
        "order_id", "days_late > 0 AS is_late", "score AS late_probability"
    )


def build_order_features(
    sales: RawSales, geolocation: DataFrame, train_before: date
) -> DataFrame:
    """Return one row per order with its outcome and the ``features`` known at purchase time.

    An order is complete only when its slowest parcel arrives, so distance and target encodings
    use the maximum across its parcels.
    """
    parcels = materialize(
        with_distance(_aggregate_parcels(sales, train_before), geolocation), "parcels"
    )
    max_exprs = {
        name: f"max({name})"
        for name in ("distance_km", "freight_value", *_TARGET_ENCODINGS)
    }
    total_exprs = aliased_exprs(
        sellers_cnt="count(*)", items_cnt="sum(items_cnt)", weight_g="sum(weight_g)"
    )
    features_sql = ", ".join(f"coalesce(DOUBLE({feature}), 0)" for feature in _FEATURES)
    orders = (
        _with_target_encodings(parcels)
        .groupBy(*_ORDER_COLUMNS)
        .agg(*total_exprs, *aliased_exprs(**max_exprs))
        .selectExpr(*_ORDER_COLUMNS, f"array({features_sql}) AS features")
    )
    return materialize(orders, "orders").withColumn(
        "features", array_to_vector(F.col("features"))
    )


def _aggregate_parcels(sales: RawSales, train_before: date) -> DataFrame:
    """Aggregate order items to one row per order and seller."""
    items = sales.items(
        "order_id",
        "purchase_date",
        "days_to_deliver",
        "days_late",
        "days_promised",
        "freight_value",
        "product_weight_g",
        *_TARGET_ENCODED_COLUMNS,
        *ZIP_PREFIXES,
    )
    return (
        items.withColumn(
            "is_training", F.expr(f"purchase_date < DATE '{train_before}'")
        )
        .groupBy(*_ORDER_COLUMNS, *_TARGET_ENCODED_COLUMNS, *ZIP_PREFIXES)
        .agg(
            *aliased_exprs(
                items_cnt="count(*)",
                freight_value="max(freight_value)",
                weight_g="sum(product_weight_g)",
            )
        )
    )


def _with_target_encodings(parcels: DataFrame) -> DataFrame:
    """Add smoothed mean deviations of log days (delay) and distance (reach) by seller and state.

    Encodings are computed out-of-fold to prevent target leakage into a training order's features.
    Orders to be scored use an extra fold, whose encodings include all training parcels.
    """
    fold_expr = f"if(is_training, INT(pmod(xxhash64(order_id), {FOLDS})), {FOLDS})"
    parcels = parcels.withColumn("fold", F.expr(fold_expr))
    training = parcels.filter("is_training AND days_to_deliver >= 0")

    def subtract_mean(expr: str) -> Column:
        return F.expr(expr) - training.selectExpr(f"avg({expr})").scalar()

    deviations = training.select(
        *_TARGET_ENCODED_COLUMNS,
        subtract_mean(_LOG_DAYS).alias("delay"),
        subtract_mean("distance_km / 1000").alias("reach"),
        F.expr(f"explode(array_remove(sequence(0, {FOLDS}), fold))").alias("fold"),
    )
    for column in _TARGET_ENCODED_COLUMNS:
        encoding_exprs = {
            f"{column}_{effect}": f"sum({effect}) / (count({effect}) + {PRIOR_ORDERS})"
            for effect in _EFFECTS
        }
        encodings = deviations.groupBy(column, "fold").agg(
            *aliased_exprs(**encoding_exprs)
        )
        parcels = lookup(parcels, encodings, column, "fold", how="left")
    return parcels
