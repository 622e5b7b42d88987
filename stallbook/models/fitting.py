"""Model fitting and scoring helpers that handle little or no training data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 6
"""Predictions are rounded to hide differences caused by floating-point summation order."""


def positive_probability() -> Column:
    """Return a binary classifier's probability of the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def fit_and_score(
    examples: DataFrame,
    estimator: Estimator,
    score_fn: Callable[[], Column],
    default: float,
) -> DataFrame:
    """Fit on the rows marked ``is_training`` and return the remaining rows with a ``score``.

    ``examples`` must have ``features`` and ``label`` columns. If the training label is constant,
    fitting is skipped and the score is that label, or ``default`` when there are no training rows.
    """
    training = examples.filter("is_training")
    scoring = examples.filter("NOT is_training")
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring.withColumn(
            "score", F.lit(float(default if min_label is None else min_label))
        )
    model = estimator.fit(training)
    return model.transform(scoring).withColumn("score", F.round(score_fn(), DIGITS))
