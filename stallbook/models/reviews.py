"""Predict low review scores from review text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.functions.dates import day_of
from stallbook.operators.joins import lookup
from stallbook.scratch import materialize

MAX_LOW_SCORE = 2

PRIOR_REVIEWS = 10
"""Pseudo-count that smooths each word towards the class prior, limiting the effect of rare words."""


def predict_low_scores(reviews: DataFrame, train_before: date) -> DataFrame:
    """Predict the probability of a score of 1 or 2 for written reviews from ``train_before`` on.

    Uses naive Bayes over the distinct, case-folded words in the title and message. The model is a
    table of word weights joined to the tokens, so vocabulary size is unbounded. Unseen words have
    zero weight, and weights are summed as decimals so that identical texts get identical scores.
    """
    normalized_text = (
        "lower(upper(concat_ws(' ', review_comment_title, review_comment_message)))"
    )
    tokenized = reviews.filter(
        r"review_score BETWEEN 1 AND 5 AND review_comment_message RLIKE '\\p{L}' "
        "AND review_creation_date IS NOT NULL"
    ).selectExpr(
        "review_id",
        f"review_score <= {MAX_LOW_SCORE} AS is_low",
        f"{day_of('review_creation_date')} < DATE '{train_before}' AS is_training",
        rf"array_distinct(regexp_extract_all({normalized_text}, '[\\p{{L}}\\p{{M}}]+', 0)) AS words",
    )
    tokenized = materialize(tokenized, "review-words")
    training = tokenized.filter("is_training")
    (low_prior,) = training.selectExpr(
        "(count_if(is_low) + 1) / (count(*) + 2)"
    ).first()
    prior_log_odds = f"ln({low_prior}D / {1 - low_prior}D)"

    low_count = f"count_if(is_low) + {PRIOR_REVIEWS * low_prior}D"
    other_count = f"count_if(NOT is_low) + {PRIOR_REVIEWS * (1 - low_prior)}D"
    weights = (
        training.select("is_low", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *aliased_exprs(
                weight=f"CAST(ln(({low_count}) / ({other_count})) - {prior_log_odds} AS DECIMAL(12,8))"
            )
        )
    )
    words = tokenized.filter("NOT is_training").select(
        "review_id", "is_low", F.explode_outer("words").alias("word")
    )
    log_odds = f"{prior_log_odds} + coalesce(sum(weight), 0)"
    return (
        lookup(words, weights, "word", how="left")
        .groupBy("review_id", "is_low")
        .agg(*aliased_exprs(low_probability=f"1 / (1 + exp(-({log_odds})))"))
    )
