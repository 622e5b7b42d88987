"""Segment buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import numpy
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEATURES = ("DOUBLE(recency_days)", "ln(1 + orders)", "ln(1 + greatest(gmv, 0))")


def segment_buyers(
    buyers: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``segment`` column to lifetime value rows using k-means on standardised features.

    Segments are numbered from 0 in ascending order of centroid spend, so that labels keep their
    meaning across runs.
    """
    feature_stats = buyers.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", F.lit(0))

    scaled_features = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    buyer_features = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(buyer_features)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    segment_by_cluster = F.lit(numpy.argsort(numpy.argsort(centroid_spend)).tolist())
    return model.transform(buyer_features).select(
        *buyers.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )
