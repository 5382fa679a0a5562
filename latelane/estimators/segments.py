"""Seller performance segmentation using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from latelane.functions.columns import named_columns
from latelane.functions.measures import ELIGIBLE
from latelane.operators.reports import seller_delivery_metrics
from latelane.session import materialize

SEGMENT_FEATURES = ("late_pct", "avg_delivery_days", "mean_review")
# A feature with a smaller standard deviation is constant up to floating-point error.
_MIN_STDDEV = 1e-9


def cluster_sellers(
    seller_orders: DataFrame,
    sellers: DataFrame,
    num_segments: int = 4,
    min_orders: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster reviewed sellers by standardised late rate, delivery time and mean review.

    Segments are numbered from 1 by rising mean late rate.
    """
    metrics = seller_delivery_metrics(
        seller_orders.filter(ELIGIBLE),
        sellers,
        min_orders,
        avg_delivery_days="avg(delivery_days)",
        mean_review="avg(review_score)",
    )
    profiles = materialize(
        metrics.filter("mean_review IS NOT NULL").select(
            "seller_id", "eligible_orders", *SEGMENT_FEATURES
        )
    )
    stats = profiles.agg(
        *named_columns(
            **{
                feature: f"struct(avg({feature}), stddev_pop({feature}))"
                for feature in SEGMENT_FEATURES
            }
        )
    ).first()
    scaled_features = [
        f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(SEGMENT_FEATURES, stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.selectExpr("*", "1 AS segment")

    features_df = profiles.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_features)})"))
    )
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005)
        .fit(features_df)
        .transform(features_df)
    )
    late_rates = clustered.groupBy("prediction").avg("late_pct").collect()
    cluster_order = ", ".join(
        str(cluster) for cluster, _ in sorted(late_rates, key=lambda row: row[::-1])
    )
    return clustered.selectExpr(
        *profiles.columns,
        f"int(array_position(array({cluster_order}), prediction)) AS segment",
    )
