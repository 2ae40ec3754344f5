"""Store segmentation by hourly and weekday footfall patterns."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import safe_divide, total
from tillhouse.operators.filters import filter_not_null
from tillhouse.plans.stores import filter_by_active_stores
from tillhouse.session import run_concurrently
from tillhouse.storage.workspace import materialize_with_metric

_SATURDAY = 5
_SEEDS = (1, 2, 3)


def build_store_profiles(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each active store's total visitors, weekend share and visitor shares by hour and day of week."""
    readings = filter_not_null(footfall, "traffic_date").where(F.col("in_count") > 0)
    hourly_visitors = readings.groupBy(
        F.col("shop_no").alias("warehouse"),
        F.hour("traffic_date").alias("hour"),
        F.weekday("traffic_date").alias("weekday"),
    ).agg(F.sum("in_count").alias("visitors"))

    def share(condition: Column) -> Column:
        return safe_divide(
            total(F.when(condition, F.col("visitors")), "bigint"), F.sum("visitors")
        )

    profile = [
        share(F.col(unit) == value)
        for unit, count in (("hour", 24), ("weekday", 7))
        for value in range(count)
    ]
    return (
        filter_by_active_stores(hourly_visitors, stores)
        .groupBy("warehouse")
        .agg(
            F.sum("visitors").alias("visitors"),
            share(F.col("weekday") >= _SATURDAY).alias("weekend_share"),
            F.array(*profile).alias("profile"),
        )
    )


def segment_stores(
    footfall: DataFrame, stores: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Assign each store a ``segment`` by k-means on its profile, using the lowest-cost model across several seeds."""
    distinct_count = F.size(F.collect_set(F.xxhash64("profile")))
    profiles, max_segments = materialize_with_metric(
        build_store_profiles(footfall, stores), "profiles", distinct_count
    )
    num_segments = min(num_segments, max_segments)
    if num_segments < 2:
        return profiles.drop("profile").withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.0, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("profile", "features")
    )
