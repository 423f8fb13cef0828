"""Segment the market by running k-means on the area and unit price of current listings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import YUAN_PER_PRICE_UNIT
from rooftally.operators.calendar import IS_PRICED, current_listings
from rooftally.schemas import LISTING_KEYS
from rooftally.sources.scratch import materialize

FEATURES = ["log_price", "log_area"]


def assign_segments(
    listings_df: DataFrame, runs_df: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` to each priced current listing, clustering all cities together.

    K-means is fitted on the distinct feature vectors, weighted by their number of homes. Each home is
    then assigned to the nearest centroid.
    """
    homes_df = materialize(
        current_listings(
            listings_df.filter(IS_PRICED), runs_df, "total_price", "gross_area"
        ).selectExpr(
            *LISTING_KEYS,
            f"ln(double(total_price * {YUAN_PER_PRICE_UNIT}) / gross_area) AS log_price",
            "ln(gross_area) AS log_area",
        )
    )
    feature_stats = homes_df.select(
        [F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    standardized_cols = [
        (F.col(name) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]

    features = array_to_vector(F.array(*standardized_cols)).alias("features")
    points_df = materialize(
        homes_df.groupBy(FEATURES)
        .agg(F.count("*").alias("homes"))
        .select(features, "homes")
    )
    if points_df.count() < 2:
        # Clustering needs at least two distinct points.
        return homes_df.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments,
        weightCol="homes",
        predictionCol="segment",
        seed=seed,
        maxIter=100,
        tol=0.01,
    )
    return (
        kmeans.fit(points_df).transform(homes_df.select("*", features)).drop("features")
    )


def summarize_segments(assignments_df: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, the latter also in yuan per square metre and square metres."""
    centroids_df = assignments_df.groupBy("segment").agg(
        F.count("*").alias("listing_count"),
        *[F.avg(name).alias(name) for name in FEATURES],
    )
    return centroids_df.selectExpr(
        "*", "exp(log_price) AS unit_price", "exp(log_area) AS gross_area"
    )
