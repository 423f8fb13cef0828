"""Predict a home's asking price from its location and attributes.

The log price per square metre is modelled as a location level plus attribute effects. The effects
are low-dimensional and fitted by ridge regression. Locations have high cardinality, so their levels
stay in a table that Spark aggregates and joins; a location with few homes is shrunk towards its parent.
"""

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import trim
from rooftally.operators.calendar import IS_PRICED, current_listings
from rooftally.operators.joins import lookup_join
from rooftally.schemas import COMMUNITY_KEY
from rooftally.sources.scratch import materialize

ATTRIBUTE_COLUMNS = [
    "layout",
    "orientation",
    "floor_band",
    "decoration",
    "elevator",
    "property_use",
    "tenure",
    "building_type",
]
LOCATION_COLUMNS = ["city", "district", "subarea", "community"]

_NUM_HASHED_FEATURES = 512

# Weight of the parent location's level in the shrinkage estimate, as a pseudo-count of homes.
_PRIOR_WEIGHT = 0.25

# Clip labels to this log ratio to limit the influence of outliers such as mistyped prices.
_MAX_LOG_ERROR = math.log(2)


def get_current_homes(
    listings_df: DataFrame, runs_df: DataFrame, is_held_out: Column
) -> DataFrame:
    """Return the priced homes in each city's latest snapshot, with a ``held_out`` flag."""
    fields = [*LOCATION_COLUMNS[1:], *ATTRIBUTE_COLUMNS, "total_price", "gross_area"]
    homes_df = current_listings(listings_df.filter(IS_PRICED), runs_df, *fields)
    return materialize(homes_df.withColumn("held_out", is_held_out))


def predict(homes_df: DataFrame) -> DataFrame:
    """Add ``predicted_price``, training only on the homes that are not held out."""
    # Null out the target for held-out homes to prevent leakage into training.
    log_unit_price = F.expr("if(held_out, NULL, ln(total_price) - ln(gross_area))")
    labeled_df = homes_df.withColumn("rate", log_unit_price)
    adjusted_df = materialize(
        _add_attribute_effects(labeled_df).withColumn("rate", F.expr("rate - effect"))
    )
    prediction = F.expr("gross_area * exp(level + effect) AS predicted_price")
    return lookup_join(
        adjusted_df, _estimate_location_levels(adjusted_df), LOCATION_COLUMNS
    ).select(*homes_df.columns, prediction)


def evaluate_holdout(predictions_df: DataFrame) -> DataFrame:
    """Compute the median relative holdout error of the model and of a district median unit price baseline."""
    unit_prices_df = predictions_df.filter("NOT held_out").selectExpr(
        "city", "district", "double(total_price) / gross_area AS rate"
    )
    median_unit_price = F.percentile_approx("rate", 0.5).alias("rate")
    global_median = F.lit(unit_prices_df.agg(median_unit_price).first()[0]).cast(
        "double"
    )
    district_medians_df = unit_prices_df.groupBy("city", "district").agg(
        median_unit_price
    )
    holdout_df = lookup_join(
        predictions_df.filter("held_out"),
        district_medians_df,
        ["city", "district"],
        "left",
    )
    estimates = {
        "model_error": F.col("predicted_price"),
        "baseline_error": F.coalesce("rate", global_median) * F.col("gross_area"),
    }
    return holdout_df.agg(
        F.count("*").alias("held_out_homes"),
        *[
            F.percentile_approx(F.abs(estimate / F.col("total_price") - 1), 0.5).alias(
                name
            )
            for name, estimate in estimates.items()
        ],
    )


def _add_attribute_effects(labeled_df: DataFrame) -> DataFrame:
    """Add the attribute ``effect``, fitted on each home's premium over its leave-one-out community mean."""
    train_df = labeled_df.filter("rate IS NOT NULL")
    community_totals_df = train_df.groupBy(COMMUNITY_KEY).agg(
        F.count("*").alias("homes"), F.sum("rate").alias("rates")
    )
    premium = F.expr("rate - (rates - rate) / (homes - 1)")
    examples_df = lookup_join(
        train_df, community_totals_df.filter("homes > 1"), COMMUNITY_KEY
    ).withColumn(
        "premium",
        F.least(F.greatest(premium, F.lit(-_MAX_LOG_ERROR)), F.lit(_MAX_LOG_ERROR)),
    )
    examples_df = materialize(_add_features(examples_df).select("features", "premium"))
    if examples_df.filter("abs(premium) > 1e-9").isEmpty():
        return labeled_df.withColumn("effect", F.lit(0.0))
    regression = LinearRegression(
        labelCol="premium", predictionCol="effect", regParam=0.002, solver="normal"
    )
    return (
        regression.fit(examples_df)
        .transform(_add_features(labeled_df))
        .select(*labeled_df.columns, "effect")
    )


def _add_features(homes_df: DataFrame) -> DataFrame:
    input_cols = {f"{name}_value": trim(name) for name in ATTRIBUTE_COLUMNS}
    input_cols["log_area"] = F.ln("gross_area")
    hasher = FeatureHasher(
        inputCols=list(input_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(homes_df.withColumns(input_cols))


def _estimate_location_levels(adjusted_df: DataFrame) -> DataFrame:
    """Estimate each observed location's ``level`` with hierarchical shrinkage from city to community."""
    sum_exprs = [F.sum("homes").alias("homes"), F.sum("rates").alias("rates")]
    locations_df = materialize(
        adjusted_df.groupBy(LOCATION_COLUMNS).agg(
            F.count("rate").alias("homes"), F.sum("rate").alias("rates")
        )
    )
    global_mean = locations_df.selectExpr("try_divide(sum(rates), sum(homes))").first()[
        0
    ]
    shrinkage_sql = f"(coalesce(rates, 0) + {_PRIOR_WEIGHT} * level) / (homes + {_PRIOR_WEIGHT}) AS level"
    levels_df = locations_df.groupBy("city").agg(
        *sum_exprs, F.lit(global_mean).cast("double").alias("level")
    )
    levels_df = levels_df.selectExpr("city", shrinkage_sql)
    for depth in range(2, len(LOCATION_COLUMNS) + 1):
        with_parent_df = lookup_join(
            locations_df.groupBy(LOCATION_COLUMNS[:depth]).agg(*sum_exprs),
            levels_df,
            LOCATION_COLUMNS[: depth - 1],
        )
        levels_df = with_parent_df.selectExpr(*LOCATION_COLUMNS[:depth], shrinkage_sql)
    return levels_df
