"""Predict the probability that a listing's price is cut within a week.

Sellers who have cut often and recently tend to cut again. Every earlier day whose following week is
fully observed is a training example. The features have low cardinality, so the examples are
pre-aggregated, and the logistic regression iterates over the counts instead of over the listings.
"""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.days import build_day_filter
from rooftally.operators.calendar import get_latest_days
from rooftally.operators.lifecycle import compute_price_changes
from rooftally.schemas import LISTING_KEY, LISTING_DAY_KEYS
from rooftally.sources.scratch import materialize

HORIZON_DAYS = 7

# Point-in-time listing features, bucketed to keep the number of combinations small.
_FEATURE_EXPRS = {
    "cuts_level": "round(2 * ln(1 + cuts))",
    "cut_rate": "round(40 * cuts / (days_seen + 14))",
    "seen_level": "round(ln(days_seen))",
    "age_level": "round(ln(1 + greatest(datediff(snapshot_date, listed_date), days_seen)))",
    "cut_lately": f"if(datediff(snapshot_date, last_cut) < {HORIZON_DAYS}, 1.0D, 0.0D)",
}

# Additive smoothing: every group gets a pseudo-count of 0.1 examples with a cut rate of 10%,
# which keeps the coefficients finite when a group contains only one class.
_PRIOR_WEIGHT = _PRIOR_SHARE = 0.1
_SMOOTHED_CUT_RATE_SQL = f"(sum(cut) + {_PRIOR_WEIGHT * _PRIOR_SHARE}D) / (sum(examples) + {_PRIOR_WEIGHT}D) AS share_cut"


def predict(listings_df: DataFrame, runs_df: DataFrame, cutoff: date) -> DataFrame:
    """Score each city's latest snapshot as of the cutoff, without using any later data.

    ``was_cut`` is the ground truth for evaluation: whether the price was cut after the cutoff.
    """
    history_window = Window.partitionBy(LISTING_KEY).orderBy("snapshot_date")
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cut_date = F.expr("if(move < 0, snapshot_date, NULL)")
    is_scoring_row = build_day_filter(
        get_latest_days(runs_df.filter(F.col("snapshot_date") <= cutoff))
    )
    is_training_row = F.date_add("snapshot_date", HORIZON_DAYS) <= cutoff
    # There is at most one row per day, so the next HORIZON_DAYS rows cover the whole horizon.
    next_cut_date = F.min(cut_date).over(history_window.rowsBetween(1, HORIZON_DAYS))
    is_cut_within_horizon = F.datediff(next_cut_date, "snapshot_date") <= HORIZON_DAYS

    history_df = compute_price_changes(listings_df, runs_df, "listed_date").withColumns(
        {
            "cuts": F.count(cut_date).over(history_window),
            "days_seen": F.count("*").over(history_window),
            "last_cut": F.max(cut_date).over(history_window),
            "outcome": F.when(
                is_training_row, F.when(is_cut_within_horizon, 1).otherwise(0)
            ),
            "was_cut": F.coalesce(
                F.max(cut_date).over(full_window) > cutoff, F.lit(False)
            ),
        }
    )
    # A single aggregation keeps each scoring row in its own group and reduces all other rows to counts.
    scoring_key = F.when(is_scoring_row, F.struct(*LISTING_DAY_KEYS, "was_cut")).alias(
        "scored"
    )
    features = [F.expr(f"{expr} AS {name}") for name, expr in _FEATURE_EXPRS.items()]
    counts_df = materialize(
        history_df.groupBy(scoring_key, "snapshot_date", *features).agg(
            F.count("outcome").alias("examples"), F.sum("outcome").alias("cut")
        )
    )
    scores_df = _fit_and_score(
        counts_df.filter("scored IS NOT NULL"), counts_df.filter("examples > 0")
    )
    return scores_df.select("scored.*", F.round("chance", 6).alias("cut_probability"))


def roc_area(predictions_df: DataFrame) -> DataFrame:
    """Return the class counts and, if both classes are present, the area under the ROC curve."""
    scores_df = predictions_df.groupBy(
        "cut_probability", F.col("was_cut").cast("double").alias("label")
    ).count()
    scores_df = materialize(scores_df)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="cut_probability", weightCol="count", numBins=0
    )
    auc = F.when(F.expr("cut > 0 AND kept > 0"), evaluator.evaluate(scores_df))
    class_counts_df = scores_df.selectExpr(
        "sum(if(label = 1, count, 0)) AS cut", "sum(if(label = 0, count, 0)) AS kept"
    )
    return class_counts_df.withColumn("roc_area", auc)


def _fit_and_score(scoring_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    weight = F.sum("examples").alias("weight")
    train_df = counts_df.groupBy(*_FEATURE_EXPRS).agg(
        weight, F.expr(_SMOOTHED_CUT_RATE_SQL)
    )
    # Add pseudo-observations at the origin and at each feature's unit vector, so that the regression
    # has a unique solution even with very few examples.
    prior_df = scoring_df.sparkSession.range(
        -1, len(_FEATURE_EXPRS), numPartitions=1
    ).selectExpr(
        *[f"double(id = {axis})" for axis in range(len(_FEATURE_EXPRS))],
        f"{_PRIOR_WEIGHT}D",
        f"{_PRIOR_SHARE}D",
    )
    train_df = materialize(train_df.union(prior_df))
    assembler = VectorAssembler(inputCols=list(_FEATURE_EXPRS), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="share_cut",
        weightCol="weight",
        predictionCol="chance",
        regParam=0.001,
    )
    model = regression.fit(assembler.transform(train_df))
    return _calibrate_to_median_week(
        model.transform(assembler.transform(scoring_df)), counts_df
    )


def _calibrate_to_median_week(scores_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Rescale the odds so that the mean prediction approximates the median weekly cut rate.

    A market-wide wave of cuts raises every seller's cut count at once. The regression attributes
    that to individual seller behaviour and would otherwise overpredict cuts afterwards.
    """
    weekly_rates_df = counts_df.groupBy("snapshot_date").agg(
        F.expr(_SMOOTHED_CUT_RATE_SQL)
    )
    median_rate = weekly_rates_df.agg(F.median("share_cut")).first()[0] or _PRIOR_SHARE
    predicted_rate = scores_df.agg(F.avg("chance")).first()[0] or median_rate
    odds_ratio = median_rate / (1 - median_rate) * (1 - predicted_rate) / predicted_rate
    probability = F.col("chance")
    return scores_df.withColumn(
        "chance",
        probability * odds_ratio / (1 - probability + probability * odds_ratio),
    )
