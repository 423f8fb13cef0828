"""Learned estimates. Each logs how well it did and adds that to ``evaluations/`` in a warehouse."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.models import asking_price, cut_risk, deals, segments
from rooftally.schemas import LISTING_KEYS
from rooftally.sources.inputs import Inputs
from rooftally.sources.scratch import materialize
from rooftally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def asking_price_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict each current home's asking price from its location and attributes, using a 20% holdout set."""
    inputs = Inputs(spark, data_dir)
    homes = asking_price.get_current_homes(
        inputs.listings, inputs.runs, F.col("listing_id") % 5 == 0
    )
    predictions = asking_price.predict(homes)
    _save_summary(
        Warehouse(spark, out),
        "asking_price",
        asking_price.evaluate_holdout(predictions),
    )
    return predictions.select(
        *LISTING_KEYS, "held_out", "total_price", "predicted_price"
    )


def price_cut_risk(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict the probability of a price cut within a week, using data as of a week before the last run."""
    inputs = Inputs(spark, data_dir)
    cutoff = _get_cutoff_date(inputs.runs, cut_risk.HORIZON_DAYS)
    predictions = cut_risk.predict(inputs.listings, inputs.runs, cutoff)
    _save_summary(Warehouse(spark, out), "cut_risk", cut_risk.roc_area(predictions))
    return predictions


def market_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster current listings into eight segments by size and price level."""
    inputs = Inputs(spark, data_dir)
    assignments = segments.assign_segments(inputs.listings, inputs.runs)
    _save_summary(
        Warehouse(spark, out), "segments", segments.summarize_segments(assignments)
    )
    return assignments


def deal_forecast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Forecast each district's daily deals for the last week of data, using only earlier days."""
    district_deals = Inputs(spark, data_dir).district_deals
    forecasts = materialize(
        deals.forecast(
            district_deals, _get_cutoff_date(district_deals, deals.HORIZON_DAYS)
        )
    )
    _save_summary(Warehouse(spark, out), "deals", deals.evaluate_forecasts(forecasts))
    return forecasts.drop("baseline")


def _get_cutoff_date(df: DataFrame, horizon_days: int) -> date:
    latest_date = df.agg(F.max("snapshot_date")).first()[0] or date.max
    return latest_date - timedelta(days=horizon_days)


def _save_summary(warehouse: Warehouse, name: str, summary: DataFrame) -> None:
    """Write and log an evaluation summary, which has either a single row or one row per segment."""
    summary = materialize(summary.withColumn("evaluated_at", F.current_timestamp()))
    summary.write.json(warehouse.path(f"evaluations/{name}"), mode="append")
    for row in summary.collect():
        log.info("%s: %s", name, row.asDict())
