"""Forecast each district's daily deal count as its recent level times a weekly seasonality factor.

Individual districts are noisy, so a district's seasonality is shrunk towards its city's. All series
are fitted at once with window aggregates, whose partitions are bounded by the number of days and districts.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 7
SERIES_KEYS = ["city", "slug"]

# Half-life of the exponential decay that weights each day in a district's level.
_HALF_LIFE_DAYS = 14

# Prior weights, in deals, for shrinking a district towards its city and a city towards no seasonality.
_CITY_PRIOR_DEALS = 500
_FLAT_PRIOR_DEALS = 5


def forecast(
    district_deals_df: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the days after the cutoff from the history up to it. Missing days are not treated as 0.

    ``baseline`` is the unweighted mean of the series, and ``actual_deals`` is the reported count, if any.
    """
    series_window = Window.partitionBy(SERIES_KEYS)
    city_weekday_window = Window.partitionBy("city", "weekday")
    actuals_df = district_deals_df.filter("deals IS NOT NULL").distinct()
    age_days = F.datediff(F.max("snapshot_date").over(series_window), "snapshot_date")
    history_df = actuals_df.filter(F.col("snapshot_date") <= cutoff).select(
        *SERIES_KEYS,
        "snapshot_date",
        F.expr("double(greatest(deals, 0)) AS deals"),
        F.pow(0.5, age_days / _HALF_LIFE_DAYS).alias("recency"),
    )
    forecast_dates = F.sequence(
        F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), horizon_days)
    )
    future_df = (
        history_df.select(SERIES_KEYS)
        .distinct()
        .withColumn("snapshot_date", F.explode(forecast_dates))
    )

    def estimate_seasonality(window, prior, prior_weight):
        observed, expected = (
            F.coalesce(F.sum(name).over(window), F.lit(0))
            for name in ("deals", "usual")
        )
        return (observed + prior * prior_weight) / (expected + prior_weight)

    series_weekday_window = Window.partitionBy(*SERIES_KEYS, "weekday")
    level = F.sum(F.expr("recency * deals")).over(series_window) / F.sum(
        F.expr("recency * pattern")
    ).over(series_window)
    return (
        history_df.unionByName(future_df, allowMissingColumns=True)
        .withColumns(
            {
                "baseline": F.avg("deals").over(series_window),
                "weekday": F.weekday("snapshot_date"),
            }
        )
        .withColumn("usual", F.expr("if(deals IS NULL, NULL, baseline)"))
        .withColumn(
            "city_pattern",
            estimate_seasonality(city_weekday_window, F.lit(1.0), _FLAT_PRIOR_DEALS),
        )
        .withColumn(
            "pattern",
            estimate_seasonality(
                series_weekday_window, F.col("city_pattern"), _CITY_PRIOR_DEALS
            ),
        )
        .withColumn("forecast", level * F.col("pattern"))
        .filter("deals IS NULL")
        .join(
            actuals_df.withColumnRenamed("deals", "actual_deals"),
            [*SERIES_KEYS, "snapshot_date"],
            "left",
        )
        .select(*SERIES_KEYS, "snapshot_date", "actual_deals", "forecast", "baseline")
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the baseline over the days with actuals."""
    return forecasts_df.selectExpr(
        "count(actual_deals) AS days_reported",
        "avg(abs(forecast - actual_deals)) AS forecast_error",
        "avg(abs(baseline - actual_deals)) AS baseline_error",
    )
