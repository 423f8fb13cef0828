"""Streaming jobs that process snapshot rows and completion markers as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.days import days_to_df, collect_days
from rooftally.functions.numbers import avg_unit_price, percent
from rooftally.plans import reports
from rooftally.schemas import (
    AREA_TYPE,
    LISTING_KEY,
    LISTING_DAY_KEY,
    DAY_KEYS,
    METRIC_TYPE,
    LISTING_KEYS,
    LISTING_DAY_KEYS,
    PRICE_TYPE,
    to_ddl,
)
from rooftally.sources.tables import CityPartitionedTable
from rooftally.streaming.base import DayLogJob, StreamJob

_ALERT_PRICE_FIELDS = {
    "total_price": PRICE_TYPE,
    "previous_low": PRICE_TYPE,
    "peak_price": PRICE_TYPE,
}
_REVISION_FIELDS = {"revision": "bigint", "withdrawn": "boolean"}


class DailyReports(StreamJob):
    """Writes a day's change tables and metrics as soon as its completion marker arrives.

    Removals are inferred from missing rows, so they can be detected only once a day is complete.
    A late marker also completes the following day's report.
    """

    name = "daily_reports"
    source = "runs"
    source_columns = DAY_KEYS

    def process(self, batch_df: DataFrame) -> None:
        batch_days = collect_days(batch_df)
        known_days = collect_days(self._markers.read())
        if batch_days - known_days:
            self._markers.append(
                days_to_df(self.warehouse.spark, batch_days - known_days)
            )
        completed_days = known_days | batch_days
        affected_days = reports.get_affected_days(batch_days, completed_days)
        # Reopen the table to refresh its file listing, since a day's files land shortly before its marker.
        listings_df = self.inputs.reopened().listings
        reports.write_reports(
            self.warehouse, listings_df, affected_days, completed_days
        )

    def result(self) -> DataFrame:
        return self.warehouse.stats.read().select(*schemas.DAILY_METRICS)

    @property
    def _markers(self) -> CityPartitionedTable:
        return self.warehouse.by_city(f"logs/{self.name}", schemas.DAY_FIELDS)


class DistrictPrices(DayLogJob):
    """Maintains each district's listing count and average unit price as a day's rows arrive."""

    name = "live_district_prices"
    source = "listings"
    log_schema = schemas.LISTING_ID_FIELDS | {
        "district": "string",
        "total_price": PRICE_TYPE,
        "gross_area": AREA_TYPE,
    }
    source_columns = list(log_schema)
    result_schema = schemas.DAY_FIELDS | {
        "district": "string",
        "listing_count": "bigint",
        "avg_unit_price": METRIC_TYPE,
    }

    def facts(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def derive(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.groupBy(*DAY_KEYS, "district").agg(
            F.count("*").alias("listing_count"), avg_unit_price()
        )


class PriceAlerts(DayLogJob):
    """Alerts when a listing's price hits a new low at least ``min_off_peak_pct`` percent below its peak.

    The state store holds each listing's price history, with every price tagged by its batch timestamp.
    Alerts before and after a batch can therefore be computed from the state of that batch's listings,
    even when rows arrive out of order. Each added, changed or withdrawn alert is logged as a new
    ``revision``. This requires no table reads, and a replayed batch logs the same revisions again.
    """

    min_off_peak_pct = 5

    name = "price_alerts"
    source = "listings"
    source_columns = [*LISTING_DAY_KEYS, "total_price"]
    log_schema = schemas.LISTING_ID_FIELDS | _ALERT_PRICE_FIELDS | _REVISION_FIELDS
    result_schema = (
        schemas.LISTING_ID_FIELDS | _ALERT_PRICE_FIELDS | {"off_peak_pct": METRIC_TYPE}
    )

    def follow(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
        timestamped_df = stream_df.filter("total_price > 0").withColumn(
            "batch", F.current_timestamp()
        )
        price_history = F.expr(
            "collect_set((snapshot_date, total_price, batch)) AS prices"
        )
        return (
            timestamped_df.groupBy(LISTING_KEY)
            .agg(price_history)
            .withColumn("batch", F.current_timestamp())
        )

    def facts(self, batch_df: DataFrame) -> DataFrame:
        alerts_df = batch_df.selectExpr(
            *LISTING_KEYS,
            "size(prices) AS revision",
            f"{self._new_lows('prices')} AS due",
            f"{self._new_lows('filter(prices, price -> price.batch != batch)')} AS were",
        )
        changes_expr = """transform(array_except(due, were), alert -> (alert, false AS withdrawn)) || transform(
            filter(were, alert -> NOT array_contains(due.snapshot_date, alert.snapshot_date)),
            alert -> (alert, true AS withdrawn))"""
        return alerts_df.selectExpr(
            *LISTING_KEYS, "revision", f"inline({changes_expr})"
        ).select(*LISTING_KEYS, "alert.*", *_REVISION_FIELDS)

    def fold(self, log_df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "revision").alias(name)
            for name in _ALERT_PRICE_FIELDS | _REVISION_FIELDS
        ]
        return log_df.groupBy(LISTING_DAY_KEY).agg(*latest_values)

    def derive(self, merged_df: DataFrame) -> DataFrame:
        off_peak_pct = percent("peak_price - total_price", "peak_price")
        return merged_df.filter("NOT withdrawn").withColumn(
            "off_peak_pct", off_peak_pct
        )

    def _new_lows(self, prices_expr: str) -> str:
        """Build a SQL expression that computes a listing's alerts in one pass over its prices in date order."""
        empty_alerts_expr = f"CAST(array() AS array<struct<snapshot_date date, {to_ddl(_ALERT_PRICE_FIELDS)}>>)"
        is_alert = f"""price.total_price < so_far.low
            AND price.total_price * 100 <= so_far.peak * {100 - self.min_off_peak_pct}"""
        alert_expr = """named_struct('snapshot_date', price.snapshot_date, 'total_price', price.total_price,
            'previous_low', so_far.low, 'peak_price', so_far.peak)"""
        return f"""aggregate(
            sort_array({prices_expr}),
            named_struct('low', CAST(NULL AS {PRICE_TYPE}), 'peak', CAST(NULL AS {PRICE_TYPE}), 'alerts', {empty_alerts_expr}),
            (so_far, price) -> named_struct(
                'low', least(so_far.low, price.total_price),
                'peak', greatest(so_far.peak, price.total_price),
                'alerts', if({is_alert}, so_far.alerts || array({alert_expr}), so_far.alerts))
        ).alerts"""
