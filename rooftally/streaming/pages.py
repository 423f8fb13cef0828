"""Streaming jobs that process pages as they are captured. Each page is parsed once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.operators import details
from rooftally.operators.discovery import parse_results
from rooftally.operators.pages import filter_by_kind
from rooftally.schemas import DAY_KEYS, LISTING_DAY_KEYS
from rooftally.sources.inputs import Inputs, repartition_pages
from rooftally.sources.warehouse import REJECT_REASON_FIELD, Warehouse
from rooftally.streaming.base import DayLogJob, OutputSpec

_QUARANTINE_TABLE = "rejected_captures"
_CAPTURE_KEY_FIELDS = schemas.DAY_FIELDS | {"url": "string", "attempt": "int"}


class DetailIngest(DayLogJob):
    """Ingests the first valid capture of each listing and quarantines invalid captures."""

    name = "live_listings"
    source = "listing_pages"
    result_schema = (
        schemas.LISTING_ID_FIELDS | {"attempt": "int"} | schemas.LISTING_FIELDS
    )
    log_schema = _CAPTURE_KEY_FIELDS | result_schema | REJECT_REASON_FIELD

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        super().__init__(inputs, warehouse)
        self.outputs[_QUARANTINE_TABLE] = OutputSpec(
            warehouse.by_day(
                _QUARANTINE_TABLE, _CAPTURE_KEY_FIELDS | REJECT_REASON_FIELD
            ),
            details.rejected,
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid captures with their reject reasons."""
        return self.current(_QUARANTINE_TABLE)

    def facts(self, batch_df: DataFrame) -> DataFrame:
        return details.parse_details(repartition_pages(batch_df))

    def fold(self, log_df: DataFrame) -> DataFrame:
        return details.select_best_captures(
            details.filter_accepted(log_df)
        ).unionByName(details.rejected(log_df).distinct())

    def derive(self, merged_df: DataFrame) -> DataFrame:
        return details.filter_accepted(merged_df)


class CaptureHealth(DayLogJob):
    """Counts detail captures and failures per 15-minute window to detect when the site blocks requests."""

    window_seconds = 15 * 60
    alert_min_captures = 10
    alert_rejected_pct = 20

    name = "capture_health"
    source = "listing_pages"
    counts = ["captures", "retries", "no_body", "rejected"]
    log_schema = (
        _CAPTURE_KEY_FIELDS
        | {"fetched_at": "timestamp", "has_body": "boolean"}
        | REJECT_REASON_FIELD
    )
    result_schema = (
        schemas.DAY_FIELDS
        | {"window_start": "timestamp"}
        | dict.fromkeys(counts, "bigint")
    )

    def facts(self, batch_df: DataFrame) -> DataFrame:
        return details.parse_details(repartition_pages(batch_df), carry=["fetched_at"])

    def derive(self, merged_df: DataFrame) -> DataFrame:
        window = F.window("fetched_at", f"{self.window_seconds} seconds")
        return merged_df.groupBy(*DAY_KEYS, window["start"].alias("window_start")).agg(
            F.count("*").alias("captures"),
            F.expr("count_if(attempt > 1) AS retries"),
            F.expr("count_if(NOT has_body) AS no_body"),
            F.count("reject_reason").alias("rejected"),
        )

    def result(self) -> DataFrame:
        # Re-aggregate, because counts are stored per run and two runs can share a window.
        grouped_by_window = super().result().groupBy("city", "window_start")
        return grouped_by_window.agg(
            *[F.sum(name).alias(name) for name in self.counts]
        ).selectExpr(
            "*",
            f"captures >= {self.alert_min_captures}"
            f" AND rejected * 100 > captures * {self.alert_rejected_pct} AS is_alert",
        )


class FetchLag(DayLogJob):
    """Matches listing IDs on result pages to their detail captures, regardless of arrival order."""

    slow_after_hours = 4

    name = "fetch_lag"
    source = "listing_pages"
    log_schema = schemas.LISTING_ID_FIELDS | {
        "listed_at": "timestamp",
        "detail_at": "timestamp",
    }
    result_schema = log_schema | {"status": "string"}

    def facts(self, batch_df: DataFrame) -> DataFrame:
        listed_df = parse_results(repartition_pages(batch_df)).selectExpr(
            *DAY_KEYS, "explode(ids) AS listing_id", "fetched_at AS listed_at"
        )
        fetched_df = (
            filter_by_kind(batch_df, "detail", "listing_id")
            .filter("html IS NOT NULL AND listing_id IS NOT NULL")
            .selectExpr(*LISTING_DAY_KEYS, "fetched_at AS detail_at")
        )
        return listed_df.unionByName(fetched_df, allowMissingColumns=True)

    def fold(self, log_df: DataFrame) -> DataFrame:
        return log_df.groupBy(LISTING_DAY_KEYS).agg(
            *[F.min(name).alias(name) for name in ("listed_at", "detail_at")]
        )

    def derive(self, merged_df: DataFrame) -> DataFrame:
        status_expr = f"""CASE
            WHEN detail_at IS NULL THEN 'missing'
            WHEN unix_micros(detail_at) - unix_micros(listed_at)
                > {self.slow_after_hours * 3600 * 10**6} THEN 'slow'
            ELSE 'in_time' END AS status"""
        return merged_df.filter("listed_at IS NOT NULL").selectExpr("*", status_expr)
