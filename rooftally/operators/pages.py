"""Classify captured pages by URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.urls import classify_url, extract_url_part
from rooftally.schemas import CAPTURE_KEY


def classify_pages(pages: DataFrame, *url_parts: str) -> DataFrame:
    """Add each page's ``kind`` and a column for each requested URL part."""
    classified = pages.withColumn("kind", classify_url("url"))
    return classified.withColumns(
        {part: extract_url_part("url", "kind", part) for part in url_parts}
    )


def filter_by_kind(pages: DataFrame, kind: str, *url_parts: str) -> DataFrame:
    """Return pages of the given kind, with a column for each requested URL part."""
    return classify_pages(pages, *url_parts).filter(F.col("kind") == kind)


def build_page_inventory(pages: DataFrame) -> DataFrame:
    """Return one row per capture with its kind, all URL parts and body length."""
    url_parts = ["slug", "band", "page_no", "listing_id"]
    captures = pages.selectExpr(
        *CAPTURE_KEY, "CAST(length(html) AS bigint) AS body_chars"
    ).distinct()
    return classify_pages(captures, *url_parts).select(
        *CAPTURE_KEY, "kind", *url_parts, "body_chars"
    )
