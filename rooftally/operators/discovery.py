"""Discover each day's listing IDs by traversing districts, price bands and result pages.

``overview`` is always the output of :func:`rooftally.operators.overview.parse_overview`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.markup import attribute, every, first, extract_elements, text
from rooftally.functions.text import parse_as
from rooftally.functions.urls import SITE, build_band_url, build_result_page_url
from rooftally.operators.ordered import add_running_totals
from rooftally.operators.overview import build_district_catalog
from rooftally.operators.pages import filter_by_kind
from rooftally.schemas import (
    LISTING_DAY_KEY,
    CAPTURE_KEY,
    DAY_KEYS,
    LISTING_DAY_KEYS,
    PRICE_TYPE,
)
from rooftally.sources.scratch import materialize

# The site splits a district's search into this many price bands.
NUM_PRICE_BANDS = 8

BAND_KEYS = [*DAY_KEYS, "slug", "band"]
PAGE_KEYS = [*BAND_KEYS, "page_no"]
SEARCH_ORDER = ["position", "band", "page_no", "item_no"]

# HTML selectors for each result item's link and price, and the site's price unit suffix.
_ITEM_SELECTOR = every("li", "clear")
LINK_SELECTORS = {
    "hrefs": attribute("href", _ITEM_SELECTOR, first("div", "title"), first("a"))
}
PRICE_SELECTORS = {"item_prices": text(_ITEM_SELECTOR, first("div", "totalPrice"))}
_PRICE_UNIT = "万"

# A band's page count is unbounded, so pages are processed in blocks of this size.
_PAGES_PER_BLOCK = 1024


def get_searched_districts(overview: DataFrame) -> DataFrame:
    """Return the district catalogue with each advertised ``district_count``, null if unknown."""
    counts = overview.filter("kind = 'district_index'").selectExpr(
        *DAY_KEYS, "slug", "advertised_count AS district_count"
    )
    return build_district_catalog(overview).join(counts, [*DAY_KEYS, "slug"], "left")


def get_expected_bands(
    overview: DataFrame, num_bands: int = NUM_PRICE_BANDS, site: str = SITE
) -> DataFrame:
    """Return the searches a capture must cover: every band of each district that advertises listings."""
    return (
        get_searched_districts(overview)
        .filter("district_count != 0")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .select(
            *DAY_KEYS,
            "position",
            "band",
            "slug",
            "district_count",
            build_band_url(site).alias("url"),
        )
    )


def get_searched_bands(
    overview: DataFrame, num_bands: int = NUM_PRICE_BANDS
) -> DataFrame:
    """Return the expected bands with their ``advertised_count`` and ``pages_expected``.

    A band with no listings or no parseable page count is skipped entirely, including page 1.
    """
    counts = overview.filter("kind = 'band_index'").select(
        *DAY_KEYS, "slug", "band", "advertised_count", "total_pages"
    )
    return (
        get_expected_bands(overview, num_bands)
        .join(counts, [*DAY_KEYS, "slug", "band"], "left")
        .selectExpr(
            *DAY_KEYS,
            "position",
            "band",
            "slug",
            "advertised_count",
            "if(advertised_count != 0 AND total_pages > 0, total_pages, 0) AS pages_expected",
        )
    )


def get_expected_pages(bands: DataFrame, site: str = SITE) -> DataFrame:
    """Expand :func:`get_searched_bands` output to one row per expected result page, captured or not."""
    num_partitions = bands.sparkSession.sparkContext.defaultParallelism
    block_end_sql = f"start + least(pages_expected - start, {_PAGES_PER_BLOCK - 1})"
    return (
        bands.filter("pages_expected > 0")
        .withColumn(
            "start", F.expr(f"explode(sequence(1, pages_expected, {_PAGES_PER_BLOCK}))")
        )
        .repartition(num_partitions, *DAY_KEYS, "position", "band", "start")
        .withColumn("page_no", F.expr(f"explode(sequence(start, {block_end_sql}))"))
        .select(
            *DAY_KEYS,
            "position",
            "band",
            "page_no",
            "slug",
            build_result_page_url(site).alias("url"),
        )
    )


def parse_results(pages: DataFrame) -> DataFrame:
    """Parse each captured result page into one row, keeping duplicates.

    ``digits`` holds the digits of each item's link, or null for an item without a link. ``ids`` holds
    the entries that parse as valid IDs, in page order.
    """
    result_pages = filter_by_kind(pages, "result_page", "slug", "band", "page_no")
    keep_cols = [*CAPTURE_KEY, "fetched_at", "slug", "band", "page_no"]
    return add_listing_ids(extract_elements(result_pages, LINK_SELECTORS, keep_cols))


def add_listing_ids(extracted: DataFrame) -> DataFrame:
    """Replace the links extracted by :data:`LINK_SELECTORS` with ``digits`` and ``ids``."""
    digits = "transform(hrefs, href -> regexp_replace(href, '[^0-9]+', '')) AS digits"
    ids = F.array_compact(F.transform("digits", _parse_listing_id))
    return extracted.selectExpr("* EXCEPT (hrefs)", digits).withColumn("ids", ids)


def add_offers(results: DataFrame) -> DataFrame:
    """Add ``offers``, pairing each valid ID with the price text extracted by :data:`PRICE_SELECTORS`."""

    def build_offer(digits: Column, price_text: Column) -> Column:
        listing_id = _parse_listing_id(digits)
        return F.when(
            listing_id.isNotNull(),
            F.struct(listing_id.alias("listing_id"), price_text.alias("price_text")),
        )

    return results.withColumn(
        "offers", F.array_compact(F.zip_with("digits", "item_prices", build_offer))
    )


def explode_result_items(results: DataFrame) -> DataFrame:
    """Return one row per capture and item, with its ID or a ``problem`` explaining why it has none."""
    items = results.selectExpr(
        *CAPTURE_KEY, "posexplode(digits) AS (place, item)"
    ).distinct()
    return items.withColumn("listing_id", _parse_listing_id(F.col("item"))).selectExpr(
        *CAPTURE_KEY,
        "place + 1 AS item_pos",
        "listing_id",
        """CASE WHEN item IS NULL THEN 'no_link'
                WHEN item = '' THEN 'no_digits'
                WHEN listing_id IS NULL THEN 'overflow' END AS problem""",
    )


def pages_read(
    results: DataFrame, bands: DataFrame, items_col: str = "ids"
) -> DataFrame:
    """Return the ``ids`` or ``offers`` of each expected page, from its first capture with a valid ID.

    ``bands`` does not scale with the listings, so adaptive query execution either broadcasts it or
    splits skewed partitions.
    """
    pages = results.groupBy(PAGE_KEYS).agg(
        F.expr(f"min_by({items_col}, if(size(ids) > 0, attempt, NULL)) AS {items_col}")
    )
    joined = pages.join(
        bands.select(*BAND_KEYS, "position", "pages_expected"), BAND_KEYS
    )
    return joined.filter(
        f"{items_col} IS NOT NULL AND page_no BETWEEN 1 AND pages_expected"
    ).drop("pages_expected")


def sightings(results: DataFrame, bands: DataFrame) -> DataFrame:
    """Return every occurrence of an ID on an expected page. ``item_no`` numbers a page's valid items."""
    page_cols = [*DAY_KEYS, "position", "slug", "band", "page_no"]
    items = pages_read(results, bands).selectExpr(
        *page_cols, "posexplode(ids) AS (place, listing_id)"
    )
    return items.selectExpr(*page_cols, "place + 1 AS item_no", "listing_id")


def get_listing_ids(results: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each day's distinct IDs, for jobs that do not need the search order."""
    return sightings(results, bands).select(LISTING_DAY_KEY).distinct()


def get_shown_prices(results: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each day's distinct IDs with the ``shown_price`` of their first occurrence in search order."""
    offers = pages_read(results, bands, "offers").selectExpr(
        "*", "posexplode(offers) AS (place, offer)"
    )
    first_offers = offers.groupBy("offer.listing_id", *DAY_KEYS).agg(
        F.expr(
            "min_by(offer.price_text, struct(position, band, page_no, place)) AS price_text"
        )
    )
    return first_offers.select(
        *LISTING_DAY_KEYS,
        parse_as(f"replace(price_text, '{_PRICE_UNIT}')", PRICE_TYPE).alias(
            "shown_price"
        ),
    )


def get_first_occurrences(results: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each day's distinct IDs with the :data:`SEARCH_ORDER` columns of their first occurrence."""
    return (
        sightings(results, bands)
        .groupBy(LISTING_DAY_KEY)
        .agg(
            F.min(F.struct(*SEARCH_ORDER, "slug")).alias("first"),
            F.count("*").alias("times_seen"),
        )
        .select(*LISTING_DAY_KEYS, "first.*", "times_seen")
    )


def rank_listing_ids(results: DataFrame, bands: DataFrame) -> DataFrame:
    """Rank each day's distinct IDs by their first occurrence in search order."""
    first_occurrences = get_first_occurrences(results, bands).withColumn(
        "block", F.expr(f"page_no div {_PAGES_PER_BLOCK}")
    )
    ranked = add_running_totals(
        materialize(first_occurrences),
        group=DAY_KEYS,
        block=["position", "band", "block"],
        order=["page_no", "item_no"],
        totals={"first_seen_rank": F.lit(1)},
    )
    return ranked.select(
        *LISTING_DAY_KEYS, "first_seen_rank", "slug", "band", "page_no", "times_seen"
    )


def find_skipped_input(overview: DataFrame, results: DataFrame) -> DataFrame:
    """Return the skipped input: index pages with no parseable capture and items without a valid ID."""
    unreadable_pages = overview.filter(
        """kind = 'city_index' AND links IS NULL
        OR kind IN ('district_index', 'band_index') AND advertised_count IS NULL
        OR kind = 'band_index' AND advertised_count != 0 AND total_pages IS NULL"""
    ).selectExpr(*DAY_KEYS, "url", "concat('unreadable_', kind) AS problem")
    invalid_items = explode_result_items(
        results.filter("size(ids) < size(digits)")
    ).filter("problem IS NOT NULL")
    return invalid_items.drop("listing_id").unionByName(
        unreadable_pages, allowMissingColumns=True
    )


def _parse_listing_id(digits: Column) -> Column:
    return digits.try_cast("bigint")
