"""Parse index and market pages into districts, advertised counts, deals and site counters.

:func:`parse_overview` parses these pages once. The functions after :func:`select_first_usable` take its output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.functions.markup import attribute, every, first, extract_elements, text
from rooftally.functions.text import parse_as
from rooftally.operators.pages import classify_pages
from rooftally.schemas import CAPTURE_KEY, DAY_KEYS
from rooftally.sources.scratch import materialize

# HTML selectors for the fields on the site's index and market pages.
_DISTRICT_LINK_SELECTOR = (
    first("div", attribute=("data-role", "ershoufang")),
    every("a"),
)
_DEALS_BLOCK_SELECTOR = first("div", "item item-1-2")
_SELECTORS = {
    "hrefs": attribute("href", *_DISTRICT_LINK_SELECTOR),
    "names": text(*_DISTRICT_LINK_SELECTOR),
    "total": text(first("h2", "total fl"), first("span")),
    "paging": attribute("page-data", first("div", "page-box house-lst-page-box")),
    "deals_block": text(_DEALS_BLOCK_SELECTOR),
    "deals": text(_DEALS_BLOCK_SELECTOR, first("div", "num"), first("span")),
    "counters": text(first("div", "box-l-b"), every("div", "num")),
}

_IS_USABLE_SQL = """CASE kind
    WHEN 'city_index' THEN size(links) > 0
    WHEN 'city_market' THEN size(counters) >= 3
    WHEN 'district_market' THEN deals_block IS NOT NULL
    ELSE advertised_count IS NOT NULL END"""

_PAGE_SCHEMA = schemas.DAY_FIELDS | {
    "url": "string",
    "kind": "string",
    "slug": "string",
    "band": "int",
}
_CONTENT_SCHEMA = {
    "links": "array<struct<hrefs: string, names: string>>",
    "advertised_count": "bigint",
    "total_pages": "int",
    "deals": "bigint",
    "counters": "array<string>",
}
PARSED_SCHEMA = (
    _PAGE_SCHEMA | {"attempt": "int", "is_usable": "boolean"} | _CONTENT_SCHEMA
)


def parse_overview(pages: DataFrame) -> DataFrame:
    """Return one row per city, day and URL with the content of its first usable capture, or nulls if there is none."""
    return materialize(select_first_usable(parse_captures(pages)))


def parse_captures(pages: DataFrame, *kinds: str) -> DataFrame:
    """Parse each capture into a :data:`PARSED_SCHEMA` row, keeping duplicates and filtering by ``kinds`` if given."""
    parsed_columns = {
        "links": F.expr(
            "filter(arrays_zip(hrefs, names), a -> startswith(a.hrefs, '/ershoufang'))"
        ),
        "advertised_count": parse_as("total", "bigint"),
        "total_pages": parse_as("get_json_object(paging, '$.totalPage')", "int"),
        "deals": parse_as("deals", "bigint"),
    }
    if kinds:
        pages = classify_pages(pages).filter(F.col("kind").isin(*kinds))
    captures = classify_pages(
        extract_elements(pages, _SELECTORS, CAPTURE_KEY), "slug", "band"
    ).withColumns(parsed_columns)
    return captures.selectExpr(
        *_PAGE_SCHEMA, "attempt", f"{_IS_USABLE_SQL} AS is_usable", *_CONTENT_SCHEMA
    )


def select_first_usable(captures: DataFrame) -> DataFrame:
    """Deduplicate :func:`parse_captures` output to the first usable attempt per page, as in :func:`parse_overview`."""
    first_usable_content = F.expr(
        f"min_by(struct({', '.join(_CONTENT_SCHEMA)}), if(is_usable, attempt, NULL)) AS shown"
    )
    return (
        captures.groupBy(*_PAGE_SCHEMA)
        .agg(first_usable_content)
        .select(*_PAGE_SCHEMA, "shown.*")
    )


def build_district_catalog(overview: DataFrame) -> DataFrame:
    """Return each day's districts with their position on the page. Days without a usable city index have no rows."""
    return _explode_catalog_entries(overview.filter("kind = 'city_index'")).select(
        *DAY_KEYS, "position", "slug", "district"
    )


def get_advertised_counts(overview: DataFrame) -> DataFrame:
    """Return the advertised listing count for each district and price band, and the page count for each band."""
    return overview.filter("kind IN ('district_index', 'band_index')").selectExpr(
        *DAY_KEYS,
        "url",
        "slug",
        "band",
        "advertised_count",
        "if(kind = 'band_index', total_pages, NULL) AS total_pages",
    )


def district_deals(overview: DataFrame) -> DataFrame:
    """Return the previous day's deal count for each catalog entry (0 if unknown) and the city total.

    A day has about one market page per district, so they can be collected into a single row
    and ``overview`` is read only once.
    """
    daily_pages = overview.groupBy(DAY_KEYS).agg(
        F.expr("any_value(if(kind = 'city_index', links, NULL), true) AS links"),
        F.expr(
            "collect_list(if(kind = 'district_market', (slug, deals), NULL)) AS reported"
        ),
    )
    deals_sql = (
        "coalesce(get(filter(reported, page -> page.slug = slug), 0).deals, 0) AS deals"
    )
    entries = _explode_catalog_entries(daily_pages).selectExpr(
        *DAY_KEYS, "position", "slug", deals_sql
    )
    return entries.withColumn(
        "city_deals", F.sum("deals").over(Window.partitionBy(DAY_KEYS))
    )


def city_deals(overview: DataFrame) -> DataFrame:
    """Return the city-wide ``deal_count`` for each day that has a district catalog."""
    first_entries = district_deals(overview).filter("position = 1")
    return first_entries.selectExpr(*DAY_KEYS, "city_deals AS deal_count")


def market_counters(overview: DataFrame) -> DataFrame:
    """Return the site-reported counts of new listings, new customers and viewings."""
    return overview.filter("kind = 'city_market'").select(
        *DAY_KEYS,
        *[
            parse_as(f"get(counters, {index})", data_type).alias(name)
            for index, (name, data_type) in enumerate(schemas.SITE_COUNTERS.items())
        ],
    )


def _explode_catalog_entries(index_pages: DataFrame) -> DataFrame:
    path_sql = "replace(link.hrefs, '/ershoufang/')"
    return index_pages.selectExpr(
        "*", "posexplode(links) AS (place, link)"
    ).withColumns(
        {
            "position": F.expr("place + 1"),
            "slug": F.expr(f"left({path_sql}, length({path_sql}) - 1)"),
            "district": F.expr("link.names"),
        }
    )
