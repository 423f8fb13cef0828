"""Key columns and schemas for all input and output tables.

A schema is an ordered mapping of column name to Spark SQL type, so schemas can be merged with ``|``
and ``df.select(*schema)`` selects columns in the declared order.
"""

Schema = dict[str, str]

DAY_KEYS = ["city", "snapshot_date"]
LISTING_KEYS = ["city", "listing_id"]
LISTING_DAY_KEYS = [*DAY_KEYS, "listing_id"]
COMMUNITY_KEY = ["city", "district", "community"]
CAPTURE_KEY = [*DAY_KEYS, "url", "attempt"]

# Listing keys for windows and other sorts, which are fastest with the highest-cardinality column first.
LISTING_KEY = ["listing_id", "city"]
LISTING_DAY_KEY = [*LISTING_KEY, "snapshot_date"]

PRICE_TYPE = "decimal(12,2)"
AREA_TYPE = "decimal(10,2)"
METRIC_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(22,2)"
COORDINATE_TYPE = "decimal(9,6)"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


DAY_FIELDS = {"city": "string", "snapshot_date": "date"}
COORDINATE_FIELDS = {"lng": COORDINATE_TYPE, "lat": COORDINATE_TYPE}
LISTING_ID_FIELDS = DAY_FIELDS | {"listing_id": "bigint"}

_LOCATION_FIELDS = {
    "url": "string",
    "district": "string",
    "subarea": "string",
    "community": "string",
    "layout": "string",
}
_PROPERTY_FIELDS = {
    "gross_area": AREA_TYPE,
    "inner_area": AREA_TYPE,
    "orientation": "string",
    "floor_band": "string",
    "total_floors": "int",
    "layout_structure": "string",
    "building_type": "string",
    "building_structure": "string",
    "property_use": "string",
    "title_type": "string",
    "holding_period": "string",
    "listed_date": "date",
    "decoration": "string",
    "elevator_ratio": "string",
    "heating": "string",
    "elevator": "string",
    "tenure": "string",
    "water_tariff": "string",
    "power_tariff": "string",
    "ownership": "string",
    "mortgage": "string",
}
_PRICE_CHANGE_FIELDS = {
    "total_price": PRICE_TYPE,
    "old_total_price": PRICE_TYPE,
    "change_amount": "decimal(13,2)",
    "change_pct": METRIC_TYPE,
    "unit_price": PRICE_TYPE,
    "old_unit_price": PRICE_TYPE,
}

# total_price is in 10,000 yuan, unit_price in yuan per square metre, areas in square metres.
LISTING_FIELDS = (
    _LOCATION_FIELDS
    | {"total_price": PRICE_TYPE, "unit_price": PRICE_TYPE}
    | _PROPERTY_FIELDS
)
TYPED_FIELDS = {
    name: data_type
    for name, data_type in LISTING_FIELDS.items()
    if data_type != "string"
}
LISTINGS = LISTING_ID_FIELDS | LISTING_FIELDS
PRICE_CHANGES = (
    LISTING_ID_FIELDS | _LOCATION_FIELDS | _PRICE_CHANGE_FIELDS | _PROPERTY_FIELDS
)
CHANGE_TABLES = {
    "added": LISTINGS,
    "removed": LISTINGS,
    "drops": PRICE_CHANGES,
    "rises": PRICE_CHANGES,
}

CHANGE_METRICS = {
    "added_count": "bigint",
    "removed_count": "bigint",
    "drop_count": "bigint",
    "mean_drop_pct": METRIC_TYPE,
    "rise_count": "bigint",
    "mean_rise_pct": METRIC_TYPE,
}
SITE_COUNTERS = {
    "site_new_listings": "bigint",
    "site_new_customers": "bigint",
    "site_viewings": "bigint",
}
_SUPPLY_METRICS = {"total_count": "bigint", "avg_unit_price": METRIC_TYPE}
SITE_METRICS = {"deal_count": "bigint"} | SITE_COUNTERS
DAILY_METRICS = DAY_FIELDS | _SUPPLY_METRICS | CHANGE_METRICS
DAILY_STATS = (
    DAY_FIELDS
    | _SUPPLY_METRICS
    | {"deal_count": "bigint"}
    | CHANGE_METRICS
    | SITE_COUNTERS
)
DISTRICT_PRICES = DAY_FIELDS | {
    "position": "int",
    "district": "string",
    "avg_unit_price": METRIC_TYPE,
}

_TREND_POINT_FIELDS = {"snapshot_date": "date", "point_no": "int"}
CITY_TREND = (
    {"city": "string", "metric": "string"} | _TREND_POINT_FIELDS | {"value": TOTAL_TYPE}
)
DISTRICT_TREND = {
    "city": "string",
    "district": "string",
    **_TREND_POINT_FIELDS,
    "avg_unit_price": METRIC_TYPE,
}
DIGESTS = DAY_FIELDS | {"digest_text": "string", "digest_html": "string"}

PAGES = DAY_FIELDS | {
    "url": "string",
    "attempt": "int",
    "fetched_at": "timestamp",
    "html": "string",
}
RERUN_KEY_FIELDS = DAY_FIELDS | {"rerun_at": "timestamp", "listing_id": "bigint"}
RERUN_ROWS = RERUN_KEY_FIELDS | dict.fromkeys(LISTING_FIELDS, "string")
STATS_SHEETS = (
    DAILY_STATS
    | dict.fromkeys(
        ["avg_unit_price", "mean_drop_pct", "mean_rise_pct", *SITE_COUNTERS], "string"
    )
    | {"district_prices": "array<struct<district: string, avg_unit_price: string>>"}
)

INPUT_SCHEMAS: dict[str, Schema] = {
    "listings": LISTINGS,
    "listing_pages": PAGES,
    "overview_pages": PAGES,
    "rerun_rows": RERUN_ROWS,
    "geocode_replies": {"address": "string", "attempt": "int", "body": "string"},
    "cities": {"city": "string", "city_name": "string"},
    "runs": DAY_FIELDS | {"finished_at": "timestamp"},
    "districts": DAY_FIELDS
    | {"position": "int", "slug": "string", "district": "string"},
    "district_deals": DAY_FIELDS | {"slug": "string", "deals": "bigint"},
    "market_counters": DAY_FIELDS | SITE_COUNTERS,
    "stats_sheets": STATS_SHEETS,
}
