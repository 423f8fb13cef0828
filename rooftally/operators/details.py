"""Parse detail pages into typed listing rows and select one capture per listing and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally import schemas
from rooftally.functions.markup import (
    attribute,
    every,
    first,
    first_n,
    extract_elements,
    text,
    text_node,
)
from rooftally.functions.text import (
    extract_between,
    split_by_labels,
    extract_labelled_value,
    parse_as,
)
from rooftally.operators.pages import filter_by_kind
from rooftally.schemas import LISTING_DAY_KEY, CAPTURE_KEY

# Site labels for the single-line fields in the base block.
BASE_LABELS = {
    "layout_structure": "户型结构",
    "building_type": "建筑类型",
    "orientation": "房屋朝向",
    "building_structure": "建筑结构",
    "decoration": "装修情况",
    "elevator_ratio": "梯户比例",
    "heating": "供暖方式",
    "elevator": "配备电梯",
    "tenure": "产权年限",
}

# Site labels for the areas and the floor (e.g. "中楼层 (共18层)"), and unit suffixes.
AREA_LABELS = {"gross_area": "建筑面积", "inner_area": "套内面积"}
FLOOR_LABEL = "所在楼层"
STOREYS_START, STOREYS_END = "(共", "层"
AREA_UNIT, PRICE_UNIT = "㎡", "元/平米"

# Site labels for the fields in the transaction block.
TRANSACTION_LABELS = {
    "listed_date": "挂牌时间",
    "title_type": "交易权属",
    "property_use": "房屋用途",
    "holding_period": "房屋年限",
    "ownership": "产权所属",
    "mortgage": "抵押信息",
}

# Site terms for each utility's (commercial, residential) tariff.
TARIFFS = {"water_tariff": ("商水", "民水"), "power_tariff": ("商电", "民电")}

# HTML selectors for the values on a detail page.
_INFO_BLOCK = first("div", "newwrap baseinform")
SELECTORS = {
    "not_found": attribute("class", first("div", "icon-404 icon fl")),
    "price_text": text(first("span", "total")),
    "unit_price_text": text(first("div", "unitPrice")),
    "layout": text(first("div", "room"), first("div", "mainInfo")),
    "community": text(first("div", "communityName"), first("a")),
    "places": text(first("div", "areaName"), first_n(2, "a")),  # district and sub-area
    "info_block": attribute("class", _INFO_BLOCK),
    "base_block": text(_INFO_BLOCK, first("div", "base")),
    "transaction_block": text(_INFO_BLOCK, first("div", "transaction")),
    **{name: text_node(terms[0], _INFO_BLOCK) for name, terms in TARIFFS.items()},
}
LABEL_SELECTORS = {
    f"{block}_labels": text(_INFO_BLOCK, first("div", block), every("span", "label"))
    for block in ("base", "transaction")
}

_REJECT_REASON_SQL = f"""CASE
    WHEN NOT has_body THEN 'no_page'
    WHEN not_found IS NOT NULL THEN 'not_found'
    WHEN total_price IS NULL THEN 'bad_price'
    WHEN unit_price_text IS NULL OR layout IS NULL OR community IS NULL OR subarea IS NULL
        OR base_block IS NULL OR transaction_block IS NULL THEN 'missing_block'
    WHEN contains(base_block, '{FLOOR_LABEL}') AND NOT contains(base_block, '{STOREYS_START}')
        THEN 'bad_floor'
    WHEN gross_area IS NULL THEN 'bad_area' END"""


def parse_details(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse each captured detail page into a row with all listing fields, keeping duplicates.

    ``reject_reason`` is null for a valid capture. ``carry`` lists additional page columns to pass
    through. HTML bodies are parsed in the task that reads them, so they are never shuffled.
    """
    detail_pages = filter_by_kind(pages, "detail", "listing_id").selectExpr(
        "*", "html IS NOT NULL AS has_body"
    )
    keep_cols = [*CAPTURE_KEY, "listing_id", "has_body", *carry]
    return validate_details(
        extract_elements(detail_pages, SELECTORS, keep_cols), keep_cols
    )


def validate_details(extracted: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Derive listing fields and ``reject_reason`` from ``has_body`` and the :data:`SELECTORS` columns."""
    field_exprs = (
        _headline_exprs()
        | _base_attribute_exprs()
        | _utility_exprs()
        | _transaction_attribute_exprs()
    )
    return _add_typed_fields(extracted, field_exprs).selectExpr(
        *keep_cols, *field_exprs, f"{_REJECT_REASON_SQL} AS reject_reason"
    )


def unknown_labels() -> Column:
    """Return an array with the ``block``, ``label`` and ``piece`` of each unknown label.

    Requires the :data:`SELECTORS` and :data:`LABEL_SELECTORS` columns.
    """
    known_labels = [
        *BASE_LABELS.values(),
        *AREA_LABELS.values(),
        FLOOR_LABEL,
        *TRANSACTION_LABELS.values(),
    ]

    def find_unknown_in_block(block: str) -> Column:
        segments = split_by_labels(
            f"{block}_block",
            f"{block}_labels",
            known_labels,
            trimmed=block == "transaction",
        )
        return F.transform(
            segments, lambda segment: segment.withField("block", F.lit(block))
        )

    return F.concat(find_unknown_in_block("base"), find_unknown_in_block("transaction"))


def extract_headlines(pages: DataFrame) -> DataFrame:
    """Extract prices, layout and place names from every detail capture that has a body."""
    selector_names = ["price_text", "unit_price_text", "layout", "community", "places"]
    return _extract_capture_fields(
        _extract_elements(pages, selector_names), _headline_exprs()
    )


def extract_base_attributes(pages: DataFrame) -> DataFrame:
    """Extract the physical attributes from every detail capture that has a base block."""
    blocks = _extract_elements(pages, ["base_block"]).filter("base_block IS NOT NULL")
    return _extract_capture_fields(blocks, _base_attribute_exprs())


def utilities(pages: DataFrame) -> DataFrame:
    """Extract the water and power tariffs from every detail capture that has an info block."""
    blocks = _extract_elements(pages, ["info_block", *TARIFFS]).filter(
        "info_block IS NOT NULL"
    )
    return _extract_capture_fields(blocks, _utility_exprs())


def extract_transaction_attributes(pages: DataFrame) -> DataFrame:
    """Extract the legal attributes from every detail capture that has a transaction block."""
    blocks = _extract_elements(pages, ["transaction_block"]).filter(
        "transaction_block IS NOT NULL"
    )
    return _extract_capture_fields(blocks, _transaction_attribute_exprs())


def extract_block_labels(pages: DataFrame) -> DataFrame:
    """Return one row per detail capture and ``block`` present, with the block's ``labels``."""
    unpivot_sql = """stack(2, 'base', base_block, base_labels,
        'transaction', transaction_block, transaction_labels) AS (block, content, labels)"""
    return (
        _extract_elements(pages, ["base_block", "transaction_block", *LABEL_SELECTORS])
        .selectExpr(*CAPTURE_KEY, unpivot_sql)
        .filter("content IS NOT NULL")
        .select(*CAPTURE_KEY, "block", "labels")
        .distinct()
    )


def select_best_captures(details: DataFrame) -> DataFrame:
    """Select the first valid capture per listing and day, falling back to the last rejected one."""
    priority_window = Window.partitionBy(LISTING_DAY_KEY).orderBy(
        F.expr("if(reject_reason IS NULL, attempt, NULL)").asc_nulls_last(),
        F.desc("attempt"),
        "url",
    )
    ranked = details.withColumn("choice", F.row_number().over(priority_window))
    return ranked.filter("listing_id IS NOT NULL AND choice = 1").drop("choice")


def resolve_listings(listing_ids: DataFrame, details: DataFrame) -> DataFrame:
    """Join each discovered ID to its best capture, rejecting IDs without one as ``not_captured``."""
    reject_reason = F.expr("if(attempt IS NULL, 'not_captured', reject_reason)")
    # Use a sort-merge join: both sides scale with the listings and are already partitioned by the join key.
    captures = select_best_captures(details).hint("merge")
    return listing_ids.join(captures, LISTING_DAY_KEY, "left").withColumn(
        "reject_reason", reject_reason
    )


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the rows without a ``reject_reason``."""
    return rows.filter("reject_reason IS NULL")


def rejected(rows: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``."""
    return rows.filter("reject_reason IS NOT NULL")


def _extract_elements(pages: DataFrame, selector_names: Sequence[str]) -> DataFrame:
    selectors = {name: (SELECTORS | LABEL_SELECTORS)[name] for name in selector_names}
    return extract_elements(
        filter_by_kind(pages, "detail").filter("html IS NOT NULL"),
        selectors,
        CAPTURE_KEY,
    )


def _extract_capture_fields(
    extracted: DataFrame, field_exprs: dict[str, Column]
) -> DataFrame:
    return (
        _add_typed_fields(extracted, field_exprs)
        .selectExpr(*CAPTURE_KEY, *field_exprs)
        .distinct()
    )


def _add_typed_fields(
    extracted: DataFrame, field_exprs: dict[str, Column]
) -> DataFrame:
    """Add the ``field_exprs`` columns, parsed to their types in the listing schema."""
    typed_exprs = {
        name: parse_as(name, data_type)
        for name, data_type in schemas.TYPED_FIELDS.items()
        if name in field_exprs
    }
    return extracted.withColumns(field_exprs).withColumns(typed_exprs)


def _headline_exprs() -> dict[str, Column]:
    return {
        "total_price": F.expr("price_text"),
        "unit_price": F.expr(f"replace(unit_price_text, '{PRICE_UNIT}')"),
        "layout": F.expr("layout"),
        "community": F.expr("community"),
        "district": F.expr("get(places, 0)"),
        "subarea": F.expr("get(places, 1)"),
    }


def _base_attribute_exprs() -> dict[str, Column]:
    has_floor = F.expr(f"contains(base_block, '{FLOOR_LABEL}')")
    return {
        "floor_band": extract_labelled_value("base_block", FLOOR_LABEL, stop="("),
        "total_floors": F.when(
            has_floor, extract_between("base_block", STOREYS_START, STOREYS_END)
        ),
        **{
            name: extract_labelled_value("base_block", label, stop=AREA_UNIT)
            for name, label in AREA_LABELS.items()
        },
        **{
            name: extract_labelled_value("base_block", label)
            for name, label in BASE_LABELS.items()
        },
    }


def _utility_exprs() -> dict[str, Column]:
    return {
        name: F.expr(f"coalesce({name}, '{residential}')")
        for name, (_, residential) in TARIFFS.items()
    }


def _transaction_attribute_exprs() -> dict[str, Column]:
    # Each value is on the line below its label, so trim whitespace before extracting it.
    return {
        name: extract_labelled_value("transaction_block", label, trimmed=True)
        for name, label in TRANSACTION_LABELS.items()
    }
