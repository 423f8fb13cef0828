"""Hand-computed test cases that define the expected behavior of the SQL and Python implementations."""

from datetime import date
from decimal import Decimal

from rooftally.operators import details, diff, geocoding, identity, repair, stats
from rooftally.operators.calendar import get_comparable_days
from tests.support import site
from tests.support.tables import day, make_df, make_listing, collect_rows, runs, values

TWO_DAY_LISTINGS = [
    make_listing(day_number, listing_id, *price_and_area, district=district)
    for listing_id, (district, *daily_values) in enumerate(
        [
            ("A", ("500", "50"), ("500", "50")),
            ("A", ("800", "100"), ("799", "100")),
            ("B", ("320", "60"), ("318", "60")),
            ("B", ("400", "80"), ("420", "80")),
            ("C", ("650", "65"), None),
            ("A", None, ("1000", "125")),
            ("B", ("200", "40"), ("200", "45")),
            ("Z", None, ("263", "40")),
        ],
        start=1,
    )
    for day_number, price_and_area in enumerate(daily_values, start=1)
    if price_and_area
]


def test_daily_stats_match_expected_values(spark):
    stats_df = stats.compute_daily_stats(
        make_df(spark, "listings", TWO_DAY_LISTINGS * 2),
        make_df(spark, "runs", runs(1, 2)),
    )
    first_day, second_day = (
        stats_df.orderBy("snapshot_date").drop("city", "snapshot_date").collect()
    )
    assert tuple(first_day) == (6, Decimal("72658.23"), *[None] * 6)
    # The price cuts are 0.125% and 0.625%. Rounding half up, or averaging before rounding, would give 0.38.
    assert tuple(second_day) == (7, 70000, 2, 1, 2, Decimal("0.37"), 1, 5)


def test_district_prices_include_only_catalogue_districts_and_default_to_zero(spark):
    catalogue = [
        runs(2)[0] | {"position": position, "slug": name, "district": name}
        for position, name in enumerate("ABC")
    ]
    prices_df = stats.district_prices(
        make_df(spark, "listings", TWO_DAY_LISTINGS),
        make_df(spark, "runs", runs(2)),
        make_df(spark, "districts", catalogue),
    )
    assert values(prices_df, "district", "avg_unit_price") == [
        ("A", 83600),
        ("B", Decimal("50702.70")),
        ("C", 0),
    ]


def test_diff_reports_listing_gap_as_removed_then_added_but_ignores_missed_run(spark):
    rows = [
        make_listing(1, 7, "100"),
        make_listing(3, 7, "90"),
        make_listing(4, 7, "80"),
        make_listing(5, 7, "70"),
    ]
    comparable_days_df = get_comparable_days(make_df(spark, "runs", runs(1, 2, 3, 5)))
    changes_df = diff.compare_snapshots(
        make_df(spark, "listings", rows), comparable_days_df
    )
    assert values(changes_df, "snapshot_date", "change_type") == [
        (day(2), "removed"),
        (day(3), "added"),
    ]


def test_community_names_are_canonicalized_per_district(spark):
    names = [
        "Elm Court",
        "elm court",
        "elm court",
        "ＥＬＭ　ＣＯＵＲＴ",
        "Elm-Court.",
        "oak",
        "Oak",
        "·",
        "-",
        "elm court 2",
    ]
    rows = [
        make_listing(day_number, listing_id, community=name)
        for listing_id, name in enumerate(names)
        for day_number in range(1 + 2 * (listing_id == 0))
    ]
    rows.append(make_listing(1, 99, community="Elm Court", district="south"))
    canonical_df = identity.canonicalize_community_names(
        make_df(spark, "listings", rows)
    )
    assert {
        (row.district, row.community): (row.canonical, row.spelling_count)
        for row in canonical_df.collect()
    } == {
        **{("north", name): ("elm court", 4) for name in names[:5]},
        **{("north", name): ("Oak", 2) for name in names[5:7]},
        **{("north", name): (name, 1) for name in names[7:]},
        ("south", "Elm Court"): ("Elm Court", 1),
    }


def test_coordinates_are_parsed_from_full_element_text(spark):
    longitudes = [
        "116&#46;5",
        "<v>116</v>.5",
        "<![CDATA[116.5]]>",
        "116<!-- 0 -->.5",
        "116.5</lng><lng>1",
    ]
    bodies = [f"<lng>{text}</lng><lat>40</lat>" for text in longitudes] + [
        '<r><lng a="1">116.5</lng><lat>40</r>1'
    ]
    responses = [
        {"address": "a", "attempt": attempt, "body": body}
        for attempt, body in enumerate(bodies)
    ]
    parsed_df = geocoding.parse_responses(make_df(spark, "geocode_replies", responses))
    assert values(parsed_df, "lng", "lat") == [(Decimal("116.5"), 40)] * len(bodies)


def test_price_digit_error_is_repaired_before_gap_filling(spark):
    rows = [
        make_listing(day_number, listing_id)
        for day_number in (1, 2, 4, 5)
        for listing_id in (8, 9)
    ]
    rows += [
        make_listing(1, 1, "0"),
        make_listing(2, 1, "1100"),
        make_listing(5, 1, "110"),
        make_listing(1, 2, "0"),
        make_listing(5, 2, "0"),
    ]
    repaired_df = repair.repair_snapshots(
        make_df(spark, "listings", rows), make_df(spark, "runs", runs(1, 2, 4, 5))
    )
    assert values(
        repaired_df.filter("listing_id < 8"),
        "listing_id",
        "snapshot_date",
        "total_price",
        "repair",
    ) == [
        (1, day(1), 110, "price"),
        (1, day(2), 110, "price"),
        (1, day(4), 110, "filled"),
        (1, day(5), 110, None),
        (2, day(1), 0, "unresolved"),
        (2, day(5), 0, "unresolved"),
    ]


def parse_detail_pages(spark, bodies: list[str | None]) -> list[dict]:
    pages = [
        site.make_capture(1, "/ershoufang/7.html", html, attempt)
        for attempt, html in enumerate(bodies)
    ]
    return collect_rows(
        details.parse_details(make_df(spark, "listing_pages", pages)).orderBy("attempt")
    )


def test_detail_page_is_parsed_into_typed_row(spark):
    (row,) = parse_detail_pages(spark, [site.detail_html()])
    expected = {
        "listing_id": 7,
        "total_price": 500,
        "unit_price": 62500,
        "community": "elms",
        "floor_band": "中楼层 ",
        "total_floors": 18,
        "gross_area": 80,
        "inner_area": None,
        "heating": None,
        "elevator": "暂无数据",
        "water_tariff": "商水",
        "power_tariff": "民电",
        "listed_date": date(2024, 1, 15),
        "mortgage": "无抵押",
        "reject_reason": None,
    }
    assert {column: row[column] for column in expected} == expected


def test_malformed_detail_pages_yield_expected_reject_reason_or_value(spark):
    page = site.detail_html()
    # Each page is deliberately corrupted in one way.
    cases = [
        (None, "reject_reason", "no_page"),
        ('<div class="icon-404 icon fl"></div>' + page, "reject_reason", "not_found"),
        ("", "reject_reason", "bad_price"),
        (site.detail_html(price="nan"), "reject_reason", "bad_price"),
        (page.replace("<a>quay</a>", ""), "reject_reason", "missing_block"),
        (page.replace("(共18层)", ""), "reject_reason", "bad_floor"),
        (page.replace("建筑面积", ""), "reject_reason", "bad_area"),
        (site.detail_html(price="-1"), "reject_reason", None),
        (page.replace("所在楼层", ""), "total_floors", None),
        (page.replace("商品房", ""), "title_type", "房屋用途"),
        (page.replace("商水", "非商水"), "water_tariff", "民水"),
        (page.replace("无抵押", "长" * 50_000), "mortgage", "长" * 50_000),
        ("<p>" * 50_000 + page, "total_price", 500),
    ]
    rows = parse_detail_pages(spark, [html for html, _, _ in cases])
    assert [row[column] for row, (_, column, _) in zip(rows, cases)] == [
        expected for _, _, expected in cases
    ]
