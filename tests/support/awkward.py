"""Small synthetic input tables covering the edge cases that the schemas allow.

Values are sampled from short lists so that ties, boundary values and duplicates are common.
"""

import re
from decimal import Decimal
from random import Random

from rooftally import schemas
from tests.support import site
from tests.support.tables import day, make_listing, make_timestamp, runs

# "007" looks like a number, "zz" has no name, and "bb" shares its name with "aa".
CITIES = {"aa": "甲", "bb": "甲", "007": "丙", "zz": None}
DISTRICTS = [
    ("n", "north"),
    ("s", "south"),
    ("n2", "North"),
    ("t", "total_count"),
    ("d", "a.b `c`"),
]
COMMUNITIES = ["elms", "Elms ", "ＥＬＭＳ", "·", " ", '水岸,"东"', "𠀀苑", "ｚ"] + [
    f"c{n}" for n in range(12)
]
TEXTS = [
    None,
    "",
    " ",
    "\u3000",
    "暂无数据",
    " a ",
    'x,"y"\nz',
    "a\r\nb\r",
    "\\",
    '\\"',
    "#",
    "null",
    '""',
]
PRICES = [
    "0",
    "-5",
    "0.01",
    "100",
    "95",
    "200",
    "799",
    "800",
    "801",
    "320",
    "318",
    "8000",
]
AREAS = [
    "0",
    "-0.3",
    "45",
    "49.5",
    "49.99",
    "50",
    "50.5",
    "50.51",
    "51",
    "51.5",
    "55",
    "55.01",
]
NUMBER_TEXTS = [
    *[
        "100",
        " 95\n",
        "+7",
        "-3",
        "0",
        "0.125",
        "0.135",
        "0.12500001",
        "\u30008\xa0",
        "0099.5",
    ],
    *["nan", "inf", "1e3", "1,280", "1_000", "５", ".5", "5.", "", "9999999999.995"],
]

# Simulated schema drift: on one day these labels are renamed, or appear twice under different names.
RENAMED_LABELS = {
    "装修情况": ["装修", '装潢</span>精装\n<span class="label">装修'],
    "所在楼层": ["位置"],
    "房屋用途": [" 用途 ", "use (*)"],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _make_stored_tables(rng) | _pages(rng)
    tables["geocode_replies"] = _replies(rng)
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    tables["cities"] = [
        {"city": city, "city_name": name} for city, name in CITIES.items() if name
    ]
    return tables


def _make_stored_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    table_names = [
        "listings",
        "runs",
        "districts",
        "district_deals",
        "market_counters",
        "stats_sheets",
        "rerun_rows",
    ]
    tables = {name: [] for name in table_names}
    for city, listing_count, last_day in zip(
        CITIES, (260, 40, 20, 10), (14, 14, 12, 11)
    ):
        day_numbers = [-35, -34, -20, -19, -5, -4, *range(4, last_day + 1)]
        tables["runs"] += runs(
            *[n for n in day_numbers if n > 12 or rng.random() < 0.8], city=city
        )
        empty_day = choice(day_numbers[:-2])
        for listing_id in range(listing_count):
            tables["listings"] += _make_listing_history(
                rng, city, listing_id, [n for n in day_numbers if n != empty_day]
            )

        for day_number in range(-12, last_day + 1):
            key = {"city": city, "snapshot_date": day(day_number)}
            districts = rng.choices(
                DISTRICTS, k=0 if city == "zz" else choice([0, 3, 5])
            )
            for position, (slug, name) in enumerate(districts, 1):
                tables["districts"].append(
                    key | {"position": position, "slug": slug, "district": name}
                )
            for slug, _ in rng.sample(DISTRICTS, 3):
                tables["district_deals"].append(
                    key | {"slug": slug, "deals": choice([None, 0, 1, 8, 40])}
                )
            if rng.random() < 0.7:
                tables["market_counters"].append(
                    key | {name: choice([None, 5]) for name in schemas.SITE_COUNTERS}
                )
            if rng.random() < 0.7 and day_number < 9:
                tables["stats_sheets"].append(key | _make_stats_sheet(rng))

        for day_number in rng.sample(range(7, 16), 2):
            for hour in (10, 11):
                for listing_id in rng.sample(range(listing_count), 8):
                    raw_fields = {
                        name: choice(NUMBER_TEXTS)
                        for name in ("total_price", "gross_area", "total_floors")
                    }
                    raw_fields["listed_date"] = choice(
                        [" 2024-02-29 ", "2023-02-29", "2024-2-3", "0000-01-01", None]
                    )
                    raw_fields["rerun_at"] = make_timestamp(day_number, hour * 60)
                    tables["rerun_rows"].append(
                        make_listing(day_number, listing_id, city=city) | raw_fields
                    )
    for city, day_number in (("007", 20), ("old", 0)):
        tables["stats_sheets"].append(
            {"city": city, "snapshot_date": day(day_number)} | _make_stats_sheet(rng)
        )
    return tables


def _make_listing_history(
    rng: Random, city: str, listing_id: int, day_numbers: list[int]
) -> list[dict]:
    def sample_fields() -> dict:
        is_common = rng.random() < 0.4
        return {
            "district": "north" if is_common else rng.choice(DISTRICTS)[1],
            "community": "elms" if is_common else rng.choice(COMMUNITIES),
            "subarea": rng.choice(["", "quay"]),
            "total_price": Decimal(rng.choice(PRICES)),
            "unit_price": rng.choice(
                [None, Decimal(20000), Decimal(20200), Decimal("20200.01")]
            ),
            "gross_area": Decimal(rng.choice(AREAS)),
            "inner_area": rng.choice([None, Decimal(50)]),
            "floor_band": rng.choice([None, None, "中楼层 "]),
            "total_floors": rng.choice([None, None, 6]),
            "listed_date": rng.choice(
                [None, day(-170), day(-80), day(-20), day(3), day(12)]
            ),
            "orientation": rng.choice(TEXTS),
            "mortgage": rng.choice(TEXTS),
        }

    fields, rows = sample_fields(), []
    start = rng.randrange(len(day_numbers))
    for day_number in day_numbers[start : start + rng.choice([1, 2, 5, 20])]:
        new_fields = sample_fields()
        fields |= {
            name: new_fields[name]
            for name in new_fields
            if rng.random() < (0.4 if "price" in name else 0.03)
        }
        if rng.random() < 0.8:
            rows.append(make_listing(day_number, listing_id, city=city, **fields))
    return rows


def _make_stats_sheet(rng: Random) -> dict:
    prices = [
        {
            "district": name,
            "avg_unit_price": rng.choice([None, "0", "inf", "61234.505"]),
        }
        for _, name in rng.choices(DISTRICTS, k=3)
    ]
    counts = {
        name: rng.choice([80, 100, 120, 121])
        for name in schemas.STATS_SHEETS
        if "count" in name
    }
    return counts | {
        "avg_unit_price": rng.choice(["100.00", "105", "94.99", "nan"]),
        "mean_drop_pct": rng.choice(["0", "1.23%", "inf%"]),
        "mean_rise_pct": rng.choice(["0", "0.125%"]),
        "site_viewings": rng.choice([None, " 7 ", "1,280", "暂无数据"]),
        "district_prices": rng.choice([None, [], prices, prices]),
    }


def _replies(rng: Random) -> list[dict]:
    def make_body() -> str | None:
        # The points lie on both sides of the antimeridian, a few hundred metres apart.
        lng = rng.choice(
            [179.98 + 0.002 * rng.randrange(10), -179.999 + 0.003 * rng.randrange(4)]
        )
        valid_body = f"<r><lng> {lng:.6f}5 </lng><lat>{30 + 0.0045 * rng.randrange(6):.7f}</lat></r>"
        invalid_bodies = [
            None,
            "busy",
            "<lng>0.0000004</lng><lat>1</lat>",
            "<lng>1000</lng><lat>1</lat>",
            "<lng>1</lng>",
        ]
        return rng.choice(
            [valid_body] * 14 + invalid_bodies + ["<lng>-0.005</lng><lat>-89.5</lat>"]
        )

    return [
        {
            "address": f"{city}市{district}区{community}",
            "attempt": attempt,
            "body": make_body(),
        }
        for city in ("甲", "丙")
        for _, district in DISTRICTS
        for community in COMMUNITIES
        for attempt in rng.sample([1, 2, 3], rng.choice([0, 1, 1, 2, 2, 3]))
    ]


def _pages(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def render_detail_page() -> str:
        base = site.BASE_ATTRIBUTES | {
            "建筑面积": choice([*["80"] * 20, *NUMBER_TEXTS]) + "&#x33A1;"
        }
        base |= choice(
            [
                {},
                {"套内面积": "60.125㎡"},
                {"所在楼层": "地下室"},
                {"用电类型": "商电"},
                {" ": "非商电"},
            ]
        )
        transaction = site.TRANSACTION_ATTRIBUTES | choice(
            [{}, {"交易权属": ""}, {"抵押信息": " a 抵押信息 b"}]
        )
        base.pop(choice(list(base)))
        price = choice([*PRICES, *PRICES, *NUMBER_TEXTS])
        return site.detail_html(
            price, choice(DISTRICTS)[1], choice(COMMUNITIES), base, transaction
        )

    def render_results_page() -> str:
        ids = rng.choices(
            [*range(30), "advert", "9" * 19, "1.html?x=2"], k=choice([0, 3, 8])
        )
        prices = {key: choice([*PRICES[:5] * 8, *NUMBER_TEXTS]) for key in ids[1:]}
        return site.results_html(ids, prices) + choice(
            ["", '<li class="clear">no link']
        )

    tables = {"overview_pages": [], "listing_pages": []}
    for city, day_number in [
        ("aa", 14),
        ("aa", 15),
        ("aa", 16),
        ("aa", 18),
        ("bb", 15),
        ("zz", 12),
        ("zz", 13),
    ]:
        overview_renderers = {
            "/ershoufang": lambda: site.index_html(rng.choices(DISTRICTS[:3], k=4)),
            "/ershoufang/": lambda: site.index_html(DISTRICTS),
            "/fangjia": lambda: site.counters_html(
                rng.choices([3, " 4\n", "x"], k=choice([2, 3, 4]))
            ),
        }
        listing_renderers = {
            f"/ershoufang/{listing_id}.html": render_detail_page
            for listing_id in [*range(32), "9" * 19]
        }
        for slug, _ in DISTRICTS[:4]:
            overview_renderers[f"/fangjia/{slug}"] = lambda: site.deals_html(
                choice([3, 12, "暂无数据"])
            )
            overview_renderers[f"/ershoufang/{slug}"] = lambda: site.count_html(
                choice([9, 9, 9, 9, -1, 0, "x"])
            )
            for band in (1, 2, 8, 9):
                overview_renderers[f"/ershoufang/{slug}/p{band}"] = (
                    lambda: site.count_html(
                        choice([5, 5, 5, 5, 0, "x"]), choice([1, 2, 2, 3, 0, None, ""])
                    )
                )
                listing_renderers |= {
                    f"/ershoufang/{slug}/pg{page}p{band}": render_results_page
                    for page in (0, 1, 2, "9" * 11)
                }
        for table, renderers in (
            ("overview_pages", overview_renderers),
            ("listing_pages", listing_renderers),
        ):
            for path, render in renderers.items():
                attempts = (
                    [1, 2, 3]
                    if path == "/ershoufang"
                    else rng.sample([1, 2, 3], choice([0, 1, 2, 2, 3]))
                )
                for attempt in attempts:
                    minute = choice([0, 14.99, 15, 240, 240.01, 255, 24 * 60])
                    html = _maybe_corrupt_html(rng, render())
                    for label, replacements in (
                        RENAMED_LABELS.items() if html and day_number == 16 else []
                    ):
                        html = html.replace(
                            label, replacements[attempt % len(replacements)], 1
                        )
                    tables[table].append(
                        site.make_capture(day_number, path, html, attempt, city, minute)
                    )
    return tables


def _maybe_corrupt_html(rng: Random, html: str) -> str | None:
    """Randomly return the HTML unchanged, with injected noise, or as a failed fetch (null, empty, truncated or 404)."""
    tag_offset = rng.choice([tag.start() for tag in re.finditer("<", html)])
    noise = rng.choice(
        [
            "</div>",
            "</p>",
            "<b>",
            "<DIV>",
            "<br>",
            "<!-- <a> -->",
            "<script>'<a>'</script>",
            "&amp;",
            " < ",
        ]
    )
    failed_fetches = [
        None,
        "",
        html[:tag_offset],
        '<div class="icon-404 icon fl"></div>' + html,
    ]
    return rng.choice(
        [html] * 14
        + [html[:tag_offset] + noise + html[tag_offset:]] * 6
        + failed_fetches
    )
