"""Edge-case tests for the column expressions."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from rooftally.functions import sphere, text, urls
from rooftally.functions.numbers import ratio
from rooftally.operators.pages import classify_pages
from tests.support.plain_pages import safe_divide
from tests.support.tables import settings

PARSE_CASES = {
    "decimal(12,2)": {
        " 500\n": Decimal(500),
        "\u3000-1.5\xa0": Decimal("-1.5"),
        "+007": Decimal(7),
        "0.125": Decimal("0.12"),
        "0.135": Decimal("0.14"),
        "-0.125": Decimal("-0.12"),
        "0.125" + "0" * 60: Decimal("0.12"),
        "0.125" + "0" * 60 + "1": Decimal("0.13"),
        "0.134" + "9" * 60: Decimal("0.13"),
        "0" * 60 + "1": Decimal(1),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            [
                "9999999999.995",
                "1" * 50,
                "nan",
                "inf",
                "1e3",
                "1_000",
                "1,280",
                "５",
                ".5",
                "",
                None,
            ]
        ),
    },
    "int": {
        " -3 ": -3,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "3.0", "1 2", "+", None]),
    },
    "date": {
        " 2024-02-29\n": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-3", "2024", "2024-02-03 10:00", "0000-01-01", None]
        ),
    },
}


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_as_accepts_only_plain_numbers_and_valid_dates(
    spark, any_ansi_mode, data_type
):
    df = spark.createDataFrame(
        [(value,) for value in PARSE_CASES[data_type]], "text string"
    )
    parsed_df = df.select("text", text.parse_as("text", data_type))
    assert dict(parsed_df.collect()) == PARSE_CASES[data_type]


def test_ratio_rounds_exact_quotient_half_even(spark, any_ansi_mode):
    rng = Random(3)
    pairs = [
        (Decimal(rng.randint(-999, 999)), Decimal(rng.choice([0, 8, -8, 40, 7])))
        for _ in range(400)
    ]
    large_divisor = Decimal(8 * 10**17)
    pairs += [
        (sign * (large_divisor / 8 + Decimal(offset)), large_divisor)
        for sign in (1, -1)
        for offset in ("0", "0.01", "-0.01")
    ]
    df = spark.createDataFrame(pairs, "a decimal(22,2), b decimal(22,2)")
    for a, b, result in df.select("a", "b", ratio("a", "b")).collect():
        assert result == safe_divide(a, b)


def test_extract_labelled_value_stops_at_next_occurrence_of_label(spark):
    expected = {"xKEYa\nbKEYc": "a\nb", "KEY": "", "KEYKEY": "", "KE": None, None: None}
    df = spark.createDataFrame([(value,) for value in expected], "text string")
    assert (
        dict(
            df.select(
                "text", text.extract_labelled_value("text", "KEY", stop="!")
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "value",
    ["it's", "\\", "\\n\n", '"', "100\\%", "--", "${spark.app.name}", text.WHITE_SPACE],
)
def test_sql_literal_round_trips_special_characters(spark, value):
    assert spark.range(1).selectExpr(text.literal(value)).first()[0] == value


def test_classify_pages_requires_full_url_pattern_match(spark):
    expected = {
        "/ershoufang/12.html": ("detail", None, None, None, 12),
        f"/ershoufang/{'9' * 19}.html": ("detail", None, None, None, None),
        "/ershoufang/x12.html": ("district_index", "x12.html", None, None, None),
        "/ershoufang/12.html/p3": ("band_index", "12.html", 3, None, None),
        "/ershoufang/p3": ("district_index", "p3", None, None, None),
        "/ershoufang/a/pg10p2": ("result_page", "a", 2, 10, None),
        "/ershoufang": ("city_index", None, None, None, None),
        "/fangjia": ("city_market", None, None, None, None),
        "/fangjia/a": ("district_market", "a", None, None, None),
        **dict.fromkeys(
            [
                "",
                "/ershoufang/",
                "/Fangjia",
                "/fangjia\n",
                "?to=/fangjia",
                "/x/fangjia",
                "/ershoufang/a/p３",
            ],
            ("other", None, None, None, None),
        ),
    }
    pages_df = spark.createDataFrame(
        [(path, f"https://aa.{urls.SITE}{path}") for path in expected], ["path", "url"]
    )
    rows = classify_pages(pages_df, "slug", "band", "page_no", "listing_id").collect()
    assert {row.path: row[2:] for row in rows} == expected


@pytest.mark.parametrize(
    ("here", "there", "metres"),
    [
        ((0, 0), (0, 1), 111_195),
        ((179.999, 0), (-179.999, 0), 222),
        ((0, 90), (120, 90), 0),
        ((0, 0), (180, 0), 20_015_087),
    ],
)
def test_great_circle_distance(spark, here, there, metres):
    endpoints = {
        "here": sphere.position(*map(str, here)),
        "there": sphere.position(*map(str, there)),
    }
    assert (
        spark.range(1)
        .withColumns(endpoints)
        .select(sphere.distance_m("here", "there"))
        .first()[0]
        == metres
    )
