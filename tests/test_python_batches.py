"""Tests for Python worker memory usage and Arrow batch sizes. All pages and listings are synthetic."""

import sys
import tracemalloc
from collections.abc import Callable

import pyarrow as pa
import pytest

from rooftally.functions.markup import first, extract_elements, text
from rooftally.operators import similarity
from rooftally.queries import capture, pages
from tests.support import site
from tests.support.tables import add_input_file, settings, values, write_tables

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 1 << 20

PAGE_QUERIES = [
    capture.run_funnel,
    capture.resolve_attempts,
    pages.listing_transaction_attrs,
]

# Expected row count for each query on the scripted_pages_dir fixture.
SCRIPTED_PAGE_ROWS = {
    capture.resolve_attempts: 803,
    pages.listing_transaction_attrs: 801,
}


@pytest.fixture
def largest(spark, monkeypatch, tmp_path) -> Callable[[str], int]:
    """Return a getter for the maximum input ``nbytes`` or output ``num_rows`` of any ``mapInArrow`` batch."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def log_batches(batches, metric):
        for batch in batches:
            with (tmp_path / metric).open("a") as log:
                log.write(f"{getattr(batch, metric)}\n")
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: log_batches(
                func(log_batches(batches, "nbytes")), "num_rows"
            ),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    spark.conf.unset(BATCH_BYTES_SETTING)
    return lambda metric: max(map(int, (tmp_path / metric).read_text().split()))


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory) -> str:
    """Input directory with 100 MB of pages on day 1 and a single listing on day 2."""
    tables = site.make_day_captures(1, dict.fromkeys(range(1, 101), "500"))
    tables["listing_pages"] = [
        page | {"html": page["html"] + " " * MB} for page in tables["listing_pages"]
    ]
    input_dir = write_tables(tmp_path_factory.mktemp("long_pages"), **tables)
    for name, rows in site.make_day_captures(2, {1: "500"}).items():
        add_input_file(input_dir, name, rows)
    return input_dir


@pytest.fixture
def most_held(spark, monkeypatch, tmp_path) -> Callable[[], int]:
    """Return a getter for the peak Python heap usage of any ``mapInArrow`` task, in bytes."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    peaks_path = tmp_path / "peaks"

    def trace_memory(batches):
        pa.array(
            []
        )  # A worker's first array imports pandas; keep that out of the measurement.
        tracemalloc.start()
        try:
            yield from batches
            with peaks_path.open("a") as log:
                log.write(f"{tracemalloc.get_traced_memory()[1]}\n")
        finally:
            tracemalloc.stop()

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: trace_memory(func(batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    return lambda: max(map(int, peaks_path.read_text().split()))


@pytest.fixture(scope="module")
def scripted_pages_dir(tmp_path_factory) -> str:
    """Input directory with 800 listings on day 1, each page with a large unique script, and one listing on day 2."""
    tables = site.make_day_captures(1, dict.fromkeys(range(1, 801), "500"))
    for page in tables["listing_pages"]:
        page["html"] += f"<script>show('{page['url']}', '房{' ' * 64_000}')</script>"
    input_dir = write_tables(tmp_path_factory.mktemp("scripted_pages"), **tables)
    for name, rows in site.make_day_captures(2, {1: "500"}).items():
        add_input_file(input_dir, name, rows)
    return input_dir


@pytest.mark.parametrize("query", SCRIPTED_PAGE_ROWS)
def test_task_does_not_accumulate_page_scripts_in_memory(
    spark, scripted_pages_dir, most_held, query
):
    with settings(spark, {BATCH_BYTES_SETTING: "256k"}):
        assert (
            len(query(spark, scripted_pages_dir).collect()) == SCRIPTED_PAGE_ROWS[query]
        )
    assert most_held() < 4 * MB


def test_memory_is_bounded_for_unclosed_links_after_location_names(
    spark, tmp_path, most_held
):
    html = site.detail_html().replace(
        "<a>quay</a>", "<a>quay</a>" + "<a>附近的小区和地铁站" * 2000
    )
    input_dir = write_tables(
        tmp_path, listing_pages=[site.make_capture(1, "/ershoufang/1.html", html)]
    )
    assert values(
        capture.resolve_attempts(spark, input_dir), "chosen_attempt", "outcome"
    ) == [(1, "first_try")]
    assert values(pages.listing_headline(spark, input_dir), "district", "subarea") == [
        ("north", "quay")
    ]
    assert most_held() < 4 * MB


def test_memory_is_bounded_for_tag_with_many_attributes(spark, tmp_path, most_held):
    bodies = [site.detail_html(), f"<img {'a=b ' * 100_000}>{site.detail_html()}"]
    captures = [
        site.make_capture(1, f"/ershoufang/{n}.html", html)
        for n, html in enumerate(bodies, 1)
    ]
    result_df = pages.listing_transaction_attrs(
        spark, write_tables(tmp_path, listing_pages=captures)
    )
    plain_row, long_tag_row = result_df.drop("url").collect()
    assert plain_row == long_tag_row and plain_row.listed_date
    assert most_held() < (6 if sys.version_info >= (3, 12) else 64) * MB


def test_extracted_values_larger_than_a_slice_stay_intact_and_row_aligned(spark):
    lengths = [1, 3 * MB, 0, 2, MB // 2, MB // 2, 3]
    pages_df = spark.createDataFrame(
        [(n, "<b>" + "房" * length) for n, length in enumerate(lengths)], ["id", "html"]
    )
    extracted_df = extract_elements(
        pages_df.coalesce(1), {"bold": text(first("b"))}, ["id"]
    )
    assert sorted(values(extracted_df, "id", "bold")) == [
        (n, "房" * length) for n, length in enumerate(lengths)
    ]


@pytest.mark.parametrize("query", PAGE_QUERIES)
def test_page_queries_limit_arrow_input_batch_size(
    spark, long_pages_dir, largest, query
):
    assert query(spark, long_pages_dir).collect()
    assert MB < largest("nbytes") < 10 * MB


def test_extract_elements_preserves_session_batch_size_and_still_slices_batches(
    spark, largest
):
    pages_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "if(id % 7 = 0, NULL, concat('<b>', id)) AS html"
    )
    with settings(spark, {BATCH_BYTES_SETTING: "64m"}):
        extracted_rows = values(
            extract_elements(pages_df, {"bold": text(first("b"))}, ["id"]), "id", "bold"
        )
        assert spark.conf.get(BATCH_BYTES_SETTING) == "64m"
    assert sorted(extracted_rows) == [
        (n, str(n) if n % 7 else None) for n in range(1000)
    ]
    assert largest("num_rows") <= 256


def test_find_similar_homes_limits_input_and_output_batch_sizes(spark, largest):
    location_exprs = [
        "string(id % 400) AS address",
        "116 + id % 20 / 100 AS lng",
        "40 + id % 400 / 2000 AS lat",
    ]
    listing_exprs = [
        "'aa' AS city",
        "id AS listing_id",
        "200 + id % 501 AS total_price",
        "40 + id % 121 AS gross_area",
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            similarity.find_similar_homes(
                spark.range(8000).selectExpr(*location_exprs, *listing_exprs)
            ).count()
            == 5 * 8000
        )
    assert MB < largest("nbytes") < 10 * MB
    assert largest("num_rows") <= 5 * similarity.HOMES_PER_BLOCK
