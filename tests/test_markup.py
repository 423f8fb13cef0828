"""Tests for the HTML parser on malformed markup. All test data is synthetic."""

import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.functions.markup import (
    attribute,
    every,
    first,
    first_n,
    make_page_parser,
    text,
    text_node,
)
from tests.support.tree import parse_html

HTML_FRAGMENTS = [
    *[
        "<div>",
        '<div class="a">',
        "<DIV CLASS='b a'>",
        '<div class="a b">',
        "<div class=a>",
        "<div/>",
        "</div>",
    ],
    *[
        '<a href="1&amp;2">',
        "<a href=/x/>",
        '<a title=">" href="">',
        "<a>",
        "</A >",
        "<p>",
        "</p>",
        "<br>",
    ],
    *[
        "<!-- <a> -->",
        "<script>'<div class=\"a\">'</script>",
        "x",
        "x ",
        "\n",
        "&lt;",
        "&#120;",
        " < ",
        "水",
    ],
]


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_extracted_values_match_full_element_tree(html):
    parse_page = make_page_parser(
        [
            text(first("div", "a")),
            text(first("div", "a b"), first("a")),
            attribute("href", every("div"), first("a")),
            text(first("p"), every("div", "b")),
            text_node("x", first("div")),
        ]
    )
    tree = parse_html(html)
    assert parse_page(html) == [
        tree.first("div", "a").text,
        tree.first("div", "a b").first("a").text,
        [div.first("a").attributes.get("href") for div in tree.every("div")],
        [div.text for div in tree.first("p").every("div", "b")],
        "x" if "x" in tree.first("div").text_nodes else None,
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_first_n_returns_prefix_of_all_matches(html):
    first_links, all_links = make_page_parser(
        [text(first_n(2, "a")), text(every("a"))]
    )(html)
    assert first_links == all_links[:2]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div><b>in</div>out", "in"),
        ("<b>a</i>b", "ab"),
        ("<b>a<b>b</b>c</b>d", "abc"),
        ('<b>a<i class="cut', "a"),
        ("<b>a<!-- never closed </b>b", "a"),
        ("<b>a<script>never closed </b>b", "a"),
        ('<b title="<!--">a</b>-->', "a"),
        ("<b>a > b<!-- > <b> -->c", "a > bc"),
        ("<b", None),
        ('{"code": 503}', None),
    ],
)
def test_unclosed_elements_end_with_parent_or_document(html, expected):
    assert make_page_parser([text(first("b"))])(html) == [expected]


@pytest.mark.parametrize(
    "filler",
    ["<p>", "</i>", "<p></i>", "<i a=", '<i a="', "<", "&#1", "<p " + "a " * 9],
)
def test_parse_time_is_linear_on_pathological_input(filler):
    start_time = time.perf_counter()
    assert (
        make_page_parser([text(first("b")), text(first("p"))])(
            "<b>x</b>" + filler * 100_000
        )[0]
        == "x"
    )
    assert time.perf_counter() - start_time < 5


@pytest.mark.parametrize(
    "own_markup",
    [
        lambda n: f"<script>page = {n}; {'x' * 100_000}房</script>",
        lambda n: f'<img src="data:{n},{"x" * 200_000}">',
        lambda n: "<br>" * (12_000 + n),
    ],
    ids=["script", "inline_image", "outline"],
)
def test_parser_memory_stays_bounded_across_pages(own_markup):
    parse_page = make_page_parser([text(first("b"))])
    tracemalloc.start()
    try:
        for n in range(100):
            assert parse_page(f"{own_markup(n)}<b>{n}</b>") == [str(n)]
            assert tracemalloc.get_traced_memory()[0] < 4 << 20
    finally:
        tracemalloc.stop()


def test_oversized_numeric_entity_does_not_fail_parsing():
    entity = "&#" + "1" * 5000
    assert make_page_parser([text(first("b"))])(f"<b>{entity}") == [entity]
