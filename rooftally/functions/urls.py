"""Build, classify and parse the listing site's URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import literal

# Each city has its own subdomain of this domain.
SITE = "homes.example"

# Path regex for each page kind. The first pattern that matches the entire path determines the kind.
PAGE_PATH_PATTERNS = {
    "detail": r"/ershoufang/[0-9]+\.html",
    "result_page": r"/ershoufang/[^/]+/pg[0-9]+p[0-9]+",
    "city_index": r"/ershoufang",
    "district_index": r"/ershoufang/[^/]+",
    "band_index": r"/ershoufang/[^/]+/p[0-9]+",
    "city_market": r"/fangjia",
    "district_market": r"/fangjia/[^/]+",
}

_HOST = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://)?+[^/?#]*+"

# Maps each path component to its regex, its data type and the page kinds that contain it.
_URL_PARTS = {
    "slug": (
        _HOST + r"/[^/]+/([^/]+)",
        "string",
        ["result_page", "district_index", "band_index", "district_market"],
    ),
    "band": (r"p([0-9]+)\z", "int", ["result_page", "band_index"]),
    "page_no": (r"/pg([0-9]+)p[0-9]+\z", "int", ["result_page"]),
    "listing_id": (r"/([0-9]+)\.html\z", "bigint", ["detail"]),
}


def classify_url(url: str) -> Column:
    """Return the page kind of a URL, or ``other`` if no pattern matches."""
    patterns = {
        kind: literal(rf"{_HOST}{path_pattern}\z")
        for kind, path_pattern in PAGE_PATH_PATTERNS.items()
    }
    when_clauses = " ".join(
        f"WHEN {url} RLIKE {pattern} THEN '{kind}'"
        for kind, pattern in patterns.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'other' END")


def extract_url_part(url: str, kind: str, part: str) -> Column:
    """Extract a URL's ``slug``, ``band``, ``page_no`` or ``listing_id``; null if it is absent or overflows its type."""
    pattern, data_type, kinds = _URL_PARTS[part]
    value = f"try_cast(regexp_extract({url}, {literal(pattern)}, 1) AS {data_type})"
    return F.expr(f"if({kind} IN ({', '.join(map(literal, kinds))}), {value}, NULL)")


def build_band_url(site: str = SITE) -> Column:
    """Build a price band's index URL from the ``city``, ``slug`` and ``band`` columns."""
    return F.format_string(
        f"http://%s.{site}/ershoufang/%s/p%d", "city", "slug", "band"
    )


def build_result_page_url(site: str = SITE) -> Column:
    """Build a result page URL from the ``city``, ``slug``, ``page_no`` and ``band`` columns."""
    template = f"http://%s.{site}/ershoufang/%s/pg%dp%d"
    return F.format_string(template, "city", "slug", "page_no", "band")


def build_detail_url(site: str = SITE) -> Column:
    """Build a listing's detail page URL from the ``city`` and ``listing_id`` columns."""
    return F.format_string(
        f"https://%s.{site}/ershoufang/%d.html", "city", "listing_id"
    )
