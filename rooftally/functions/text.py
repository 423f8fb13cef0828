"""Extract values from strings and parse them into typed columns. Malformed input yields null, never an error."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's placeholder for a missing value ("no data").
NO_DATA = "暂无数据"

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def literal(value: str) -> str:
    """Quote a string as a SQL literal. Braces are escaped to prevent Spark's ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def trim(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in trim only removes spaces."""
    return F.expr(_trim_sql(text))


def extract_between(text: str, start: str, stop: str) -> Column:
    """Extract the substring after the first ``start``, up to the next ``stop`` or the end; null without ``start``."""
    return F.expr(_substring_before_sql(_substring_after_sql(text, start), stop))


def extract_labelled_value(
    text: str, label: str, stop: str = "\n", trimmed: bool = False
) -> Column:
    """Extract the value that follows a label, or null if the label is absent.

    A label's segment extends to the label's next occurrence or the end of the text. The segment is
    trimmed first if ``trimmed`` is set, then truncated at the ``stop`` delimiter.
    """
    segment = _substring_after_sql(text, label)
    if trimmed:
        segment = _trim_sql(_substring_before_sql(segment, label))
    return F.expr(_substring_before_sql(_substring_before_sql(segment, stop), label))


def split_by_labels(
    text: str, labels: str, excluded_labels: Iterable[str], trimmed: bool = False
) -> Column:
    """Return ``array<struct<label, piece>>`` with the segment of each distinct label in the ``labels`` array.

    Segments are defined as in :func:`extract_labelled_value`. Labels are trimmed first; empty labels and
    those in ``excluded_labels`` are skipped.
    """
    excluded_sql = ", ".join(map(literal, ["", *excluded_labels]))
    included_sql = f"array_except(transform({labels}, shown -> {_trim_sql('shown')}), array({excluded_sql}))"
    segment = f"substring_index(substr({text}, instr({text}, label) + length(label)), label, 1)"
    return F.expr(
        f"transform({included_sql}, label -> (label, {_trim_sql(segment) if trimmed else segment} AS piece))"
    )


def parse_as(text: str, data_type: str) -> Column:
    """Parse a string as ``int``, ``bigint``, ``date`` or ``decimal(p,s)``.

    This is stricter than a cast. Ignoring surrounding whitespace, a number must be ASCII digits with an
    optional sign and, for decimals, an optional fraction, and it must fit the type. A date must be a
    valid yyyy-mm-dd. For example, ``nan``, ``1e3``, ``1,280`` and ``2024-3`` all yield null.
    """
    if data_type == "date":
        value = _full_match_sql(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    elif data_type in ("int", "bigint"):
        value = _full_match_sql(text, "[+-]?[0-9]++")
    elif decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        value = _round_decimal_sql(
            _full_match_sql(text, r"[+-]?[0-9]++(?:\.[0-9]++)?"),
            *map(int, decimal_match.groups()),
        )
    else:
        raise ValueError(f"cannot read text as {data_type}")
    return F.expr(f"try_cast({value} AS {data_type})")


def _trim_sql(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _substring_before_sql(text: str, delimiter: str) -> str:
    return f"substring_index({text}, {literal(delimiter)}, 1)"


def _substring_after_sql(text: str, delimiter: str) -> str:
    return f"substr({text}, nullif(instr({text}, {literal(delimiter)}), 0) + {len(delimiter)})"


def _full_match_sql(text: str, pattern: str) -> str:
    """Return SQL that yields the trimmed text if it fully matches the pattern, and null otherwise."""
    anchored_pattern = literal(rf"(?U)\A\s*+({pattern})\s*+\z")
    return f"nullif(regexp_extract({text}, {anchored_pattern}, 1), '')"


def _round_decimal_sql(number: str, precision: int, scale: int) -> str:
    # A cast rounds half-up. Half-even needs only the first digit beyond the scale and whether any later
    # digit is non-zero, so the excess digits are reduced to those two, which keeps the cast exact.
    fraction_pattern = literal(rf"(\.[0-9]{{{scale + 1}}})0*+([1-9]?)[0-9]*+")
    shortened = f"regexp_replace({number}, {fraction_pattern}, '$1$2')"
    return f"bround(try_cast({shortened} AS decimal({precision + 2},{scale + 2})), {scale})"
