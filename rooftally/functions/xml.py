"""Extract selected elements from XML responses in the JVM, at any depth and tolerating malformed XML elsewhere."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import literal

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_TAG = r"</?[A-Za-z_][^>]*+>"


def extract_element_texts(xml: str, tags: Sequence[str]) -> Column:
    """Return a struct with the text of the first element for each tag, matched case-insensitively at any depth.

    Spark's XML parser requires a known path to each element and a well-formed document, so the elements are
    extracted by regex first and it only decodes their entities and CDATA. An unclosed element ends with its
    parent. A missing or truncated element has no text, and if any element is corrupt, the struct is null.
    """
    xml_without_comments = f"regexp_replace({xml}, {literal(_COMMENT)}, '')"
    elements = ", ".join(
        f"'<{tag}>', {_element_content_sql(xml_without_comments, tag)}, '</{tag}>'"
        for tag in tags
    )
    schema = ", ".join(f"{name} string" for name in [*tags, _CORRUPT_RECORD_COLUMN])
    options = f"map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"
    record = (
        f"from_xml(concat('<record>', {elements}, '</record>'), '{schema}', {options})"
    )
    return F.expr(
        f"get(filter(array({record}), record -> record.{_CORRUPT_RECORD_COLUMN} IS NULL), 0)"
    )


def _element_content_sql(xml: str, tag: str) -> str:
    """Return SQL for the content of the first ``tag`` element, with child tags stripped."""
    closed_pattern = rf".*?(?=</{tag}\s*>)"
    unclosed_pattern = r"[^<]*+(?=</[^>]*+>)"
    element_pattern = literal(
        rf"(?is)<{tag}(?=[\s/>])[^>]*+(?:(?<!/)>({closed_pattern}|{unclosed_pattern}))?"
    )
    return f"regexp_replace(regexp_extract({xml}, {element_pattern}, 1), {literal(_TAG)}, '')"
