"""Extract the text and attributes of selected elements from an HTML column.

Spark's XPath functions reject malformed markup, and a regular expression cannot find the end of a
nested element, so this step runs in Python, on Arrow batches. It returns raw strings only;
splitting, casting and validation are left to native expressions.

Malformed markup is parsed leniently: an unclosed element ends with its parent or the page, an unmatched
end tag is ignored, and comments and scripts contribute neither elements nor text.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rooftally.session import set_default_arrow_batch_size

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extracted values take several times their raw size as Python strings, so limit the pages a task buffers.
MAX_PAGES_PER_BATCH = 256

# Each unclosed element repeats the text that follows it, so extracted values can be far larger than their page.
# An output batch is therefore also flushed as soon as its values reach this many characters.
MAX_CHARS_PER_BATCH = 1 << 20

# Parser caches are bounded in bytes, because a tag can be an entire script and an outline can be any length.
_TAG_CACHE_BYTES = 1 << 20
_OUTLINE_CACHE_BYTES = 8 << 20

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A greedy quantifier keeps backtracking state for each attribute of a tag. A possessive one avoids
# that, but is only reliable from Python 3.12 on.
_REPEAT_QUANTIFIER = "*+" if sys.version_info >= (3, 12) else "*"

_TOKEN = re.compile(
    rf"""(<(?:
        /[^>]*>?
      | (?i:script(?=[\s/>]).*?(?:</script\s*>|\Z))
      | [a-zA-Z][^>=]*(?:=\s*(?:"[^"]*"?|'[^']*'?|)[^>=]*){_REPEAT_QUANTIFIER}>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*>?
    ))""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"<(/?[a-zA-Z][^\s/>]*|)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)

# An element's start and end indices in the page's list of tags.
_Span = tuple[int, int]


class PathStep(NamedTuple):
    """One step in a selector path. Build it with :func:`first`, :func:`first_n` or :func:`every`."""

    tag: str
    css_class: str | None
    attribute: tuple[str, str] | None
    repeats: bool
    at_most: int | None = None


class Selector(NamedTuple):
    """A path to an element and a function that reads its value. The value is null if the element is missing."""

    path: tuple[PathStep, ...]
    read: Callable[[list[str], list[str], _Span], str | None]

    @property
    def is_array(self) -> bool:
        return any(step.repeats for step in self.path)


class _BoundedCache(dict):
    """A memoization cache that is cleared whenever the total size of its keys would exceed ``max_bytes``."""

    def __init__(self, compute: Callable, size_of: Callable[..., int], max_bytes: int):
        super().__init__()
        self._compute = compute
        self._size_of = size_of
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: Hashable):
        result = self._compute(key)
        size = self._size_of(key)
        if size <= self._max_bytes:
            if self._bytes + size > self._max_bytes:
                self.clear()
                self._bytes = 0
            self[key] = result
            self._bytes += size
        return result


def first(
    tag: str, css_class: str | None = None, attribute: tuple[str, str] | None = None
) -> PathStep:
    """Select the first matching element, at any depth.

    A single class name matches any of an element's classes; multiple names must match its whole class attribute.
    """
    return PathStep(tag, css_class, attribute, repeats=False)


def every(tag: str, css_class: str | None = None) -> PathStep:
    """Select all matching elements in document order. A selector with this step returns an array."""
    return PathStep(tag, css_class, None, repeats=True)


def first_n(count: int, tag: str, css_class: str | None = None) -> PathStep:
    """Select the first ``count`` matches of :func:`every`, for values that are identified by position."""
    return PathStep(tag, css_class, None, repeats=True, at_most=count)


def text(*path: PathStep) -> Selector:
    """Select all text inside the element, with entities decoded and whitespace preserved."""
    return Selector(
        path, lambda tags, texts, span: "".join(_get_text_nodes(texts, span))
    )


def text_node(expected_text: str, *path: PathStep) -> Selector:
    """Select ``expected_text`` if it exactly matches a text node inside the element."""
    return Selector(
        path,
        lambda tags, texts, span: (
            expected_text if expected_text in _get_text_nodes(texts, span) else None
        ),
    )


def attribute(name: str, *path: PathStep) -> Selector:
    """Select the value of the element's named attribute."""
    return Selector(
        path, lambda tags, texts, span: _parse_attributes(tags[span[0]]).get(name)
    )


def extract_elements(
    pages_df: DataFrame, picks: dict[str, Selector], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` plus one column per selector in ``picks``, extracted from ``html`` in a single pass.

    Spark cannot push predicates down through this step, so filter the pages first.
    """
    return extract_by_kind(
        pages_df.withColumn("kind", F.lit("")), {"": picks}, keep_cols
    )


def extract_by_kind(
    pages_df: DataFrame, picks: dict[str, dict[str, Selector]], keep_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`extract_elements`, with separate selectors per page ``kind``. Other kinds' columns are null."""
    set_default_arrow_batch_size(pages_df.sparkSession)
    keep_cols = list(keep_cols)
    input_df = pages_df.select(*dict.fromkeys([*keep_cols, "kind", "html"]))
    extracted_fields = [
        StructField(
            name, ArrayType(StringType()) if selector.is_array else StringType()
        )
        for selectors in picks.values()
        for name, selector in selectors.items()
    ]

    def build_output_batch(batch: pa.RecordBatch, rows: list[list]) -> pa.RecordBatch:
        kinds = batch["kind"].to_pylist()
        result = batch.select(keep_cols)
        for selector_kind, selectors in picks.items():
            for index, (name, selector) in enumerate(selectors.items()):
                values = [
                    row[index] if kind == selector_kind else None
                    for kind, row in zip(kinds, rows)
                ]
                arrow_type = pa.list_(pa.string()) if selector.is_array else pa.string()
                result = result.append_column(name, pa.array(values, arrow_type))
        return result

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = {
            kind: make_page_parser(list(selectors.values()))
            for kind, selectors in picks.items()
        }
        for batch in batches:
            rows, char_count = [], 0
            for end, (kind, html) in enumerate(zip(batch["kind"], batch["html"]), 1):
                rows.append(parsers[kind.as_py()](html.as_py() or ""))
                char_count += _count_chars(rows[-1])
                if (
                    len(rows) == MAX_PAGES_PER_BATCH
                    or char_count >= MAX_CHARS_PER_BATCH
                    or end == batch.num_rows
                ):
                    yield build_output_batch(batch[end - len(rows) : end], rows)
                    rows, char_count = [], 0

    return input_df.mapInArrow(
        parse_batches,
        StructType(input_df.schema.fields[: len(keep_cols)] + extracted_fields),
    )


def make_page_parser(picks: Sequence[Selector]) -> Callable[[str], list]:
    """Build a function that parses a page and returns one value per selector.

    Pages come from a few templates, so element positions are cached per outline (the normalized sequence
    of tags), and most pages cost little more than tokenizing.
    """
    steps = list(dict.fromkeys(step for selector in picks for step in selector.path))
    outline_tag = _BoundedCache(
        partial(_outline_tag, steps), sys.getsizeof, _TAG_CACHE_BYTES
    ).__getitem__
    locate = _BoundedCache(
        partial(_locate_elements, picks, steps),
        _outline_size_bytes,
        _OUTLINE_CACHE_BYTES,
    ).__getitem__
    readers = [(selector.read, selector.is_array) for selector in picks]

    def tokenize_page(html: str) -> tuple[list[str], tuple[str, ...]]:
        # Fast path: splitting on angle brackets is far cheaper than the regex, and is correct as long as
        # each bracketed token is one complete tag. Skip it for scripts, which it would split incorrectly.
        if "<script" not in html:
            tokens = html.replace("<", "\0<").replace(">", ">\0").split("\0")
            outline = tuple(takewhile(bool, map(outline_tag, tokens[1::2])))
            if len(tokens) == 2 * len(outline) + 1:
                return tokens, outline
            tokens.clear()
        tokens = _TOKEN.split(html)
        return tokens, tuple(map(outline_tag, tokens[1::2]))

    def parse_page(html: str) -> list:
        tokens, outline = tokenize_page(html)
        tags, texts = tokens[1::2], tokens[2::2]
        return [
            (
                [span and read(tags, texts, span) for span in spans]
                if is_array
                else spans[0] and read(tags, texts, spans[0])
            )
            for (read, is_array), spans in zip(readers, locate(outline))
        ]

    return parse_page


def _count_chars(values: list) -> int:
    return sum(
        len(value) if isinstance(value, str) else _count_chars(value)
        for value in values
        if value
    )


def _get_text_nodes(texts: list[str], span: _Span) -> list[str]:
    nodes = texts[span[0] : span[1]]
    return list(map(_decode_entities, nodes)) if "&" in "".join(nodes) else nodes


def _decode_entities(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:  # Raised for a numeric entity with thousands of digits
        return raw


def _parse_attributes(tag: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(tag, _TAG_NAME.match(tag).end())
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(matches)
    }


def _outline_tag(steps: list[PathStep], tag: str) -> str:
    """Normalize a tag to ``name``, ``/name`` or ``name/``, followed by the indices of the steps it matches.

    Return an empty string unless the input is exactly one complete tag, comment or script.
    """
    token_match = _TOKEN.match(tag + "<")
    if not token_match or token_match.end() != len(tag):
        return ""
    name = _TAG_NAME.match(tag)[1].lower()
    matched_steps = [(str(i), step) for i, step in enumerate(steps) if step.tag == name]
    if matched_steps and any(
        step.css_class or step.attribute for _, step in matched_steps
    ):
        attributes = _parse_attributes(tag)
        classes = attributes.get("class", "").split()
        match_keys = {None, *classes, " ".join(classes), *attributes.items()}
        matched_steps = [
            (i, step)
            for i, step in matched_steps
            if step.css_class in match_keys and step.attribute in match_keys
        ]
    if (
        name in _VOID_TAGS
        or name == "script"
        or (tag.endswith("/>") and _ATTRIBUTE.sub("", tag).endswith("/>"))
    ):
        name += "/"
    return " ".join([name or "!/", *dict(matched_steps)])


def _outline_size_bytes(outline: tuple[str, ...]) -> int:
    return sum(map(sys.getsizeof, outline))


def _locate_elements(
    picks: Sequence[Selector], steps: list[PathStep], outline: tuple[str, ...]
) -> list[list[_Span | None]]:
    """Return the spans of the elements that match each selector's path."""
    starts: dict[PathStep, list[int]] = {step: [] for step in steps}
    ends = [len(outline)] * len(outline)
    stack, open_count = [], Counter()
    for position, entry in enumerate(outline):
        name, *step_indices = entry.split(" ")
        for step_index in step_indices:
            starts[steps[int(step_index)]].append(position)
        if name.startswith("/"):
            closed_name = None
            while open_count[name[1:]] and closed_name != name[1:]:
                closed_name, start = stack.pop()
                open_count[closed_name] -= 1
                ends[start] = position
        elif name.endswith("/"):
            ends[position] = position
        elif name:
            stack.append((name, position))
            open_count[name] += 1

    def find_descendants(span: _Span | None, step: PathStep) -> list[_Span | None]:
        match_indices = range(0)
        if span:
            match_indices = range(
                bisect_right(starts[step], span[0]), bisect_left(starts[step], span[1])
            )
        matches = (
            (starts[step][i], ends[starts[step][i]])
            for i in match_indices[: step.at_most]
        )
        return list(matches) if step.repeats else [next(matches, None)]

    spans_per_selector = []
    for selector in picks:
        spans = [(-1, len(outline))]
        for step in selector.path:
            spans = [
                descendant
                for span in spans
                for descendant in find_descendants(span, step)
            ]
        spans_per_selector.append(spans)
    return spans_per_selector
