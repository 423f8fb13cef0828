"""An element tree built with the standard library's HTML parser, used as a reference for the optimized parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass
class Element:
    """An HTML element. Failed lookups return a falsy element with no tag or text, so calls can be chained."""

    tag: str | None = None
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def __bool__(self) -> bool:
        return self.tag is not None

    def nodes(self) -> Iterator:
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack += node.children[::-1]

    def every(self, tag: str, css_class: str | None = None) -> list["Element"]:
        def matches_class(element: Element) -> bool:
            classes = element.attributes.get("class") or ""
            return (
                css_class is None
                or css_class == classes
                or css_class in classes.split()
            )

        return [
            node
            for node in self.nodes()
            if isinstance(node, Element) and node.tag == tag and matches_class(node)
        ]

    def first(self, tag: str, css_class: str | None = None) -> "Element":
        return next(iter(self.every(tag, css_class)), Element())

    @property
    def text_nodes(self) -> list[str]:
        return [node for node in self.nodes() if isinstance(node, str)]

    @property
    def text(self) -> str | None:
        return "".join(self.text_nodes) if self else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)
        self.in_text = False

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in reversed(self.open)):
            while self.open.pop().tag != tag:
                pass
        self.in_text = False

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        parent = self.open[-1]
        if parent.tag != "script":
            parent.children.append(
                parent.children.pop() + data if self.in_text else data
            )
            self.in_text = True


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
