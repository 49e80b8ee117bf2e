"""A minimal element tree built with `html.parser`, used as a reference for the fast selector."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from racklens.functions.markup import VOID_TAGS


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def all(self, tag: str, css_class: str = "") -> list["Element"]:
        return [
            node
            for node in self.descendants()
            if node.tag == tag and node.has(css_class)
        ]

    def first(self, tag: str, css_class: str = "") -> "Element | None":
        return next(iter(self.all(tag, css_class)), None)

    def has(self, css_class: str) -> bool:
        classes = self.attributes.get("class", "").split()
        return not css_class or css_class in classes or css_class == " ".join(classes)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        if tag not in ("script", "style"):
            self.path[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]
