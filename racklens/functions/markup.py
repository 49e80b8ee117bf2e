"""Lenient HTML element extraction, used by the page parsing tasks.

Spark's XML functions reject malformed pages, and `html.parser` spends most of its time on elements
that are never selected. This module tokenizes each page with a single regular expression and
decodes attributes and text only for candidate elements.

Parsing rules: tag and attribute names are case-insensitive; comments, scripts and styles yield no
text or elements; void elements have no content; an end tag closes everything up to the nearest open
element of the same name and is otherwise ignored; remaining elements close at the end of the page.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html import entities, unescape

# Sentinel used in `Selector.fields` in place of an attribute name to select the element's text.
TEXT = "#text"

# Like `TEXT`, but stops at the next element with the same tag, as list items may omit the end tag.
ITEM_TEXT = "#item-text"

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A shop's pages share a few templates, so tag sequences and start tags are cached. The caches are
# bounded by total tag count and total character count respectively. Each uses a few MB.
_TAG_CACHE_SIZE = 1 << 16
_CACHE_MAX_CHARS = 1 << 17

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)[^>=]*+)*+"""
_RAW_TEXT = "|".join(
    rf"(?i:{tag})(?=[\s/>]){_TAG_BODY}>(?:[^<]++|<(?!/(?i:{tag})[\s/>]))*+[^>]*+>?"
    for tag in ("script", "style")
)
_MARKUP = re.compile(
    rf"""<(?:
          (?=[sS])(?:{_RAW_TEXT})                          # a whole script or style
        | (/?[a-zA-Z][^\ \t\n\f\r/>]*+)(|{_TAG_BODY})>     # a start or end tag
        | !--.*?(?:-->|\Z)                                 # a comment
        | [!?/][^>]*+>?                                    # a declaration
        | [a-zA-Z].*                                       # a tag in which the page breaks off
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHAR_REFERENCE = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]+[;=]?))", re.ASCII)


@dataclass(frozen=True, eq=False)
class Selector:
    """Specifies which elements to match and which fields to extract from them.

    Tag and attribute names must be lowercase. A single class in `css_class` matches any element
    with that class; multiple classes must equal the element's full class list, in order. `fields`
    maps each output field to an attribute, `TEXT` or `ITEM_TEXT`. `inside` scopes the search to
    each match of an ancestor selector. `first` keeps only the first match; combined with `inside`,
    it yields one match per ancestor, or null if the ancestor contains none.
    """

    tag: str
    css_class: str = ""
    fields: Mapping[str, str] = field(default_factory=lambda: {"text": TEXT})
    first: bool = False
    inside: Selector | None = None

    def required_words(self) -> list[str]:
        """Return the class names a page must contain for this selector to match."""
        if self.inside is None:
            return self.css_class.split()
        return self.inside.required_words() + (
            [] if self.first else self.css_class.split()
        )


def find_elements(
    pages: Iterable[str], selectors: Sequence[Selector]
) -> Iterator[tuple]:
    """Extract the fields of matching elements for each page and selector, in document order.

    A tokenized page uses several times its raw size, so each is released before the next is parsed.
    """
    layout_cache = _BoundedCache(
        lambda key: _pair_tags(*key), lambda key: len(key[0]), _TAG_CACHE_SIZE
    )
    tag_cache = _BoundedCache(_Tag, len, _CACHE_MAX_CHARS)
    keywords = [
        max(selector.required_words(), key=len, default="") for selector in selectors
    ]

    def prefilter_selectors(decoded_html: str) -> list[bool]:
        return [keyword in decoded_html for keyword in keywords]

    def search_page(html: str) -> tuple:
        selector_mask = prefilter_selectors(_decode_entities(html))
        page = (
            _TokenizedPage(html, layout_cache, tag_cache)
            if any(selector_mask)
            else None
        )
        return tuple(
            [
                page.select(s) if may_match else []
                for s, may_match in zip(selectors, selector_mask)
            ]
        )

    return map(search_page, pages)


class _BoundedCache(dict):
    """A cache that computes values on a miss and clears when total key size exceeds `capacity`."""

    def __init__(self, compute: Callable, size_of: Callable, capacity: int):
        self._compute = compute
        self._size_of = size_of
        self._capacity = capacity
        self._filled = 0

    def __missing__(self, key):
        size = self._size_of(key)
        if self._filled + size > self._capacity:
            self.clear()
            self._filled = 0
        self._filled += size
        value = self[key] = self._compute(key)
        return value


class _Tag:
    """The parsed attributes of a start tag and the `css_class` values that match it."""

    def __init__(self, body: str):
        self.attributes = {
            name.lower(): _decode_attribute(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(body)
        }
        class_names = self.attributes.get("class", "").split()
        self.classes = {*class_names, " ".join(class_names)}


class _TokenizedPage:
    """A page split into tags and text. Elements are identified by the index of their start tag."""

    def __init__(
        self, html: str, layout_cache: _BoundedCache, tag_cache: _BoundedCache
    ):
        parts = _MARKUP.split(html)
        self._texts = parts[0::3]
        names = parts[1::3]
        self._bodies = parts[2::3]
        self._tags = tag_cache
        bodies = enumerate(self._bodies if "/>" in html else ())
        self_closing = frozenset(
            [start for start, body in bodies if body and _is_self_closing(body)]
        )
        self._starts, self._ends = layout_cache[tuple(names), self_closing]

    def select(self, selector: Selector) -> list[tuple[str | None, ...] | None]:
        tag = selector.tag
        sources = selector.fields.values()
        return [
            (
                None
                if start is None
                else tuple([self._read(tag, start, source) for source in sources])
            )
            for start in self._find(selector)
        ]

    def _find(self, selector: Selector) -> list[int | None]:
        matches = self._candidates(selector)
        if selector.inside is None:
            return matches[:1] if selector.first else matches
        results = []
        for start in self._find(selector.inside):
            if start is not None:
                end = self._ends[start]
                descendants = matches[
                    bisect_right(matches, start) : bisect_left(matches, end)
                ]
                results += (
                    (descendants[:1] or [None]) if selector.first else descendants
                )
        return results

    def _candidates(self, selector: Selector) -> list[int]:
        starts = self._starts.get(selector.tag, [])
        css_class = " ".join(selector.css_class.split())
        if not css_class:
            return starts
        return [
            start
            for start in starts
            if css_class in self._tags[self._bodies[start]].classes
        ]

    def _read(self, tag: str, start: int, source: str) -> str | None:
        end = self._ends[start]
        if source == ITEM_TEXT:
            next_index = bisect_right(self._starts[tag], start)
            end = min([end, *self._starts[tag][next_index : next_index + 1]])
        elif source != TEXT:
            return self._tags[self._bodies[start]].attributes.get(source)
        text_nodes = self._texts[start + 1 : end + 1]
        text = "".join(text_nodes)
        return "".join(map(_decode_entities, text_nodes)) if "&" in text else text


def _pair_tags(
    names: tuple, self_closing: frozenset
) -> tuple[dict[str, list[int]], list[int]]:
    """Return the start tag positions grouped by tag name, and the end position of each element."""
    starts = defaultdict(list)
    ends = [len(names)] * len(names)
    stack, n_open = [], defaultdict(int)
    for position, name in enumerate(names):
        if name is None:
            continue
        name = name.lower()
        if name[0] == "/":
            name = name[1:]
            while n_open[name]:
                closed_name, start = stack.pop()
                n_open[closed_name] -= 1
                ends[start] = position
                if closed_name == name:
                    break
            continue
        starts[name].append(position)
        if name in VOID_TAGS or position in self_closing:
            ends[position] = position
        else:
            stack.append((name, position))
            n_open[name] += 1
    return starts, ends


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python refuses to parse integers with thousands of digits. Treat them as invalid code points.
        return unescape(re.sub("&#[0-9]{100,}", "&#0", text))


def _decode_attribute(value: str) -> str:
    """Decode entities like a browser, matching only full names so `?a=1&region=us` is unchanged."""
    return _CHAR_REFERENCE.sub(_decode_reference, value) if "&" in value else value


def _decode_reference(reference: re.Match) -> str:
    is_known = reference[1] is None or reference[1] in entities.html5
    return _decode_entities(reference[0]) if is_known else reference[0]


def _is_self_closing(body: str) -> bool:
    """Check whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return body[-1] == "/" and all(
        match.end() < len(body) for match in _ATTRIBUTE.finditer(body)
    )
