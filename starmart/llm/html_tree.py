"""Lenient parsing of HTML, including malformed markup, into a tree of block elements and their text blocks."""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass, field

# Text content elements, as opposed to page layout elements.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address hgroup".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset dialog menu details summary center "
    "table caption thead tbody tfoot tr td th".split()
)
# Inline elements with non-text content.
_WIDGET_TAGS = frozenset("button select svg template object video audio canvas".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, matching browser behaviour.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Boilerplate is identified by its tag, or by a keyword in its class, id or role.
_BOILERPLATE_TAGS = (
    frozenset("nav aside footer form dialog menu".split()) | _WIDGET_TAGS
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "alert newsletter subscribe signup login share sharing social related recommended sidebar widget complementary "
    "menu nav navbar navigation breadcrumb breadcrumbs pagination pager comment comments reply replies respond "
    "disqus footer contentinfo copyright masthead popup modal dialog toolbar".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
# Classes with these prefixes are modifiers and do not identify the element.
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DIGITS_PATTERN = re.compile("[0-9]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{32,};?")

# Deeper elements become siblings, as in browsers; no text is lost.
_MAX_DEPTH = 100


@dataclass(slots=True, eq=False)
class Element:
    """A block element, labelled by its tag plus its first class or its id with digits removed."""

    tag: str
    label: str
    parent: Element | None
    is_furniture: bool = False
    children: list[Element] = field(default_factory=list)


@dataclass(slots=True)
class TextBlock:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse(markup: str) -> tuple[Element, list[TextBlock]]:
    """Return the root and non-empty text blocks in document order, dropping scripts, styles, comments and the title."""
    builder = _TreeBuilder()
    tokens = _MARKUP_PATTERN.split(markup.removeprefix("\ufeff"))
    builder.text(tokens[0])
    for closing, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    _unmark_content_ancestors(builder.blocks)
    return builder.open[0], builder.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("", "", None)]
        self.blocks: list[TextBlock] = []
        self._open_counts: dict[str, int] = {}
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # The inline tag whose text is being skipped, and its nesting depth within tags of the same name.
        self._muted_tag, self._muted_depth = "", 0

    def text(self, text: str) -> None:
        """Handle the character data between two tags."""
        if not self._muted_depth:
            self._pending.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link * len(self._pending[-1])

    def start(self, tag: str, attributes: str) -> None:
        """Handle a start tag."""
        if tag in FLOW_TAGS or tag in _LAYOUT_TAGS or tag == "template":
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if self._muted_depth:
                self._muted_depth += tag == self._muted_tag
            elif _is_inline_boilerplate(tag, attributes):
                self._muted_tag, self._muted_depth = tag, 1

    def end(self, tag: str) -> None:
        """Handle an end tag, also closing any unclosed descendants of its element."""
        self._in_link &= tag != "a"
        if self._open_counts.get(tag):
            self.end_block()
            self._muted_depth = 0
            while self._close() != tag:
                pass
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        """Flush the text buffered since the last boundary into a block."""
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    TextBlock(self.open[-1], text, min(self._link_chars, len(text)))
                )
            self._pending, self._link_chars = [], 0

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        self._muted_depth = 0
        while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        label, is_boilerplate, is_header = _classify_element(tag, attributes)
        parent = self.open[min(len(self.open), _MAX_DEPTH) - 1]
        is_page_header = is_header and not (
            self._open_counts.get("article") or self._open_counts.get("main")
        )
        parent.children.append(
            Element(tag, label, parent, is_boilerplate or is_page_header)
        )
        self.open.append(parent.children[-1])
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _close(self) -> str:
        tag = self.open.pop().tag
        self._open_counts[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    if tag in _WIDGET_TAGS:
        return not attributes.endswith("/")
    return ("hidden" in attributes or "none" in attributes) and _is_hidden(
        _parse_attributes(attributes)
    )


@functools.lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return the element's label, whether it is boilerplate, and whether it could be the page header."""
    attrs = _parse_attributes(attributes)
    names = [*attrs.get("class", "").split(), *attrs.get("role", "").split()]
    # Ignore heading and paragraph ids: they are anchors, often generated from the element's own text.
    names += (
        []
        if tag in FLOW_TAGS and tag not in ("ul", "ol")
        else attrs.get("id", "").split()
    )
    names = [name for name in names if not name.startswith(_STATE_PREFIXES)]
    words = {
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    }
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or _is_hidden(attrs)
    )
    is_header = (tag == "header" or "header" in words) and words.isdisjoint(
        _ARTICLE_WORDS
    )
    return (
        f"{tag}.{_DIGITS_PATTERN.sub('', names[0])}" if names else tag,
        is_boilerplate,
        is_header,
    )


def _unmark_content_ancestors(blocks: list[TextBlock]) -> None:
    """Clear the boilerplate flag on elements that contain ``main``, or an ``h1``, a ``p`` and most of the text.

    Some sites wrap the whole page in a form, or name the page container after a sidebar that it also contains.
    """
    if not any(
        _is_within_boilerplate(block.element)
        for block in blocks
        if block.element.tag == "p"
    ):
        return
    total_chars = sum(len(block.text) for block in blocks)
    subtree_stats = {}
    for block in blocks:
        tags, element = set(), block.element
        while element is not None:
            if element.is_furniture:
                chars, seen_tags = subtree_stats.get(element, (0, set()))
                subtree_stats[element] = chars + len(block.text), seen_tags | tags
            tags.add(element.tag)
            element = element.parent
    for element, (chars, tags) in subtree_stats.items():
        wraps_content = "main" in tags or (
            element.tag != "header" and {"h1", "p"} <= tags and 2 * chars > total_chars
        )
        element.is_furniture = not wraps_content


def _is_within_boilerplate(element: Element | None) -> bool:
    while element is not None and not element.is_furniture:
        element = element.parent
    return element is not None
