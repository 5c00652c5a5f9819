"""Extract article text from a page by applying its layout's wrapper to remove template boilerplate."""

from __future__ import annotations

import functools
import json
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from starmart.llm.outlines import Outline, Page, slots, text_hash

# Weight multiplier for text inside an <article> or <main> element.
_SEMANTIC_MARKUP_WEIGHT = 4
_MENU_LINK_DENSITY = 0.8
# Two or three articles may share a line by chance, so require more pages to treat main content as boilerplate.
_MIN_PAGES_FOR_CONFIDENCE = 4
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p"}
_TABLE_TAGS = frozenset("caption th td".split())
# Text outside paragraphs is a label, such as a date or an offer, unless it is this long or ends like a sentence.
_PROSE_CHARS = 60
_SENTENCE_ENDS = tuple(".!?…。！？؟।")


class Slot(NamedTuple):
    """Text statistics for one aligned node across a layout's pages."""

    weight: float
    """Mean number of variable, non-link characters per element and per page that populates the slot."""
    constants: frozenset[int]
    """Hashes of the texts that appear in the slot on nearly all pages that populate it."""
    is_mostly_constant: bool
    is_usual: bool
    """Whether nearly all pages of the layout populate the slot."""
    is_record: bool
    """Whether the slot repeats, like comments or teasers, on at least half of the pages that populate it."""


@dataclass(frozen=True)
class Wrapper:
    """A layout's reference outline for page alignment, and the slots populated by at least two distinct pages."""

    pivot: str | None
    pages: int
    slots: dict[int, Slot]

    @staticmethod
    @functools.lru_cache(maxsize=1024)
    def of(wrapper_json: str | None) -> Wrapper:
        """Parse a wrapper from JSON. Missing JSON gives an empty wrapper that treats all text as variable."""
        fields = json.loads(wrapper_json or "{}")
        slots_by_id = {
            slot["slot"]: Slot(*map(slot.get, Slot._fields))._replace(
                constants=frozenset(slot["constants"])
            )
            for slot in fields.get("slots", ())
        }
        return Wrapper(fields.get("pivot"), fields.get("pages", 0), slots_by_id)

    def main_text(self, page: Page) -> str:
        """Return the article's text blocks in document order, one per line."""
        outline = Outline.of(page.outline)
        node_slots = [
            self.slots.get(slot)
            for slot in slots(page.outline, self.pivot or page.outline)
        ]
        chars = defaultdict(int)
        link_chars = defaultdict(int)
        for node, link_length, text in zip(page.nodes, page.link_chars, page.texts):
            if not outline.is_furniture[node]:
                chars[node] += len(text)
                link_chars[node] += link_length
        weights = defaultdict(float)
        for node, count in chars.items():
            record_count = element_count(outline, page.instances, node)
            weights[outline.containers[node]] += (
                count - link_chars[node]
            ) / record_count
        weights |= {
            node: slot.weight
            for node, slot in enumerate(node_slots)
            if slot and not outline.is_furniture[node]
        }
        main = max(
            sorted(weights),
            key=lambda node: weights[node] * _get_node_weight(outline, node),
            default=None,
        )
        if main is None or not weights[main]:
            return ""
        article = next(
            (node for node in outline.lineage(main) if outline.tags[node] == "article"),
            main,
        )
        # If most of the main text is constant, the pages are versions of the same article.
        is_same_article = bool(node_slots[main] and node_slots[main].is_mostly_constant)

        def is_menu(node: int, bodies: set[int]) -> bool:
            tag = outline.tags[node]
            is_prose = (
                tag == "h1" or tag in _PROSE_TAGS and outline.parents[node] in bodies
            )
            return not is_prose and link_chars[node] > _MENU_LINK_DENSITY * chars[node]

        def is_template(node: int, text: str) -> bool:
            slot = node_slots[outline.containers[node]]
            if not slot or not slot.constants or text_hash(text) not in slot.constants:
                return False
            if outline.containers[node] != main and outline.tags[node] != "h1":
                # An embedded block that few pages have, such as a table, is content even if article versions share it.
                return article not in outline.lineage(node) or slot.is_usual
            return (
                self.pages >= _MIN_PAGES_FOR_CONFIDENCE
                and slot.is_usual
                and not is_same_article
            )

        def is_record(node: int) -> bool:
            slot = node_slots[outline.containers[node]]
            return element_count(outline, page.instances, node) > 1 or bool(
                slot and slot.is_record
            )

        candidates = [
            (n, text)
            for n, text in zip(page.nodes, page.texts)
            if n in chars and not is_template(n, text)
        ]
        non_menu = [
            (node, text) for node, text in candidates if not is_menu(node, {main})
        ]
        scope = _find_article_scope(outline, article, {node for node, _ in non_menu})
        bodies = _find_body_containers(
            outline,
            main,
            scope,
            [(node, text) for node, text in non_menu if not is_record(node)],
        )
        text_nodes = {node for node, _ in candidates if not is_menu(node, bodies)}
        region = _find_article_region(outline, main, article, text_nodes)
        region |= _collect_body_nodes(
            outline,
            article,
            scope,
            bodies,
            {node for node in text_nodes if not is_record(node)},
        )
        return "\n".join(text for node, text in candidates if node in region)


def element_count(outline: Outline, instances: list[int], node: int) -> int:
    """Count the records, such as comments or teasers, that the node's text spans. An article counts as one."""
    container = outline.containers[node]
    return (
        instances[container]
        if outline.children[container] and outline.tags[container] != "section"
        else 1
    )


def _get_node_weight(outline: Outline, node: int) -> int:
    has_semantic_markup = any(
        outline.tags[ancestor] in ("article", "main")
        for ancestor in outline.lineage(node)
    )
    return _SEMANTIC_MARKUP_WEIGHT if has_semantic_markup else 1


def _find_article_scope(outline: Outline, article: int, text_nodes: set[int]) -> int:
    """Return the enclosing ``article`` or ``main`` node, falling back to the nearest ancestor with other text."""
    lineage = outline.lineage(article)
    semantic_nodes = [
        node for node in lineage if outline.tags[node] in ("article", "main")
    ]
    if semantic_nodes:
        return semantic_nodes[0]
    text_paths = (
        outline.lineage(node)
        for node in text_nodes
        if outline.tags[node] not in _HEADING_TAGS
    )
    text_ancestors = {
        node for path in text_paths if article not in path for node in path
    }
    return next((node for node in lineage if node in text_ancestors), article)


def _find_body_containers(
    outline: Outline, main: int, scope: int, blocks: list[tuple[int, str]]
) -> set[int]:
    """Return the main container and any prose containers outside it but within the scope."""
    paragraphs = {
        n
        for n, _ in blocks
        if outline.containers[n] != n and outline.tags[n] not in _HEADING_TAGS
    }
    has_only_direct_text = any(n == main for n, _ in blocks) and all(
        outline.containers[n] != main for n in paragraphs
    )

    def is_prose(node: int, text: str) -> bool:
        if outline.containers[node] != node:
            return node in paragraphs
        is_similar_sibling = (
            has_only_direct_text
            and outline.parents[node] == outline.parents[main]
            and scope > 0
        )
        return (
            is_similar_sibling
            or len(text) >= _PROSE_CHARS
            or text.endswith(_SENTENCE_ENDS)
        )

    lineages = map(
        outline.lineage,
        {outline.containers[node] for node, text in blocks if is_prose(node, text)},
    )
    return {main} | {
        lineage[0] for lineage in lineages if scope in lineage and main not in lineage
    }


def _collect_body_nodes(
    outline: Outline, article: int, scope: int, bodies: set[int], text_nodes: set[int]
) -> set[int]:
    """Return the nodes in the body containers, plus the subheadings and tables between them."""
    ancestors = set(outline.lineage(article))
    in_scope = {node for node in text_nodes if scope in outline.lineage(node)}
    body_nodes = {
        n
        for n in in_scope
        if outline.containers[n] in bodies
        or bodies.intersection(outline.lineage(n)) - ancestors
    }
    span = range(min(body_nodes | {article}), max(body_nodes | {article}))
    return body_nodes | {
        node
        for node in in_scope
        if node in span and outline.tags[node] in _HEADING_TAGS | _TABLE_TAGS
    }


def _find_article_region(
    outline: Outline, main: int, article: int, text_nodes: set[int]
) -> set[int]:
    """Return the nodes in the enclosing ``article`` (or the main container), plus any preceding headline and lead."""
    lineage = outline.lineage(main)
    article_nodes = {node for node in text_nodes if article in outline.lineage(node)}
    headlines = [
        node for node in text_nodes if outline.tags[node] == "h1" and node < article
    ]
    if (
        not article_nodes
        or not headlines
        or any(outline.tags[node] == "h1" for node in article_nodes)
    ):
        return article_nodes
    lead_containers = {outline.containers[max(headlines)], *lineage}
    return article_nodes | {
        n
        for n in text_nodes
        if max(headlines) <= n < article and outline.containers[n] in lead_containers
    }
