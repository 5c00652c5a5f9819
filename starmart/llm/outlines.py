"""Page outline extraction and alignment using simple tree matching (Yang, 1991).

An outline is the tree of block elements with repeated siblings collapsed into one node. Pages that share a template
have identical or near-identical outlines, regardless of their number of paragraphs, menu entries or comments.
"""

from __future__ import annotations

import functools
import json
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

from starmart.llm import html_tree
from starmart.llm.html_tree import FLOW_TAGS, Element

# Unnamed layout siblings are distinguished by position. Above this limit they are treated as list items.
_MAX_POSITIONAL_SIBLINGS = 8


class Page(NamedTuple):
    """A parsed page: its JSON outline, the element count per node, and its text blocks as parallel lists."""

    outline: str
    instances: list[int]
    nodes: list[int]
    link_chars: list[int]
    texts: list[str]


def parse_page(markup: str) -> Page:
    """Parse an HTML page and collapse its element tree into an outline."""
    root, blocks = html_tree.parse(markup)
    outline_nodes = []
    instance_counts = []
    node_by_element = {}
    stack = [([root], -1, False)]
    while stack:
        elements, parent, in_boilerplate = stack.pop()
        node, is_boilerplate = (
            len(outline_nodes),
            in_boilerplate or elements[0].is_furniture,
        )
        outline_nodes.append((elements[0].label, parent, int(is_boilerplate)))
        instance_counts.append(len(elements))
        node_by_element.update(dict.fromkeys(elements, node))
        stack += [
            (group, node, is_boilerplate)
            for group in reversed(_group_children(elements))
        ]
    return Page(
        json.dumps(outline_nodes, separators=(",", ":")),
        instance_counts,
        [node_by_element[block.element] for block in blocks],
        [block.link_chars for block in blocks],
        [block.text for block in blocks],
    )


def _group_children(elements: list[Element]) -> list[list[Element]]:
    groups: dict[tuple[str, bool, int], list[Element]] = {}
    for element in elements:
        unnamed = [
            child
            for child in element.children
            if child.label == child.tag and child.tag in ("div", "td", "tr")
        ]
        positions = (
            {child: i for i, child in enumerate(unnamed)}
            if len(unnamed) <= _MAX_POSITIONAL_SIBLINGS
            else {}
        )
        for child in element.children:
            groups.setdefault(
                (child.label, child.is_furniture, positions.get(child, 0)), []
            ).append(child)
    return list(groups.values())


@dataclass(frozen=True)
class Outline:
    """An outline tree with nodes indexed in document order. The root has index 0."""

    labels: tuple[str, ...]
    tags: list[str]
    parents: tuple[int, ...]
    is_furniture: tuple[int, ...]
    children: list[list[int]]
    containers: list[int]
    """Index of the layout node that contains each node's flow text."""

    @staticmethod
    @functools.lru_cache(maxsize=1024)
    def of(outline: str) -> Outline:
        """Deserialize a JSON outline produced by :func:`parse_page`."""
        labels, parents, is_boilerplate = zip(*json.loads(outline))
        tags = [label.partition(".")[0] for label in labels]
        children, containers = [[] for _ in labels], [0]
        for node, parent in enumerate(parents[1:], start=1):
            children[parent].append(node)
            containers.append(containers[parent] if tags[node] in FLOW_TAGS else node)
        return Outline(labels, tags, parents, is_boilerplate, children, containers)

    def lineage(self, node: int) -> list[int]:
        """Return the node and its ancestors, nearest first."""
        return [node, *self.lineage(self.parents[node])] if node >= 0 else []


def simple_tree_matching(
    left: Outline, right: Outline, left_node: int = 0, right_node: int = 0
) -> list[tuple[int, int]]:
    """Return a maximum matching of same-label nodes that preserves parent-child links and sibling order."""
    if left.labels[left_node] != right.labels[right_node]:
        return []
    right_children = right.children[right_node]
    right_label_counts = Counter(right.labels[child] for child in right_children)
    # best[k] is the largest matching between the left children processed so far and the first k right children.
    best: list[list[tuple[int, int]]] = [[] for _ in range(len(right_children) + 1)]
    for left_child in (
        child
        for child in left.children[left_node]
        if right_label_counts[left.labels[child]]
    ):
        row = best[:1]
        for i, right_child in enumerate(right_children):
            subtree_pairs = simple_tree_matching(left, right, left_child, right_child)
            row.append(
                max(
                    best[i + 1],
                    row[i],
                    best[i] + subtree_pairs if subtree_pairs else [],
                    key=len,
                )
            )
        best = row
    return [(left_node, right_node), *best[-1]]


@functools.lru_cache(maxsize=1024)
def slots(outline: str, pivot: str) -> list[int]:
    """Return each node's slot ID: its matching pivot node, or a hash of its path from the nearest matched ancestor."""
    tree = Outline.of(outline)
    matches = dict(simple_tree_matching(tree, Outline.of(pivot)))
    slot_ids: list[int] = []
    unmatched_counts: Counter[tuple[int, str]] = Counter()
    for node, (label, parent) in enumerate(zip(tree.labels, tree.parents)):
        if node in matches:
            slot_ids.append(matches[node])
        else:
            unmatched_counts[parent, label] += 1
            slot_ids.append(
                text_hash(
                    f"{slot_ids[parent]}/{label}/{unmatched_counts[parent, label]}"
                )
            )
    return slot_ids


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash that fits Spark's ``LongType``."""
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
