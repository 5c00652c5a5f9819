"""Clustering of a host's pages by layout, so that even a rare layout is learned from its own pages."""

from __future__ import annotations

import functools
import json
import math
from collections import Counter, defaultdict

from starmart.llm.html_tree import FLOW_TAGS
from starmart.llm.outlines import Outline, simple_tree_matching, text_hash

_MIN_LAYOUT_SIMILARITY = 0.8
# As siblings of paragraphs, these tags are article content and carry no layout information.
_CONTENT_TAGS = (FLOW_TAGS | {"table", "section"}) - {"p", "h1"}


@functools.lru_cache(maxsize=1024)
def frame_of(outline: str) -> str:
    """Return the frame: the outline without boilerplate or content elements that are siblings of paragraphs."""
    tree = Outline.of(outline)
    paragraph_parents = {
        parent for tag, parent in zip(tree.tags, tree.parents) if tag == "p"
    }
    frame_nodes, index_map = [], {-1: -1}
    for node, parent in enumerate(tree.parents):
        is_content = parent in paragraph_parents and tree.tags[node] in _CONTENT_TAGS
        if parent in index_map and not tree.is_furniture[node] and not is_content:
            index_map[node] = len(frame_nodes)
            frame_nodes.append((tree.labels[node], index_map[parent], 0))
    return json.dumps(frame_nodes, separators=(",", ":"))


def likeness(frame: str, other: str) -> float:
    """Return the similarity of two frames: the fraction of their nodes paired by simple tree matching."""
    left, right = Outline.of(frame), Outline.of(other)
    return (
        2
        * len(simple_tree_matching(left, right))
        / (len(left.labels) + len(right.labels))
    )


def cluster(page_counts: dict[str, int]) -> dict[str, str]:
    """Map each frame to the leader of its layout cluster, given a host's page count per frame.

    In descending frequency order, a frame becomes a leader if it is not similar to any existing leader. Each frame
    is then assigned to its nearest leader. Single-page clusters are dropped so that outliers add no noise to a
    layout. If every page is an outlier, they all form one cluster.
    """
    sorted_frames = sorted(
        page_counts,
        key=lambda frame: (page_counts[frame], len(frame), frame),
        reverse=True,
    )
    leaders_by_path: dict[int, set[str]] = defaultdict(set)
    for frame in sorted_frames:
        if not _find_nearest_leader(frame, leaders_by_path):
            for path in _get_node_paths(frame):
                leaders_by_path[path].add(frame)
    leaders = {
        frame: _find_nearest_leader(frame, leaders_by_path) for frame in sorted_frames
    }
    cluster_sizes = Counter()
    for frame, leader in leaders.items():
        cluster_sizes[leader] += page_counts[frame]
    assignments = {
        frame: leader for frame, leader in leaders.items() if cluster_sizes[leader] > 1
    }
    return assignments or dict.fromkeys(sorted_frames, sorted_frames[0])


def _find_nearest_leader(
    frame: str, leaders_by_path: dict[int, set[str]]
) -> str | None:
    """Return the nearest leader that meets the similarity threshold, or None.

    Such a leader can lack only a few of the frame's paths, so it must contain one of the rarest (prefix filtering).
    """
    postings = sorted(
        (leaders_by_path.get(path, ()) for path in _get_node_paths(frame)), key=len
    )
    max_missing = len(postings) - math.floor(
        len(postings) * _MIN_LAYOUT_SIMILARITY / (2 - _MIN_LAYOUT_SIMILARITY)
    )
    candidates = set().union(*postings[: max_missing + 1])
    similarity, nearest = max(
        ((likeness(frame, leader), leader) for leader in candidates), default=(0, None)
    )
    return nearest if similarity >= _MIN_LAYOUT_SIMILARITY else None


def _get_node_paths(frame: str) -> list[int]:
    tree, paths = Outline.of(frame), [0]
    for label, parent in zip(tree.labels[1:], tree.parents[1:]):
        paths.append(text_hash(f"{paths[parent]}/{label}"))
    return paths
