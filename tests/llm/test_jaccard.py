"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import shingles
from starmart.llm.components import connected_components
from starmart.llm.jaccard import JaccardJoin
from starmart.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def _brute_force_components(texts, join):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - join.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + join.shingle_words]) for start in starts}
        )
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= join.percent * len(left | right):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), components, degrees))


def _make_near_duplicate_texts():
    """Generate near-threshold duplicates, a sliding-window chain, shared boilerplate, prefixes and edge cases."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        None,
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a a",
        "one\xa0two",
    ]
    for seed, length, num_copies in ((1, 150, 40), (2, 30, 10), (3, 12_000, 2)):
        for _ in range(num_copies):
            words = generate_text(length, seed).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(length)] = rng.choice(["x", "y", ""])
            texts.append(" ".join(words))
    chain_words = generate_text(400, 4).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(80, 5)} {generate_text(suffix_len, 100 + suffix_len)}"
        for suffix_len in range(1, 30)
    ]
    texts += [generate_text(length, 6) for length in range(1, 45, 2)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("join", "limit"),
    [(JaccardJoin(4, 85, block_sets=7), 0), (JaccardJoin(1, 50), 2**20)],
)
def test_components_and_degrees_match_brute_force(spark, settings, join, limit):
    texts = _make_near_duplicate_texts()
    with settings({BROADCAST_LIMIT_SETTING: str(limit)}):
        components_df = join.components(
            with_conflicting_columns(documents(spark, texts), "id", "size", "shingles")
        )
        assert_same_rows(
            components_df.drop("n_rows"), _brute_force_components(texts, join)
        )


def test_deduplicate_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    pair_at_threshold = [(8, generate_text(44, 3)), (9, generate_text(54, 3))]
    rows = [
        (5, generate_text(99, 1)),
        (2, generate_text(100, 1)),
        (2, generate_text(100, 1)),
        (None, generate_text(100, 1)),
        (6, None),
        (7, None),
    ]
    rows += [(3, "two texts"), (3, "under one id"), *pair_at_threshold]
    input_df = with_conflicting_columns(
        documents(spark, rows, None, None), "is_first", "component_id"
    )
    deduplicated_df = JaccardJoin().deduplicate(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(None,), (2,), (3,), (6,), (7,), (8,)]
    )


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert (
        sorted(
            collect_rows(
                connected_components(spark.createDataFrame(edges, "a long, b long"))
            )
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(-300, 300), min_size=1, max_size=40), min_size=2, max_size=4
    )
)
def test_bitmaps_never_underestimate_intersection_size(shingle_sets):
    arrays = pa.array(map(sorted, shingle_sets), pa.list_(pa.int64()))
    bitmaps = shingles.build_bitmaps(arrays)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    exact_sizes = shingles.intersection_sizes(np.array(sorted(shingle_sets[0])), arrays)
    assert exact_sizes.tolist() == [
        len(shingle_sets[0] & other) for other in shingle_sets
    ]
    assert (
        shingles.intersection_upper_bounds(bitmaps[0], bitmaps, sizes[0] + sizes)
        >= exact_sizes
    ).all()
