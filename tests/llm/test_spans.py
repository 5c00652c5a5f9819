"""Tests that vectorised splitting and hashing match a pure Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import spans
from starmart.llm.batches import SLICE_ROWS, slices
from tests.llm.corpus import split_words

_WORDS = st.sampled_from(
    [
        "a",
        "a\x00",
        "é",
        "😀",
        "abcdefgh",
        "abcdefghi",
        "x" * 96,
        "x" * 97,
        "x" * 200 + "y",
    ]
)
_TEXTS = st.none() | st.lists(
    _WORDS | st.sampled_from(list(" \t\n\v\f\r\x1c\xa0"))
).map("".join)


@settings(deadline=None)
@given(st.lists(_TEXTS, min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    joined = spans.JoinedTexts.as_bytes(pa.array(["left out", *texts], pa.string())[1:])
    starts, ends = spans.word_spans(joined.units)
    words = [word for text in texts for word in split_words(text)]
    hashes = spans.span_hashes(joined.units, starts, ends).tolist()
    assert joined.count_per_text(starts).tolist() == [
        len(split_words(text)) for text in texts
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_windows_do_not_cross_group_boundaries():
    assert spans.valid_window_mask(np.array([4, 0, 1, 3]), 3).tolist() == [
        1,
        1,
        0,
        0,
        0,
        1,
        0,
        0,
    ]


def test_slices_cover_all_rows_and_isolate_oversized_texts():
    texts = pa.array(["ab", None, "x" * 50, "", "cd"])
    assert [(part.start, part.stop) for part in slices(texts, 10)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
    assert [part.stop for part in slices(pa.array([""] * (SLICE_ROWS + 1)))] == [
        SLICE_ROWS,
        SLICE_ROWS + 1,
    ]
