"""Tests that chunked BPE encoding produces the same token IDs as encoding the full text."""

from __future__ import annotations

import functools
import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.bpe import BpeTokenizer
from starmart.llm.bpe_codec import (
    ID_TYPE,
    Codec,
    EncodedChunk,
    merge_chunks,
    bisect_text,
)
from starmart.llm.word_memory import WordCache
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Inputs sensitive to chunk boundaries: contractions, special tokens, combining characters and repeated runs.
_PIECES = ["the", "ing", "'s", "'ll", *"'! \n\t\xa0\x1c1aΣİe\u0301\u0323"]
_PIECES += [
    "ᄒ",
    "ᅡ",
    "ᆫ",
    "漢",
    "😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "\x00",
    " word",
    " Another",
]
_RUNS = st.tuples(st.sampled_from(_PIECES), st.sampled_from([1, 1, 1, 2, 3, 40, 150]))


@functools.cache
def _load_codec_and_tokenizer(name: str) -> tuple[Codec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Codec(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def _encode_in_parts(codec: Codec, chunks: list[str]) -> list[int]:
    chunk_token_ids = (
        np.frombuffer(packed, ID_TYPE) for packed in codec.encode(chunks).to_pylist()
    )
    return merge_chunks(
        codec, list(map(EncodedChunk, chunks, chunk_token_ids))
    ).ids.tolist()


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=150)
@given(st.lists(_RUNS, max_size=40), st.sampled_from([7, 50, 200]))
def test_merged_chunks_match_full_text_encoding(name, runs, chunk_size):
    codec, reference = _load_codec_and_tokenizer(name)
    text = "".join(piece * repeats for piece, repeats in runs)
    assert (
        _encode_in_parts(codec, bisect_text(text, chunk_size))
        == reference.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00é", min_size=1, max_size=30), unique=True), max_size=4
    )
)
def test_word_cache_collisions_never_return_wrong_ids(batches):
    cache, seen = WordCache(greatest_id=255, place_bits=2), []
    for words in batches:
        ids = np.array([ord(char) for word in words for char in word], ID_TYPE)
        cache.remember(
            pa.array(words, pa.string()), ids, np.array(list(map(len, words)), np.int64)
        )
        seen += words
        cached_ids = dict(
            zip(seen, cache.recall(pa.array(seen, pa.string())).to_pylist())
        )
        assert all(
            packed in (None, word.encode("utf-32-le"))
            for word, packed in cached_ids.items()
        )
        assert any(cached_ids.values()) == any(
            len(word.encode()) <= 24 for word in seen
        )


def test_text_without_whitespace_reencodes_only_short_windows(monkeypatch):
    codec, reference = _load_codec_and_tokenizer(FILES[0])
    text = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    chunks = bisect_text(text, 2500)
    original_encode = codec.encode
    lengths = []
    monkeypatch.setattr(
        codec,
        "encode",
        lambda texts: lengths.extend(map(len, texts)) or original_encode(texts),
    )
    assert _encode_in_parts(codec, chunks) == reference.encode(text).ids
    assert len(chunks) == 8 and max(lengths[8:]) <= 512


@pytest.mark.parametrize("name", FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    reference = _load_codec_and_tokenizer(name)[1]
    long_text = generate_text(3000, 0)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "It's É<|endoftext|>x")]
    rows += [(4, long_text), (4, long_text), (4, "a" * 5000)]
    rows += [
        (None, long_text),
        (None, "short"),
        (5, "".join(itertools.chain(*itertools.product(_PIECES, repeat=2)))),
    ]
    tokenizer = BpeTokenizer.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], name), leaf_size=1000
    )
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                np.array(ids, ID_TYPE).tobytes(),
                reference.decode(ids, False),
                len(ids),
            )
        )
    encoded_df = tokenizer.encode(
        with_conflicting_columns(documents(spark, rows), "id", "leaf", "token_ids"),
        decoded=True,
    )
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        tokenizer.decode(spark.createDataFrame(expected, encoded_df.schema)), expected
    )
