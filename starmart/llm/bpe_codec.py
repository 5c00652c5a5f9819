"""Batch BPE encoding, and merging of independently encoded adjacent text chunks."""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models

from starmart.llm import spans
from starmart.llm.word_memory import ID_TYPE, WordCache, pack_token_ids

_WORDS_PER_CALL = 4096

_INITIAL_WINDOW_RADIUS = 64
# Two encodings must match on this many consecutive tokens, which exceeds the lookahead of a pre-tokenizer regex.
_MIN_MATCHING_TOKENS = 8


class Codec:
    """A tokenizer loaded from ``tokenizers`` JSON that does not truncate, pad or insert special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        if not isinstance(tokenizer.model, models.BPE):
            raise ValueError("the tokenizer is not a BPE tokenizer")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.first_reach = max(
            [_INITIAL_WINDOW_RADIUS, *(2 * len(content) for content in added_tokens)]
        )
        splitter = tokenizer.pre_tokenizer
        drops_whitespace = splitter is not None and [
            len(p) for p, _ in splitter.pre_tokenize_str(" a b\n")
        ] == [1, 1]
        self._words_stand_alone = drops_whitespace and all(
            content.split() == [content] for content in added_tokens
        )
        self._memory = WordCache(max(tokenizer.get_vocab().values()))

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Return packed token ids per text. If whitespace is only a separator, each distinct word is encoded once."""
        if not self._words_stand_alone:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False) for text in texts
            )
            return pa.array(
                [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
                pa.binary(),
            )
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = words.values.dictionary_encode()
        packed_ids = self._encode_words(dict_encoded.dictionary)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, packed_ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        cached_ids = self._memory.recall(words)
        if not cached_ids.null_count:
            return cached_ids
        misses = words.filter(cached_ids.is_null())
        encoded = [
            self._learn(misses.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.concat_arrays(encoded)
        )

    def _learn(self, words: pa.StringArray) -> pa.BinaryArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        self._memory.remember(words, ids, token_counts)
        return pack_token_ids(ids, token_counts)

    def decode(self, packed_ids: pa.Array) -> pa.StringArray:
        """Decode each row of packed ids, keeping special tokens. Nulls decode as empty; unknown ids are skipped."""
        rows = [np.frombuffer(ids or b"", ID_TYPE) for ids in packed_ids.to_pylist()]
        if self._tokenizer.decoder is not None:
            return pa.array(
                [
                    self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                    for ids in rows
                ],
                "string",
            )
        rows = [ids[ids < len(self._tokens)] for ids in rows]
        tokens = self._tokens.take(np.concatenate(rows))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                spans.group_offsets([len(ids) for ids in rows]), tokens
            ),
            " ",
        )

    @functools.cached_property
    def _tokens(self) -> pa.StringArray:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )


@functools.lru_cache(maxsize=1)
def shared_codec(definition: str) -> Codec:
    """Return the Python worker's cached codec, so that all of its tasks share one word cache."""
    return Codec(definition)


def bisect_text(text: str, max_chars: int) -> list[str]:
    """Recursively split the text in half, ignoring word boundaries, until no chunk exceeds ``max_chars``."""
    middle = _skip_combining_marks(text, len(text) // 2, len(text))
    if len(text) <= max_chars or middle in (0, len(text)):
        return [text]
    return bisect_text(text[:middle], max_chars) + bisect_text(text[middle:], max_chars)


def _skip_combining_marks(text: str, index: int, limit: int) -> int:
    """Move ``index`` toward ``limit`` past combining marks, since normalisation can reorder a run of any length."""
    step = 1 if limit > index else -1
    while index != limit and unicodedata.category(text[index]).startswith("M"):
        index += step
    return index


@dataclass(frozen=True)
class EncodedChunk:
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def merge_chunks(codec: Codec, chunks: list[EncodedChunk]) -> EncodedChunk:
    """Recursively merge consecutive chunks in pairs to produce the encoding of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(codec, chunks[:middle])
    right = merge_chunks(codec, chunks[middle:])
    radius = codec.first_reach
    while (ids := _try_splice_boundary(codec, left, right, radius)) is None:
        radius *= 2
    return EncodedChunk(left.text + right.text, ids)


def _try_splice_boundary(
    codec: Codec, left: EncodedChunk, right: EncodedChunk, radius: int
) -> np.ndarray | None:
    """Re-encode a window around the chunk boundary and splice it in. Return None unless it matches both chunks.

    The window's edges can be mis-tokenized just like the boundary, so each half is also encoded separately. A half
    shares one edge with the window and the other with its chunk, so tokens that match both are known to be
    aligned. No match is required on a side where the window covers the entire chunk.
    """
    start = _skip_combining_marks(left.text, max(len(left.text) - radius, 0), 0)
    stop = _skip_combining_marks(
        right.text, min(radius, len(right.text)), len(right.text)
    )
    tail, head = left.text[start:], right.text[:stop]
    tail_ids, head_ids, window_ids = (
        np.frombuffer(ids, ID_TYPE)
        for ids in codec.encode([tail, head, tail + head]).to_pylist()
    )
    prefix_length = _common_prefix_length(window_ids, tail_ids)
    suffix_length = _common_prefix_length(
        window_ids[prefix_length:][::-1], head_ids[::-1]
    )
    left_overlap = (
        prefix_length
        + _common_prefix_length(tail_ids[::-1], left.ids[::-1])
        - len(tail_ids)
    )
    right_overlap = (
        suffix_length + _common_prefix_length(head_ids, right.ids) - len(head_ids)
    )
    if (start > 0 and left_overlap < _MIN_MATCHING_TOKENS) or (
        stop < len(right.text) and right_overlap < _MIN_MATCHING_TOKENS
    ):
        return None
    return np.concatenate(
        [
            left.ids[: len(left.ids) - len(tail_ids) + prefix_length],
            window_ids[prefix_length : len(window_ids) - suffix_length],
            right.ids[len(head_ids) - suffix_length :],
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
