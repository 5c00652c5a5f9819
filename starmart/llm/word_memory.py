"""A fixed-size, array-backed cache of token ids for recently encoded words."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import spans

ID_TYPE = np.dtype("<u4")
"""The dtype of packed token ids."""

# Maximum byte length, and maximum token count, of a cached word.
_KEY_WIDTH = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack a flat array of token ids into binary rows, with ``counts[i]`` ids in row ``i``."""
    offsets = (spans.group_offsets(counts) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(ID_TYPE))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts the previous entry.

    Slots store the full space-padded word, so hash collisions never cause false hits. Words must not
    contain spaces. An unused slot holds the empty word, which has no token ids.
    """

    def __init__(self, greatest_id: int, place_bits: int = 19):
        self._shift = np.uint64(64 - place_bits)
        self._words = np.full((2**place_bits, _KEY_WIDTH), ord(" "), np.uint8).view(
            np.uint64
        )
        self._ids = np.zeros(
            (2**place_bits, _KEY_WIDTH), np.min_scalar_type(greatest_id)
        )
        self._counts = np.zeros(2**place_bits, np.uint8)

    def recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each word, or null on a cache miss."""
        rows, keys, slots = self._located(words, np.ones(len(words), bool))
        is_hit = (self._words[slots] == keys).all(axis=1)
        slots = slots[is_hit]
        counts = self._counts[slots]
        hit_indices = np.full(len(words), -1)
        hit_indices[rows[is_hit]] = np.arange(len(slots))
        ids = self._ids[slots][np.arange(_KEY_WIDTH) < counts[:, None]]
        return pack_token_ids(ids, counts).take(
            pa.array(hit_indices, mask=hit_indices < 0)
        )

    def remember(
        self, words: pa.StringArray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        """Cache the words that fit in a slot. ``ids`` is a flat array with ``counts[i]`` token ids for word ``i``."""
        rows, keys, slots = self._located(words, counts <= _KEY_WIDTH)
        slots, first_indices = np.unique(slots, return_index=True)
        starts = spans.group_offsets(counts)[rows[first_indices]]
        self._words[slots] = keys[first_indices]
        self._counts[slots] = counts[rows[first_indices]]
        self._ids[slots] = np.pad(ids, (0, _KEY_WIDTH))[
            starts[:, None] + np.arange(_KEY_WIDTH)
        ]

    def _located(
        self, words: pa.StringArray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, padded keys and slots of the words selected by ``mask`` that fit the key width."""
        rows = np.flatnonzero(mask & (pc.binary_length(words).to_numpy() <= _KEY_WIDTH))
        padded = pc.ascii_rpad(words.take(rows), _KEY_WIDTH).buffers()[2]
        keys = (
            np.frombuffer(padded, np.uint8, len(rows) * _KEY_WIDTH)
            .reshape(-1, _KEY_WIDTH)
            .view(np.uint64)
        )
        hashes = functools.reduce(
            lambda acc, column: (acc ^ column) * _HASH_MULTIPLIER, keys.T, np.uint64(0)
        )
        return rows, keys, hashes >> self._shift
