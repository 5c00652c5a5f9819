"""Vectorised word splitting and hashing over texts concatenated into one NumPy array, avoiding Python loops."""

from __future__ import annotations

import functools
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

OTHER, LETTER, CAPITAL, IDEOGRAPH, MARK, DIGIT, SIGN = range(7)
"""Character kinds. ``SIGN`` covers currency symbols and the percent and degree signs."""

_KIND_OF_CATEGORY = {
    "Ll": LETTER,
    "Lm": LETTER,
    "Lo": LETTER,
    "Lu": CAPITAL,
    "Lt": CAPITAL,
    "Mn": MARK,
    "Mc": MARK,
    "Me": MARK,
    "Nd": DIGIT,
    "Sc": SIGN,
}
# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES_END = 0x40000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Spans longer than this are faster to hash individually.
_SHORT_SPAN_BYTES = 96


@dataclass(frozen=True)
class JoinedTexts:
    """Concatenated texts, with a newline before each and one after the last. Nulls are treated as empty."""

    units: np.ndarray
    """UTF-8 bytes or code points."""
    offsets: np.ndarray
    """Positions of the newline separators."""

    @classmethod
    def as_bytes(cls, texts: pa.Array) -> JoinedTexts:
        """Concatenate the texts as UTF-8 bytes."""
        parts = _to_bytes_list(texts)
        return cls(
            np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8),
            group_offsets([len(p) + 1 for p in parts]),
        )

    @classmethod
    def as_code_points(cls, texts: pa.Array) -> JoinedTexts:
        """Concatenate the texts as Unicode code points."""
        parts = to_strings(texts)
        joined = "\n".join(["", *parts, ""]).encode("utf-32-le")
        return cls(
            np.frombuffer(joined, "<u4"),
            group_offsets([len(part) + 1 for part in parts]),
        )

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. ``positions`` must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in _to_bytes_list(texts)]


def group_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, for contiguous groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and their counts."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values. The first and last elements must be false."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[0::2], boundaries[1::2]


def word_spans(utf8: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    return true_runs((utf8 != ord(" ")) & ~in_ascii_range(utf8, "\t", "\r"))


def in_ascii_range(utf8: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range from ``first`` to ``last``, inclusive."""
    return utf8 - np.uint8(ord(first)) <= ord(last) - ord(first)


def ascii_lower(utf8: np.ndarray) -> np.ndarray:
    """Lowercase A to Z, leaving all other bytes unchanged."""
    return utf8 | (in_ascii_range(utf8, "A", "Z").view(np.uint8) << 5)


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its character kind and its lowercase form."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    categories = map(unicodedata.category, map(chr, range(_LETTER_PLANES_END)))
    kinds[:_LETTER_PLANES_END] = [
        _KIND_OF_CATEGORY.get(category, OTHER) for category in categories
    ]
    letters = np.flatnonzero(kinds == LETTER).tolist()
    kinds[
        [
            code_point
            for code_point in letters
            if unicodedata.east_asian_width(chr(code_point)) == "W"
        ]
    ] = IDEOGRAPH
    kinds[[ord("%"), ord("°")]] = SIGN
    lowercase = np.arange(len(kinds), dtype=np.uint32)
    capitals = np.flatnonzero(kinds == CAPITAL)
    lowercase[capitals] = [ord(chr(code_point).lower()[0]) for code_point in capitals]
    return kinds, lowercase


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's content. Short spans are hashed in vectorised eight-byte steps."""
    padded = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * units.itemsize, (ends - starts) * units.itemsize
    first_chunks = chunk_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(first_chunks + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_chunks = chunk_view[starts[pending] + offset] & _BYTE_PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ next_chunks)
        pending = pending[remaining_bytes > 8]
    long_spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(padded[i : i + size]) for i, size in long_spans],
        np.uint64,
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position. Trailing windows are truncated."""
    combined = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        combined[:-step] *= _HASH_MULTIPLIER
        combined[:-step] += hashes[step:]
    return mix64(combined)


def valid_window_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions whose window stays within its group, given contiguous group sizes."""
    ends = np.cumsum(counts)
    is_valid = np.ones(counts.sum(), bool)
    for offset in range(1, width):
        is_valid[ends[counts >= offset] - offset] = False
    return is_valid
