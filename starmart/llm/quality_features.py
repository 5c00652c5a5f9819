"""Feature extraction for the quality classifier: hashed words, structural statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starmart.llm import spans
from starmart.llm.factorisation import SparseRows

_WORD_BITS = 15
_METADATA_BITS = 10
_NUM_STATISTICS = 12
_BINS_PER_STATISTIC = 12

_STATISTICS_OFFSET = 2**_WORD_BITS
_METADATA_OFFSET = _STATISTICS_OFFSET + _NUM_STATISTICS * (_BINS_PER_STATISTIC + 1)

_PUNCTUATION = b".,;:"
_SYMBOLS = b"#*$%&|<>{}=_~^\\"
_REPEAT_NGRAM_SIZE = 3


def feature_count(num_metadata_fields: int) -> int:
    """Return the number of features, which is independent of the corpus."""
    return _METADATA_OFFSET + (num_metadata_fields << _METADATA_BITS)


def extract_features(
    texts: pa.Array, metadata_hashes: Sequence[pa.Array]
) -> SparseRows:
    """Build sparse features from full texts (null is treated as empty) and one 64-bit hash per metadata field.

    Each word bucket holds the square root of its relative frequency, so the word vector has unit L2 norm. Each
    statistic is interpolated between the two nearest evenly spaced bin edges, so its effect can be nonlinear.
    """
    joined = spans.JoinedTexts.as_bytes(texts)
    starts, ends = spans.word_spans(joined.units)
    word_hashes = spans.span_hashes(spans.ascii_lower(joined.units), starts, ends)
    word_counts = joined.count_per_text(starts)
    row_ids = spans.group_indices(word_counts)
    keys, key_counts = spans.count_by_key(
        (row_ids << _WORD_BITS).astype(np.uint32)
        | (word_hashes >> 64 - _WORD_BITS).astype(np.uint32)
    )
    bucket_row_ids = (keys >> _WORD_BITS).astype(np.intp)
    term_freqs = key_counts / word_counts[bucket_row_ids]

    num_rows = len(texts)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    word_bytes = np.bincount(row_ids, ends - starts, num_rows)
    ngram_mask = spans.valid_window_mask(word_counts, _REPEAT_NGRAM_SIZE)
    line_starts, line_ends = spans.true_runs(joined.units != ord("\n"))
    line_counts = joined.count_per_text(line_starts)
    line_hashes = spans.span_hashes(joined.units, line_starts, line_ends)

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return joined.count_per_text(np.flatnonzero(mask)) / np.maximum(word_bytes, 1)

    ratios = [
        byte_ratio(spans.in_ascii_range(joined.units, "A", "Z")),
        byte_ratio(spans.in_ascii_range(joined.units, "0", "9")),
        byte_ratio(_character_mask(joined.units, _PUNCTUATION)),
        byte_ratio(_character_mask(joined.units, b"!?")),
        byte_ratio(_character_mask(joined.units, _SYMBOLS)),
        line_counts * inv_word_counts,
        _duplicate_ratio(line_hashes, spans.group_indices(line_counts), num_rows),
        _duplicate_ratio(
            spans.window_hashes(word_hashes, _REPEAT_NGRAM_SIZE)[ngram_mask],
            row_ids[ngram_mask],
            num_rows,
        ),
        np.bincount(bucket_row_ids, minlength=num_rows) * inv_word_counts,
        np.bincount(bucket_row_ids, term_freqs * term_freqs, num_rows),
    ]
    # Square root and log scaling add resolution at small values, where well-formed texts differ.
    statistics = [
        *map(np.sqrt, ratios),
        np.log2(1 + word_counts) / 16,
        np.log2(1 + word_bytes * inv_word_counts) / 6,
    ]
    features, values = _interpolate_bins(np.column_stack(statistics))
    for field_index, hashes in enumerate(metadata_hashes):
        features = np.column_stack(
            [
                features,
                feature_count(field_index) + hashes.to_numpy() % 2**_METADATA_BITS,
            ]
        )
        values = np.column_stack([values, np.ones(num_rows)])

    bucket_counts = np.bincount(bucket_row_ids, minlength=num_rows)
    row_ends = np.repeat(np.cumsum(bucket_counts), features.shape[1])
    return SparseRows(
        bucket_counts + features.shape[1],
        np.insert((keys % 2**_WORD_BITS).astype(np.intp), row_ends, features.ravel()),
        np.insert(np.sqrt(term_freqs).astype(np.float32), row_ends, values.ravel()),
    )


def _character_mask(utf8: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(utf8), bool)
    for character in characters:
        mask |= utf8 == character
    return mask


def _duplicate_ratio(
    hashes: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the fraction of each row's hashes that duplicate an earlier hash in that row."""
    hash_bits = 48
    sorted_keys = np.sort(
        (row_ids << hash_bits) | (hashes >> 64 - hash_bits).astype(np.int64)
    )
    duplicate_row_ids = (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> hash_bits
    )
    return np.bincount(duplicate_row_ids, minlength=num_rows) / np.maximum(
        np.bincount(row_ids, minlength=num_rows), 1
    )


def _interpolate_bins(statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clip each statistic to [0, 1] and return the feature indices and interpolation weights of its two bin edges."""
    position = np.clip(statistics, 0, 1) * _BINS_PER_STATISTIC
    lower_edge = np.minimum(position.astype(np.intp), _BINS_PER_STATISTIC - 1)
    lower_indices = (
        _STATISTICS_OFFSET
        + np.arange(_NUM_STATISTICS) * (_BINS_PER_STATISTIC + 1)
        + lower_edge
    )
    return np.hstack([lower_indices, lower_indices + 1]), np.hstack(
        [lower_edge + 1 - position, position - lower_edge]
    )
