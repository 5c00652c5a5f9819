"""Build word shingle sets as sorted arrays of 64-bit hashes, and compare the sets within a tile."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm import spans

SETS_SCHEMA = "id long, size long, fingerprint binary, shingles array<long>"
LINKS_SCHEMA = "id long, root long, links long"

_BITMAP_BITS_PER_SHINGLE = 2


def shingle_sets(batch: pa.RecordBatch, width: int, share: float) -> pa.RecordBatch:
    """Return each text's set size, 128-bit set fingerprint and shingles in the lowest ``share`` of the hash range."""
    joined = spans.JoinedTexts.as_bytes(batch["text"])
    starts, ends = spans.word_spans(joined.units)
    word_hashes = spans.span_hashes(spans.ascii_lower(joined.units), starts, ends)
    windows = spans.window_hashes(word_hashes, width)
    max_hash = np.int64(int(share * 2**64) - 2**63 - 1)
    sets = []
    for start, stop in itertools.pairwise(
        spans.group_offsets(joined.count_per_text(starts)).tolist()
    ):
        is_short = stop - start < width
        hashes = (
            spans.window_hashes(word_hashes[start:stop], width)[:1]
            if is_short
            else windows[start : stop - width + 1]
        )
        sorted_hashes = np.sort(hashes.view(np.int64))
        sets.append(sorted_hashes[spans.run_starts(sorted_hashes)])
    samples = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
    return pa.record_batch(
        {
            "id": batch["id"],
            "size": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
                pa.binary(),
            ),
            "shingles": pa.ListArray.from_arrays(
                spans.group_offsets([len(sample) for sample in samples]),
                np.concatenate(samples),
            ),
        }
    )


def build_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set. Each shingle sets the bit at its hash modulo the bitmap width."""
    max_set_size = pc.max(sets.value_lengths()).as_py()
    width = max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * max_set_size).bit_length())
    return _pack_bit_rows(
        len(sets),
        pc.list_parent_indices(sets).to_numpy(),
        sets.flatten().to_numpy() % width,
        width,
    )


def _pack_bit_rows(
    row_count: int, rows: np.ndarray, bits: np.ndarray, width: int
) -> np.ndarray:
    bitmaps = np.zeros((row_count, -(-width // 64)), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def intersection_upper_bounds(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on intersection sizes. Each differing bit implies a shingle that is in only one set."""
    return (
        summed_sizes
        - np.bitwise_count(bitmap ^ other_bitmaps).sum(axis=1, dtype=np.int64)
    ) // 2


def intersection_sizes(sorted_set: np.ndarray, other_sets: pa.ListArray) -> np.ndarray:
    """Return the exact intersection size of ``sorted_set`` with each of ``other_sets``. No set may be empty."""
    probes = other_sets.flatten().to_numpy()
    is_shared = sorted_set.take(sorted_set.searchsorted(probes), mode="clip") == probes
    return np.add.reduceat(
        is_shared,
        spans.group_offsets(other_sets.value_lengths().to_numpy())[:-1],
        dtype=np.int64,
    )


def link_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Link sets that meet the Jaccard similarity threshold, across two blocks or within a single block.

    Returns one row per linked set rather than per pair, with the minimum id of its connected component in the
    tile and the number of documents it matches there. A pair that occurs in several tiles is compared only in
    the tile for its smallest shared leader and the size band of its smaller set.
    """
    ids, sizes, copies, is_guest, blocks = (
        tile[name].to_numpy() for name in ("id", "size", "copies", "guest", "block")
    )
    leader, low_block, high_block = (
        tile[name][0].as_py() for name in ("leader", "low_block", "high_block")
    )
    sets = tile["shingles"].combine_chunks()
    signatures = build_bitmaps(sets)
    earlier_leaders = _earlier_leader_bitmaps(tile["leaders"].combine_chunks(), leader)
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    high_block_rows = np.flatnonzero(blocks == high_block)
    for row in np.flatnonzero(blocks == low_block):
        candidates = (
            high_block_rows[high_block_rows > row]
            if low_block == high_block
            else high_block_rows
        )
        candidates = candidates[
            ~(is_guest[row] & is_guest[candidates])
            & ~(earlier_leaders[row] & earlier_leaders[candidates]).any(axis=1)
        ]
        summed_sizes = sizes[row] + sizes[candidates]
        min_overlap = -(-threshold_percent * summed_sizes // (100 + threshold_percent))
        bounds = np.minimum(
            intersection_upper_bounds(
                signatures[row], signatures[candidates], summed_sizes
            ),
            sizes[candidates],
        )
        may_match = np.minimum(bounds, sizes[row]) >= min_overlap
        if not may_match.any():
            continue
        candidates = candidates[may_match]
        matches = candidates[
            intersection_sizes(sets[row].values.to_numpy(), sets.take(candidates))
            >= min_overlap[may_match]
        ]
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        roots_to_merge = np.append(roots[matches], roots[row])
        roots[
            np.isin(roots, roots_to_merge[roots_to_merge != roots_to_merge.min()])
        ] = roots_to_merge.min()
    return pa.table({"id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _earlier_leader_bitmaps(leaders: pa.ListArray, tile_leader: int) -> np.ndarray:
    """Build one bitmap per row, marking which of the leaders smaller than ``tile_leader`` the row also has."""
    flat_leaders = leaders.flatten().to_numpy()
    is_earlier = flat_leaders < tile_leader
    distinct, bits = np.unique(flat_leaders[is_earlier], return_inverse=True)
    return _pack_bit_rows(
        len(leaders),
        pc.list_parent_indices(leaders).to_numpy()[is_earlier],
        bits,
        len(distinct),
    )
