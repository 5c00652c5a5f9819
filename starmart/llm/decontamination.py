"""Detect benchmark contamination in documents, even when an item's numbers, names and units have been changed.

Items and documents are converted to templates with typed placeholders, and their token windows are hash-joined.
Matching windows with the same document-to-item offset form an alignment. An alignment counts if its placeholders
are substituted consistently: each item value maps to a single document value, and distinct names stay distinct.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import spans
from starmart.llm.batches import map_slices
from starmart.llm.templates import NAME, WORD, Tokens, window_lists
from starmart.operators.joins import materialize_lookup, broadcast_if_fits
from starmart.storage.scratch import interim_tables

_ITEM_WINDOWS_SCHEMA = (
    "item_id long, template long, item_position int, asked array<long>, kinds array<tinyint>, "
    "item_tokens int, item_words int, is_extended boolean"
)
_DOCUMENT_WINDOWS_SCHEMA = (
    "doc_id long, content long, template long, position int, found array<long>"
)

# The pre-join Bloom filter has a 64-bit word per item window, up to 32 MiB. Beyond that, false positives increase.
_MAX_BLOOM_FILTER_WORDS = 2**22
# Offsets of the 6-bit hash fields that select which bits to set in a Bloom filter word.
_BLOOM_FILTER_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class Decontaminator:
    """Detects documents that leak benchmark items, ignoring case and punctuation.

    A document leaks an item if windows of ``window`` tokens match ``min_quoted`` of its tokens, or all of them,
    verbatim. It also does if consistent alignments cover ``min_coverage`` of the item and at least ``window`` of
    their tokens (or the item's word count, if lower) are unchanged. An item shorter than ``window`` is one window.
    Items with fewer than ``min_tokens`` tokens would match anywhere and are skipped. For the same reason, templates
    with fewer words than that, such as a row of numbers, only count when they extend an item window with enough words.
    """

    window: int = 8
    min_quoted: int = 13
    min_coverage: float = 0.7
    min_tokens: int = 3

    def flag(self, documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Check each document (``doc_id``, ``text``) against the benchmark items (``item_id``, ``text``).

        Returns ``doc_id``, ``contaminated`` and ``n_items`` (the number of leaked items), plus the ``item_id``,
        ``coverage`` and ``reparameterised`` flag of the item with the highest coverage, breaking ties by lowest id.
        Items are deduplicated by text, keeping the lowest id, and a null item id becomes -1. Null and empty texts
        are never contaminated. Each row is evaluated on its own text, even if its id is null or duplicated. Other
        columns are ignored, and either input may be empty.
        """
        keys_df = _select_with_content_hash(documents_df).drop("text")
        leaks_df = self._leaks(documents_df, benchmark_df)
        condition = keys_df["doc_id"].eqNullSafe(leaks_df["doc_id"]) & (
            keys_df["content"] == leaks_df["content"]
        )
        return keys_df.join(leaks_df, condition, "left").select(
            keys_df["doc_id"],
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            F.zeroifnull("coverage").alias("coverage"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )

    def filter(self, documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        leaks_df = self._leaks(documents_df, benchmark_df)
        condition = documents_df["doc_id"].eqNullSafe(leaks_df["doc_id"]) & (
            F.xxhash64(documents_df["text"]) == leaks_df["content"]
        )
        return documents_df.join(leaks_df, condition, "anti")

    def _leaks(self, documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        spark = documents_df.sparkSession
        items_df = benchmark_df.groupBy("text").agg(
            F.coalesce(F.min("item_id"), F.lit(-1)).cast("long").alias("item_id")
        )
        with interim_tables(spark) as materialize:
            item_windows_df = materialize(
                map_slices(items_df, self._item_windows, _ITEM_WINDOWS_SCHEMA),
                "item-windows",
            )
            window_count, widths = item_windows_df.agg(
                F.count("*"), F.collect_set(F.size("kinds"))
            ).first()
            bloom = spark.sparkContext.broadcast(
                _build_bloom_filter(item_windows_df, window_count)
            )
            doc_windows_df = map_slices(
                _select_with_content_hash(documents_df),
                lambda batch: _extract_document_windows(
                    batch, widths or [self.window], self.min_tokens, bloom.value
                ),
                _DOCUMENT_WINDOWS_SCHEMA,
            )
            leaks_df = self._leaked_items(
                _aggregate_match_coverage(
                    doc_windows_df.join(broadcast_if_fits(item_windows_df), "template")
                )
            )
            best_match = F.min(
                F.struct(
                    (-F.col("coverage")).alias("order"),
                    "item_id",
                    "coverage",
                    "reparameterised",
                )
            )
            summary_df = leaks_df.groupBy("doc_id", "content").agg(
                F.count("*").alias("n_items"), best_match.alias("best")
            )
            return materialize_lookup(
                summary_df.select("doc_id", "content", "n_items", "best.*").drop(
                    "order"
                ),
                "leaks",
            )

    def _item_windows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens.of(batch["text"])
        word_offsets = spans.group_offsets(tokens.kinds == WORD)
        word_counts = np.diff(word_offsets[spans.group_offsets(tokens.counts)])
        item_widths = np.repeat(np.minimum(tokens.counts, self.window), tokens.counts)
        batches = []
        unanchored = []
        has_anchored = np.zeros(len(batch), bool)
        for width in range(min(self.min_tokens, self.window), self.window + 1):
            for is_anchored, starts, hashes in _iter_window_keys(
                tokens, width, self.min_tokens
            ):
                matches_width = item_widths[starts] == width
                starts = starts[matches_width]
                hashes = hashes[matches_width]
                row_indices, positions = tokens.place(starts)
                columns = {
                    "item_id": batch["item_id"].take(row_indices),
                    "template": hashes,
                    "item_position": positions,
                    "asked": window_lists(tokens.values.view(np.int64), starts, width),
                    "kinds": window_lists(tokens.kinds, starts, width),
                    "item_tokens": tokens.counts[row_indices].astype(np.int32),
                    "item_words": word_counts[row_indices].astype(np.int32),
                }
                windows = pa.record_batch(columns)
                batches.append(_add_extended_flag(windows, is_anchored))
                if is_anchored:
                    has_anchored[row_indices] = True
                else:
                    unanchored.append((windows, row_indices))
        # Evaluate each alignment with and without its extension, so a conflict there cannot invalidate a match.
        batches += [
            _add_extended_flag(windows.filter(has_anchored[indices]), True)
            for windows, indices in unanchored
        ]
        return pa.concat_batches(batches)

    def _leaked_items(self, alignments_df: DataFrame) -> DataFrame:
        """Merge alignments per document and item, since an inserted word starts a new one, and return the leaks."""

        def count_positions(positions: Column) -> Column:
            return F.size(F.array_distinct(F.flatten(F.collect_set(positions))))

        merged_df = alignments_df.groupBy(
            "doc_id", "content", "item_id", "item_tokens", "item_words"
        ).agg(
            count_positions(F.col("quoted")).alias("quoted"),
            count_positions(
                F.when(F.col("consistent"), F.col("covered")).otherwise(F.col("quoted"))
            ).alias("covered"),
            count_positions(
                F.when(F.col("consistent"), F.col("unchanged")).otherwise(
                    F.col("quoted")
                )
            ).alias("unchanged"),
        )
        coverage = F.col("covered") / F.col("item_tokens")
        is_verbatim_match = F.col("quoted") >= F.least(
            F.lit(self.min_quoted), "item_tokens"
        )
        is_template_match = (coverage >= self.min_coverage) & (
            F.col("unchanged") >= F.least(F.lit(self.window), "item_words")
        )
        is_changed = F.col("unchanged") < F.col("covered")
        return merged_df.filter(is_verbatim_match | is_template_match).withColumns(
            {"coverage": coverage, "reparameterised": is_changed}
        )


def _select_with_content_hash(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("content"),
        "text",
    )


def _build_bloom_filter(item_windows_df: DataFrame, window_count: int) -> np.ndarray:
    """Build a Bloom filter that prunes nearly all document windows before the join, with no false negatives."""
    bloom = np.zeros(
        min(_MAX_BLOOM_FILTER_WORDS, 4 << window_count.bit_length()), np.int64
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(template, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    word_index = F.col("template").bitwiseAND(len(bloom) - 1).alias("word")
    word_masks = (
        item_windows_df.groupBy(word_index)
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    bloom[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom


def _add_extended_flag(windows: pa.RecordBatch, is_extended: bool) -> pa.RecordBatch:
    return windows.append_column("is_extended", pa.repeat(is_extended, len(windows)))


def _iter_window_keys(
    tokens: Tokens, width: int, min_words: int
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield (is_anchored, start offsets, join keys) for each group of windows.

    A template with fewer than ``min_words`` words is anchored: on each side, it is keyed with the nearest template
    that has enough words and the distance to it. Rows of numbers therefore only join if the adjacent words match too.
    """
    word_offsets = spans.group_offsets(tokens.kinds == WORD)
    for is_template, hashes, is_valid in tokens.windows(width):
        starts = np.flatnonzero(is_valid)
        if is_template:
            has_min_words = (
                word_offsets[starts + width] - word_offsets[starts] >= min_words
            )
            starts, sparse_starts = starts[has_min_words], starts[~has_min_words]
            next_anchor = np.searchsorted(starts, sparse_starts)
            for nearest in (next_anchor - 1, next_anchor):
                in_bounds = (nearest >= 0) & (nearest < len(starts))
                candidates = sparse_starts[in_bounds]
                anchors = starts[nearest[in_bounds]]
                keys = (
                    spans.mix64(
                        (hashes[anchors] + candidates - anchors).view(np.uint64)
                    ).view(np.int64)
                    ^ hashes[candidates]
                )
                is_same_text = tokens.place(candidates)[0] == tokens.place(anchors)[0]
                yield True, candidates[is_same_text], keys[is_same_text]
        yield False, starts, hashes[starts]


def _extract_document_windows(
    batch: pa.RecordBatch, widths: list[int], min_words: int, bloom: np.ndarray
) -> pa.RecordBatch:
    tokens = Tokens.of(batch["text"])
    batches = []
    for width in widths:
        for _, starts, hashes in _iter_window_keys(tokens, width, min_words):
            bloom_words = bloom.take(hashes & (len(bloom) - 1))
            hits = np.flatnonzero(bloom_words)
            for shift in _BLOOM_FILTER_SHIFTS:
                hits = hits[
                    (bloom_words[hits] >> ((hashes[hits] >> shift) & 63)) & 1 == 1
                ]
            starts = starts[hits]
            row_indices, positions = tokens.place(starts)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "content": batch["content"].take(row_indices),
                "template": hashes[hits],
                "position": positions,
                "found": window_lists(tokens.values.view(np.int64), starts, width),
            }
            batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _aggregate_match_coverage(matches_df: DataFrame) -> DataFrame:
    """Collect the item positions covered by each document-item alignment. Set sizes are bounded by item length."""
    group_keys = (
        "doc_id",
        "content",
        "item_id",
        "item_tokens",
        "item_words",
        "is_extended",
    )
    tokens_df = matches_df.select(
        *group_keys,
        (F.col("position") - F.col("item_position")).alias("shift"),
        "item_position",
        (F.col("asked") == F.col("found")).alias("is_quote"),
        F.posexplode(F.arrays_zip("kinds", "asked", "found")).alias("step", "token"),
    )
    position = F.col("item_position") + F.col("step")
    kind = F.col("token.kinds")
    item_value = F.col("token.asked")
    doc_value = F.col("token.found")

    def maps_uniquely(is_placeholder: Column, value: Column) -> Column:
        substitutions = F.collect_set(
            F.when(is_placeholder, F.xxhash64(item_value, doc_value))
        )
        return F.size(substitutions) == F.size(
            F.collect_set(F.when(is_placeholder, value))
        )

    return tokens_df.groupBy(*group_keys, "shift").agg(
        F.collect_set(position).alias("covered"),
        F.collect_set(F.when(F.col("is_quote"), position)).alias("quoted"),
        F.collect_set(F.when(item_value == doc_value, position)).alias("unchanged"),
        (
            maps_uniquely(kind != WORD, item_value)
            & maps_uniquely(kind == NAME, doc_value)
        ).alias("consistent"),
    )
