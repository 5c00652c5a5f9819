"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent 1- to 3-character n-grams of lowercased words, including word boundaries.
A document is assigned the language whose profile has the smallest out-of-place distance to its own n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import spans
from starmart.llm.batches import make_arrow_udf, map_slices

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")
# In the per-slice alphabet, 0 pads shorter n-grams and the word boundary sorts before all letters.
_BOUNDARY_SYMBOL = 1


def fit_profiles(
    documents: DataFrame,
    profile_size: int = 1000,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Fit profiles on all labelled texts, returning rows of ``language``, ``gram`` and zero-based ``rank``.

    An n-gram is encoded as packed code points, 21 bits each, and this value breaks frequency ties. Null texts are
    ignored and duplicate rows all count. Tasks pre-aggregate their counts, so the largest language is not a hot key.
    """
    labelled = documents.select(
        F.col(text_column).alias("text"), F.col(language_column).alias("language")
    ).dropna()
    partial_counts = map_slices(
        labelled, _count_ngrams_by_language, "language string, gram long, count long"
    )
    totals = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = totals.withColumn("place", row_number).filter(
        F.col("place") <= profile_size
    )
    return top_ngrams.select("language", "gram", (F.col("place") - 1).alias("rank"))


def identify_language(
    documents: DataFrame,
    profiles: DataFrame,
    document_grams: int = 300,
    text_column: str = "text",
    max_profile_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing any existing columns with those names.

    N-grams are counted over the whole text, and the top ``document_grams`` are compared. The score is 1 minus the
    out-of-place distance normalised by its maximum possible value. Ties go to the first language by name.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    Profiles are broadcast, so exceeding ``max_profile_rows`` raises ``ValueError``.
    """
    rows = (
        profiles.select("language", "gram", "rank")
        .limit(max_profile_rows + 1)
        .toArrow()
    )
    if len(rows) > max_profile_rows:
        raise ValueError(f"the profiles have more than {max_profile_rows} rows")
    spark = documents.sparkSession
    broadcast_profiles = spark.sparkContext.broadcast(_LanguageProfiles.of(rows))
    prediction = make_arrow_udf(
        spark,
        lambda texts: broadcast_profiles.value.nearest(texts, document_grams),
        "struct<language:string,score:double>",
    )(F.col(text_column))
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


class _NgramCounts:
    """N-gram counts for each group of texts, sorted by group and n-gram.

    The slice's few distinct letters are dictionary-encoded, so a group and a trigram fit in one small integer and
    a single sort counts them all. Shorter n-grams are counted by summing over the trigrams with that prefix.
    """

    def __init__(self, texts: pa.Array, groups: np.ndarray):
        joined = spans.JoinedTexts.as_code_points(texts)
        char_classes, lowercase = spans.character_tables()
        code_points = np.flatnonzero(np.bincount(joined.units))
        is_letter = np.isin(
            char_classes[code_points], (spans.LETTER, spans.CAPITAL, spans.IDEOGRAPH)
        )
        normalised = np.where(
            is_letter | (char_classes[code_points] == spans.MARK),
            lowercase[code_points],
            _WORD_BOUNDARY,
        )
        self._alphabet = np.unique(np.append(normalised, 0)).astype(np.int64)
        self._bits = (len(self._alphabet) - 1).bit_length()
        self._group_shift = _MAX_NGRAM_LENGTH * self._bits
        key_type = (
            np.uint32
            if self._group_shift + int(groups.max()).bit_length() <= 32
            else np.uint64
        )

        symbol_lookup = np.zeros(code_points[-1] + 1, key_type)
        letter_lookup = np.zeros(code_points[-1] + 1, bool)
        symbol_lookup[code_points], letter_lookup[code_points] = (
            np.searchsorted(self._alphabet, normalised),
            is_letter,
        )
        self.has_letter = np.logical_or.reduceat(
            letter_lookup.take(joined.units), joined.offsets[:-1]
        )
        symbols = np.append(
            symbol_lookup.take(joined.units), key_type(_BOUNDARY_SYMBOL)
        )
        keys = np.repeat(groups.astype(key_type), np.diff(joined.offsets))
        for offset in range(_MAX_NGRAM_LENGTH):
            keys <<= self._bits
            keys |= symbols[offset : len(keys) + offset]
        self.keys, self.counts = self._all_lengths(*spans.count_by_key(keys))
        self.groups = (self.keys >> self._group_shift).astype(np.int64)

    def _all_lengths(
        self, trigrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bigrams, bigram_counts = self._summed(trigrams, counts, padding=1)
        unigrams, unigram_counts = self._summed(bigrams, bigram_counts, padding=2)
        within_word = np.concatenate(
            [
                self._symbol(unigrams, 0) != _BOUNDARY_SYMBOL,
                (self._symbol(bigrams, 0) != _BOUNDARY_SYMBOL)
                | (self._symbol(bigrams, 1) != _BOUNDARY_SYMBOL),
                self._symbol(trigrams, 1) != _BOUNDARY_SYMBOL,
            ]
        )
        keys = np.concatenate([unigrams, bigrams, trigrams])[within_word]
        order = np.argsort(keys, kind="stable")
        return (
            keys[order],
            np.concatenate([unigram_counts, bigram_counts, counts])[within_word][order],
        )

    def _summed(
        self, keys: np.ndarray, counts: np.ndarray, padding: int
    ) -> tuple[np.ndarray, np.ndarray]:
        prefixes = keys >> (padding * self._bits) << (padding * self._bits)
        starts = spans.run_starts(prefixes)
        return prefixes[starts], np.diff(
            spans.group_offsets(counts)[np.append(starts, len(keys))]
        )

    def _symbol(self, keys: np.ndarray, position: int) -> np.ndarray:
        return (keys >> ((_MAX_NGRAM_LENGTH - 1 - position) * self._bits)) & (
            2**self._bits - 1
        )

    def grams(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the n-grams at the given indices as packed code points."""
        keys = self.keys[indices]
        ngrams = np.zeros(len(keys), np.int64)
        for position in range(_MAX_NGRAM_LENGTH):
            ngrams = (ngrams << _CODE_POINT_BITS) | self._alphabet[
                self._symbol(keys, position)
            ]
        return ngrams

    def most_frequent(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of each group's most frequent n-grams."""
        max_count = int(self.counts.max(initial=0))
        index_bits = len(self.keys).bit_length()
        indices = np.arange(len(self.keys))
        packed = (
            ((self.groups << max_count.bit_length()) | (max_count - self.counts))
            << index_bits
        ) | indices
        ranks = indices - spans.group_offsets(np.bincount(self.groups))[self.groups]
        return (
            np.sort(packed)[ranks < limit] & (2**index_bits - 1),
            ranks[ranks < limit],
        )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> pa.RecordBatch:
    languages = batch["language"].dictionary_encode()
    ngram_counts = _NgramCounts(batch["text"], languages.indices.to_numpy())
    labels = languages.dictionary.take(ngram_counts.groups)
    return pa.record_batch(
        {
            "language": labels,
            "gram": ngram_counts.grams(slice(None)),
            "count": ngram_counts.counts,
        }
    )


@dataclass(frozen=True)
class _LanguageProfiles:
    languages: list[str]
    grams: np.ndarray
    """The n-grams of all profiles in ascending order, followed by a sentinel greater than any of them."""
    ranked: list[tuple[np.ndarray, np.ndarray]]
    """For each language, the indices of its n-grams in ``grams``, and their ranks."""

    @classmethod
    def of(cls, rows: pa.Table) -> _LanguageProfiles:
        """Build lookup arrays from the output of :func:`fit_profiles`."""
        languages, language_ids = np.unique(
            rows["language"].to_numpy(), return_inverse=True
        )
        ngrams, ngram_ids = np.unique(rows["gram"].to_numpy(), return_inverse=True)
        ranks = rows["rank"].to_numpy()
        ranked = [
            (ngram_ids[language_ids == i], ranks[language_ids == i])
            for i in range(len(languages))
        ]
        return cls(
            languages.tolist(), np.append(ngrams, np.iinfo(np.int64).max), ranked
        )

    def nearest(self, texts: pa.Array, document_grams: int) -> pa.StructArray:
        """Return each text's predicted language and score. N-grams missing from a profile get the maximum penalty."""
        ngram_counts = _NgramCounts(texts, np.arange(len(texts)))
        indices, doc_ranks = ngram_counts.most_frequent(document_grams)
        doc_indices = ngram_counts.groups[indices]
        ngrams = ngram_counts.grams(indices)
        ngram_ids = np.searchsorted(self.grams, ngrams)
        ngram_ids[self.grams[ngram_ids] != ngrams] = len(self.grams) - 1
        penalty = max([document_grams, *(len(ranks) for _, ranks in self.ranked)])
        best_languages = np.full(len(texts), len(self.languages))
        min_distances = np.full(len(texts), np.inf)
        for language_id, (profile_ngram_ids, ranks) in enumerate(self.ranked):
            rank_lookup = np.full(len(self.grams), 2 * penalty)
            rank_lookup[profile_ngram_ids] = ranks
            distances = np.bincount(
                doc_indices,
                np.minimum(np.abs(rank_lookup[ngram_ids] - doc_ranks), penalty),
                len(texts),
            )
            is_closer = ngram_counts.has_letter & (distances < min_distances)
            best_languages[is_closer], min_distances[is_closer] = (
                language_id,
                distances[is_closer],
            )
        max_distances = penalty * np.maximum(
            np.bincount(doc_indices, minlength=len(texts)), 1
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_languages)
        return pa.StructArray.from_arrays(
            [labels, np.maximum(1 - min_distances / max_distances, 0)],
            ["language", "score"],
        )
