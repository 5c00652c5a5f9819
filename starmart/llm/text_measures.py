"""Per-text statistics, computed in a single expression of built-in functions without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


def measures(text: Column) -> Column:
    """Return a struct of counts as longs, all 0 for null text. Words are delimited by ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one)
    and ``n_repeat_words`` (words covered by a five-word window that occurs more than once in the text).
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW,
                _let(_hash_word_windows(words), _count_words_in_repeats),
            ).otherwise(0),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Used directly inside a lambda, it would be evaluated once per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _hash_word_windows(words: Column) -> Column:
    """Return the 64-bit hash of each sliding window of words."""

    def hash_windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(hashes[start + step] for step in range(REPEAT_WINDOW))
            ),
        )

    return _let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows. The sort is skipped for texts without repeats."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1)["hash"] == entry["hash"]) | (
                F.get(sorted_windows, i + 1)["hash"] == entry["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        _let(
            _let(F.sort_array(indexed_windows), find_repeated_starts),
            count_covered_words,
        ),
    ).otherwise(0)
