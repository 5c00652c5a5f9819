"""Tests for rank-order language identification against a pure Python reference implementation."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from starmart.llm.language import identify_language, fit_profiles
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

TRAINING = [
    (
        "the quick brown fox jumps over the lazy dog and then it sleeps with the others",
        "en",
    ),
    ("der schnelle braune Fuchs springt über den faulen Hund und schläft dann", "de"),
    ("Быстрая рыжая лиса прыгает через ленивую собаку", "ru"),
    ("".join(map(chr, range(0x4E00, 0x5600))), "zh"),
    ("twin", "b"),
    ("twin", "a"),
    ("no language", None),
    (None, "fr"),
]


def _rank_ngrams(texts, top_k):
    counts = Counter()
    for is_letter, chars in itertools.groupby(" ".join(texts).lower(), str.isalpha):
        word = f" {''.join(chars)} " if is_letter else ""
        counts.update(
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:top_k]
        )
    }


def _find_nearest_language(text, profiles, profile_size):
    doc_ranks = _rank_ngrams([text or ""], 30)
    if not doc_ranks:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else profile_size
                for ngram, rank in doc_ranks.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (profile_size * len(doc_ranks))


def test_languages_and_scores_match_reference_out_of_place_measure(spark):
    lang_by_text = {
        "THE dog sleeps": "en",
        "über den Hund": "de",
        "ЛИСА": "ru",
        "一丁丂七": "zh",
        "twin": "a",
        "1 + 2": "und",
    }
    lang_by_text["der Hund " + "the lazy fox " * 100_000] = "en"
    texts = [*lang_by_text, "twin", "", None, "😀", "x", TRAINING[3][0]]
    profiles = {
        lang: _rank_ngrams([text], 80) for text, lang in TRAINING if text and lang
    }
    expected = [(text, *_find_nearest_language(text, profiles, 80)) for text in texts]
    assert [lang for _, lang, _ in expected[: len(lang_by_text)]] == list(
        lang_by_text.values()
    )
    profiles_df = fit_profiles(
        with_conflicting_columns(
            spark.createDataFrame(TRAINING, "text string, lang string"), "language"
        ),
        80,
    )
    input_df = with_conflicting_columns(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "score",
        "lang_pred",
    )
    assert_same_rows(
        identify_language(input_df, profiles_df, document_grams=30).select(
            "text", "lang_pred", "score"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="more than 5 rows"):
        identify_language(input_df, profiles_df, max_profile_rows=5)


def test_language_is_undetermined_without_profiles_or_letters(spark):
    input_df = spark.createDataFrame(
        [("words", None), (None, "en"), ("", "en"), ("42", "en")],
        "text string, lang string",
    )
    assert_same_rows(
        identify_language(input_df, fit_profiles(input_df)).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)] * 4,
    )
