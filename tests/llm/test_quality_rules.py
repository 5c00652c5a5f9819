"""Tests for text metrics (against pure Python), sketches (against exact quantiles) and per-group thresholds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import quantile_sketches
from starmart.llm.quality_rules import QualityRules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def _compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_and_use_no_python_udfs(spark, plan_of):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\t\n",
        "a\n \na\n \na \n\va",
        "😀 é\xa0#|",
        "a b c d e",
        "a a a a a a",
        generate_text(50_000, 0) * 2,
    ]
    texts += [
        f"{generate_text(5, 1)} {generate_text(num_words, 2)} {generate_text(5, 1)}"
        for num_words in (39, 40)
    ]
    texts += [
        "".join(rng.choices(["a", "b", "A", " ", " ", "\n", "\r", "<"], k=size))
        for size in range(0, 600, 5)
    ]
    metrics_df = QualityRules().measure(
        with_conflicting_columns(documents(spark, texts), "n_words", "base_failed")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_same_rows(
        metrics_df.select("doc_id", *metric_cols),
        [
            (doc_id, *_compute_expected_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert "EvalPython" not in plan_of(metrics_df)


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 1700).tolist()
    rows = [("all", i % 7, value) for i, value in enumerate([*values, None])]
    input_df = spark.createDataFrame(rows, "key string, part int, value double")
    sketches_df = quantile_sketches.build_sketches(
        input_df, ["key", "part"], F.col("value")
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    ((_, count, *estimates),) = collect_rows(
        quantile_sketches.estimate_quantiles(sketches_df, ["key"], probabilities)
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=quantile_sketches.RELATIVE_ERROR
    )


def test_same_text_passes_or_fails_depending_on_group_thresholds(spark):
    def make_table_text(seed):
        return generate_text(60, seed).replace(" ", "| ")

    essays_df = documents(
        spark,
        [
            *((100 + n, generate_text(60, n)) for n in range(60)),
            (1, make_table_text(0)),
            (2, None),
        ],
        None,
        "essays",
    )
    tables_df = documents(
        spark,
        [(200 + n, make_table_text(n)) for n in range(12)]
        + [(200, make_table_text(0))],
        None,
        None,
    )
    new_source_df = documents(spark, [(3, make_table_text(0))], None, "new")
    new_language_df = documents(spark, [(4, make_table_text(0))], "xx")
    small_groups_df = new_source_df.union(new_language_df)
    input_df = with_conflicting_columns(
        essays_df.union(tables_df).union(small_groups_df), "kept", "signal", "count"
    )
    rules = QualityRules(min_group_documents=10)
    rejected_df = (
        rules.judge(input_df)
        .filter(~F.col("kept"))
        .select("doc_id", F.array_join("failed_signals", ","))
    )
    assert_same_rows(
        rejected_df,
        [
            (1, "symbols_per_word"),
            (2, ""),
            (3, "symbols_per_word"),
            (4, "symbols_per_word"),
        ],
    )
    filtered_df = rules.filter(input_df)
    assert filtered_df.columns == input_df.columns and filtered_df.count() == 73


def test_evaluates_new_batch_with_stored_sketches(spark):
    rules = QualityRules()
    stored_sketches_df = rules.sketches(
        rules.measure(documents(spark, [generate_text(60, n) for n in range(20)]))
    )
    result_df = rules.judge(
        documents(spark, [generate_text(60, 0).upper()]), stored_sketches_df
    )
    assert collect_rows(result_df.select("failed_signals", "kept")) == [
        (["capital_share"], False)
    ]
