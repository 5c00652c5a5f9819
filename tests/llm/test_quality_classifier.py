"""Tests for the factorisation machine and the quality classifier built on it."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from starmart.llm.quality_classifier import QualityClassifier
from starmart.llm.quality_features import extract_features
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(4, 20)))
    features = np.array([2, 3, 7, 11, 19])
    values = rng.normal(size=5)
    pairs = itertools.combinations(zip(model.factors.T[features], values), 2)
    expected = (
        0.3
        + model.weights[features] @ values
        + sum(v_i @ v_j * x_i * x_j for (v_i, x_i), (v_j, x_j) in pairs)
    )
    assert model.logits(SparseRows(np.array([5]), features, values))[
        0
    ] == pytest.approx([expected])


def test_features_are_independent_of_batching():
    texts = [None, "", "A a\nA a\n", generate_text(500, 0), " ", "x"]
    batched = zip(
        *(
            lists.to_pylist()
            for lists in extract_features(pa.array(texts), []).as_lists()
        )
    )
    unbatched = [extract_features(pa.array([text], pa.string()), []) for text in texts]
    assert list(batched) == [
        (rows.features.tolist(), rows.values.tolist()) for rows in unbatched
    ]


def test_learns_interaction_between_word_and_source(spark):
    """The label is an XOR of word and source, so a linear model cannot separate the classes."""
    texts = [
        f"{'recipe ' * 5 if n % 2 else 'patent ' * 5}{generate_text(5, n)}"
        for n in range(200)
    ]
    law_df = documents(spark, list(enumerate(texts, 1000)), source="law")
    input_df = documents(spark, texts, source="kitchen").union(law_df)
    is_high_quality = (F.col("doc_id") % 2 == 1) == (F.col("source") == "kitchen")
    labels_df = input_df.filter(F.col("doc_id") % 1000 < 150).select(
        "doc_id", is_high_quality.cast("int").alias("quality")
    )
    scored_df = QualityClassifier.fit(input_df, labels_df, [F.col("source")]).score(
        input_df.filter(F.col("doc_id") % 1000 >= 150)
    )
    assert scored_df.filter((F.col("score") >= 0.5) != is_high_quality).count() == 0


def test_edge_cases_are_scored_and_model_is_independent_of_partitioning(spark):
    # Every other text is synthetic spam.
    texts = [
        generate_text(80, n) if n % 2 else "BUY!!! $$$ " * (20 + n) for n in range(40)
    ]
    edge_cases = [
        (None, None),
        (None, ""),
        (1, texts[1]),
        (99, generate_text(200_000, 0)),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_cases], None, None),
        "score",
        "label",
        "lot",
        "field_0",
    )
    label_rows = [
        *((n, n % 2) for n in range(40)),
        (None, 1),
        (99, None),
        (98, 7),
        (2, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    classifier, repartitioned_classifier = (
        QualityClassifier.fit(
            df, labels_df, [F.col("lang")], 30, TrainingConfig(steps=50)
        )
        for df in (input_df, input_df.repartition(5))
    )
    assert np.array_equal(
        classifier.machine.factors, repartitioned_classifier.machine.factors
    )
    scores = dict(collect_rows(classifier.score(input_df).select("text", "score")))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = classifier.filter(input_df.filter("doc_id < 40"))
    assert filtered_df.dtypes == input_df.dtypes and sorted(
        row[0] for row in collect_rows(filtered_df)
    ) == [1, *range(1, 40, 2)]


def test_scores_are_neutral_without_labels(spark):
    input_df = documents(spark, ["some text", None])
    classifier = QualityClassifier.fit(
        input_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_rows(classifier.score(input_df).select("score")) == [(0.5,), (0.5,)]
