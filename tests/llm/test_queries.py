"""Tests for the named corpus queries and the pipeline, using the sample corpus and an empty corpus."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import queries
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import documents, with_conflicting_columns

QUERIES = (
    queries.url_verdicts,
    queries.jaccard_components,
    queries.archived_pages,
    queries.token_digests,
    queries.secret_findings,
    queries.benchmark_leaks,
    queries.main_texts,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.quality_scores,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in queries.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.jaccard_components])
def test_query_matches_reference_sql(spark, supplied_dir, query):
    connection = duckdb.connect()
    for name in queries.SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{supplied_dir}/{name}.parquet'"
        )
    assert_same_rows(
        query(spark, supplied_dir),
        connection.execute(queries.get_reference_sql(query.__name__)).fetchall(),
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.predicted_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_prediction_accuracy_on_held_out_documents(
    spark, supplied_dir, query, table, is_right
):
    ground_truth_df = queries.read_table(spark, supplied_dir, table)
    held_out_df = (
        query(spark, supplied_dir).filter("held_out").join(ground_truth_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.avg(F.expr(is_right).cast("int"))
    ).first()
    assert count > 100 and accuracy > 0.97


def test_each_stage_transforms_previous_stage_output(spark, supplied_dir, tmp_path):
    tokens_df = corpus_pipeline.run(spark, supplied_dir, str(tmp_path))
    input_df = queries.read_table(spark, supplied_dir, "documents")
    stage_dfs = [
        input_df,
        *(
            spark.read.parquet(f"{tmp_path}/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    raw, filtered, deduplicated, decontaminated, masked = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )
    assert (
        raw.keys()
        > filtered.keys()
        > deduplicated.keys()
        > decontaminated.keys()
        == masked.keys()
    )
    assert len(set(deduplicated.values())) == len(deduplicated) > 0.7 * len(raw)
    items = [
        text.casefold()
        for _, text in collect_rows(
            queries.read_table(spark, supplied_dir, "benchmark")
        )
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text.casefold() for item in items)
    }
    assert decontaminated.keys() == deduplicated.keys() - contaminated_ids
    secret_pattern = re.compile('(?<=token = ")[0-9a-f]{40}')
    assert (
        decontaminated
        != masked
        == {
            doc_id: secret_pattern.sub("[SECRET]", text)
            for doc_id, text in decontaminated.items()
        }
    )
    assert_same_rows(
        tokens_df.filter("n_tokens > 0").select("doc_id"),
        [(doc_id,) for doc_id in masked],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_keeps_valid_document_among_edge_cases(spark, supplied_dir, stage):
    sample_df = queries.read_table(spark, supplied_dir, "documents")
    positive_labels_df = queries.read_table(spark, supplied_dir, "labels").filter(
        "quality = 1"
    )
    (valid_text,) = (
        sample_df.join(positive_labels_df, "doc_id")
        .filter("n_chars > 1000")
        .agg(F.min_by("text", "doc_id"))
        .first()
    )
    rows = [
        (-1, valid_text),
        (None, None),
        (None, "x"),
        (-2, ""),
        (-2, ""),
        (-3, "y" * 100_000),
    ]
    edge_cases_df = documents(spark, rows, None, None)
    result_df = stage(
        spark,
        with_conflicting_columns(
            sample_df.union(edge_cases_df), "score", "id", "content", "decoded"
        ),
        supplied_dir,
    )
    assert [row[0] for row in collect_rows(result_df)].count(-1) == 1
