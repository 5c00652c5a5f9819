"""Document quality scoring with a factorisation machine trained on labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import make_arrow_udf, map_slices
from starmart.llm.factorisation import FactorisationMachine, TrainingConfig
from starmart.llm.quality_features import feature_count, extract_features

_EXAMPLES_SCHEMA = "lot long, label int, features array<int>, values array<float>"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the column expressions for its categorical metadata features."""

    machine: FactorisationMachine
    metadata: tuple[Column, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        max_training_rows: int = 10_000,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on documents (``doc_id``, ``text``) and labels (``doc_id``, ``quality`` of 0 or 1).

        Training runs in a single process on at most ``max_training_rows`` labelled documents, sampled by ID hash
        so that the model is deterministic regardless of partitioning. Other label values and null IDs are ignored,
        and conflicting labels resolve to 0. With no labels, every score is 0.5.
        """
        labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
        deduplicated_labels = labels_by_doc.agg(
            F.min("quality").cast("int").alias("label")
        )
        matched_labels = deduplicated_labels.join(
            documents.select("doc_id"), "doc_id", "semi"
        )
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        metadata_cols = [
            column.alias(f"field_{i}")
            for i, column in enumerate(_hash_metadata(metadata))
        ]
        train_df = documents.select("doc_id", "text", *metadata_cols).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        train_df = train_df.select(
            F.xxhash64("*").alias("lot"),
            "label",
            *train_df.drop("doc_id", "label").columns,
        )
        examples = (
            map_slices(train_df, _build_training_examples, _EXAMPLES_SCHEMA)
            .orderBy("lot")
            .limit(max_training_rows)
            .toArrow()
        )
        batch = pa.record_batch(
            [column.combine_chunks() for column in examples.columns],
            examples.schema.names,
        )
        return cls(
            FactorisationMachine.fit(batch, feature_count(len(metadata_cols)), config),
            tuple(metadata),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the predicted probability that the full text has label 1.

        Null text is treated as empty, and null metadata is a separate category. Rows are scored independently,
        so duplicates are preserved and empty input produces empty output.
        """
        return documents.withColumn("score", self._score(documents.sparkSession))

    def filter(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return documents.filter(self._score(documents.sparkSession) >= min_score)

    def _score(self, spark: SparkSession) -> Column:
        # Safe to broadcast: the model size is bounded by the fixed feature count.
        broadcast_model = spark.sparkContext.broadcast(self.machine)

        def predict_proba(texts: pa.Array, *metadata_hashes: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probabilities(
                    extract_features(texts, metadata_hashes)
                )
            )

        return make_arrow_udf(spark, predict_proba, "double")(
            F.col("text"), *_hash_metadata(self.metadata)
        )


def _hash_metadata(metadata: Sequence[Column]) -> list[Column]:
    return [F.xxhash64(column.cast("string")) for column in metadata]


def _build_training_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    sort_keys, labels, texts, *metadata_hashes = batch.columns
    features, values = extract_features(texts, metadata_hashes).as_lists()
    return pa.record_batch(
        {"lot": sort_keys, "label": labels, "features": features, "values": values}
    )
