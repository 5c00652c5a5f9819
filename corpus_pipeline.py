"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a session, the previous stage's output, and the corpus directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. See the underlying operators
for how each stage handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import Decontaminator
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.queries import fit_quality_classifier, load_tokenizer, read_table
from starmart.llm.secret_scan import SecretScanner
from starmart.llm.secret_starter import generate_synthetic_findings
from starmart.storage.scratch import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep all documents scoring at least 0.5.

    Null text is scored as an empty string. If no document is labelled, all are kept.
    """
    return fit_quality_classifier(docs, sf_dir).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping the lowest id in each cluster.

    Documents with no words or no id are always kept. Rows that share an id are reduced to one.
    """
    return JaccardJoin(shingle_words=5, percent=80).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a verbatim or re-parameterised benchmark item. Rows with null or empty text are kept."""
    return Decontaminator().filter(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the surrounding text. All rows are kept; those without secrets are unchanged."""
    return SecretScanner.fit(generate_synthetic_findings(spark)).redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, packed ``token_ids`` and the SHA-256 digest of the decoded text.

    Null or empty text produces no tokens.
    """
    encoded_df = load_tokenizer(spark).encode(docs, decoded=True)
    return encoded_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``location/<stage name>``, which must not already exist, and read
    back by the next stage. ``location`` defaults to a path in the application's scratch space.
    """
    location = location or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_df = stage(spark, docs, sf_dir)
        output_df.write.parquet(f"{location}/{name}")
        docs = spark.read.schema(output_df.schema).parquet(f"{location}/{name}")
    return docs
