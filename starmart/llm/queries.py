"""Queries over a corpus directory containing the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import archive_reader, archive_writer, language
from starmart.llm.bpe import BpeTokenizer
from starmart.llm.decontamination import Decontaminator
from starmart.llm.html_extraction import extract_main_text
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.quality_classifier import QualityClassifier
from starmart.llm.quality_rules import QualityRules
from starmart.llm.secret_scan import SecretScanner
from starmart.llm.secret_starter import generate_synthetic_findings
from starmart.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, UrlRules
from starmart.storage.scratch import new_scratch_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference implementation of the named query over the corpus tables."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return a predicate for the holdout set, a fixed third of the documents reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Train on the labels outside the holdout set, with log2-bucketed ``n_chars`` as the only metadata feature."""
    labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return QualityClassifier.fit(
        documents, labels, metadata=[F.floor(F.log2("n_chars"))]
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BpeTokenizer.load(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules = UrlRules.build(spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    return rules.judge(read_table(spark, data_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and number of linked documents."""
    return (
        JaccardJoin(shingle_words, percent)
        .components(read_table(spark, data_dir, "documents"))
        .drop("n_rows")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to ZIP packages, read them back and return each page's record metadata."""
    location = location or new_scratch_path(spark, "packages")
    archive_writer.write_packages(read_table(spark, data_dir, "pages"), location)
    records = archive_reader.read_records(
        archive_reader.read_index(archive_reader.list_packages(spark, location))
    )
    return records.select(
        archive_writer.extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        archive_writer.extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    encoded = load_tokenizer(spark, tokenizer_dir).encode(
        read_table(spark, data_dir, "documents"), decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate credentials with offsets and scores, and the number classified as secrets."""
    scanned = SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        read_table(spark, data_dir, "documents")
    )
    return scanned.select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        F.size(F.array_remove("findings.is_secret", False)).alias("n_secrets"),
        "findings",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which benchmark item, if any, each document contains, verbatim or with altered numbers, names and units."""
    return Decontaminator().flag(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its (language, source) thresholds."""
    evaluated = QualityRules().judge(read_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_signals = F.array_join("failed_signals", ",").alias("failed_signals")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_signals
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the documents outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        documents, language.fit_profiles(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being labelled high quality, and its predicted label."""
    documents = read_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(documents, data_dir).score(documents)
    predicted_label = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )
