"""Secret scanning: regexes find candidate credentials, and a random forest filters out the false positives."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.batches import make_arrow_udf
from starmart.llm.forest import Forest
from starmart.llm.secret_candidates import Candidate, find_candidates
from starmart.llm.secret_features import Finding, Lexicon
from starmart.llm.spans import to_strings

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_CANDIDATES_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | dict.fromkeys(("value", "before", "after"), pa.string()))
)
_VERDICTS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"score": pa.float64(), "is_secret": pa.bool_()})
)


def findings_to_label(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate, in plaintext. Add ``is_secret`` labels to use them in :meth:`SecretScanner.fit`."""
    candidates_udf = make_arrow_udf(
        documents.sparkSession,
        lambda texts: pa.array(find_candidates(texts), _CANDIDATES_TYPE),
        from_arrow_type(_CANDIDATES_TYPE).simpleString(),
    )
    candidates = documents.select(
        "doc_id",
        F.col(path_column).alias("path"),
        candidates_udf(F.col("text")).alias("candidates"),
    )
    return candidates.select("doc_id", "path", F.inline("candidates"))


@dataclass(frozen=True)
class SecretScanner:
    """Scans full texts without a shuffle. Candidates that score at least ``min_score`` are classified as secrets.

    Each row is scored only on its own ``text`` and path, so IDs may be null or duplicated. Null text has no
    candidates, a null path is treated as unknown, and empty input produces empty output.
    """

    lexicon: Lexicon
    forest: Forest
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_training_rows: int = 20_000,
        dictionary: Iterable[str] = (),
    ) -> SecretScanner:
        """Train on rows with ``value``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

        At most ``max_training_rows`` distinct rows are sampled by hash. Rows with a null value or label are
        ignored, and at least one row must have both. ``dictionary`` supplies additional known non-secret words.
        """
        valid_df = (
            labelled_df.select(*Finding._fields, "is_secret")
            .dropna(subset=["value", "is_secret"])
            .fillna("")
        )
        rows = (
            valid_df.distinct()
            .orderBy(F.xxhash64(*valid_df.columns))
            .limit(max_training_rows)
            .collect()
        )
        if not rows:
            raise ValueError("there are no labelled findings")
        findings = [Finding(*row[:-1]) for row in rows]
        labels = [bool(row[-1]) for row in rows]
        lexicon = Lexicon.learn(findings, labels, dictionary)
        examples = pa.table(
            {
                "features": list(map(lexicon.features, findings)),
                "label": list(map(int, labels)),
            }
        )
        # MLlib samples each tree's rows per partition, so fixed partitioning is needed for the same model on any cluster.
        return cls(
            lexicon,
            Forest.fit(labelled_df.sparkSession.createDataFrame(examples).coalesce(1)),
        )

    def scan(self, documents: DataFrame, path_column: str = "source") -> DataFrame:
        """Add or replace ``findings``: each candidate's ``kind``, ``start``, ``end``, ``score`` and ``is_secret``.

        Offsets are zero-based character positions. The matched text is omitted so that reports do not leak secrets.
        """
        verdicts = self._per_row(
            documents, SecretScanner._verdicts, _VERDICTS_TYPE, path_column
        )
        return documents.withColumn("findings", verdicts)

    def redact(
        self, documents: DataFrame, path_column: str = "source", mask: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each secret with ``mask``, and update ``n_chars``, if present, for the rows whose text changes."""

        def redact_batch(
            scanner: SecretScanner, texts: pa.Array, paths: pa.Array
        ) -> list[str | None]:
            return [
                _mask_secrets(text, verdicts, mask)
                for text, verdicts in zip(
                    to_strings(texts), scanner._verdicts(texts, paths)
                )
            ]

        redacted_text = self._per_row(documents, redact_batch, pa.string(), path_column)
        columns = {
            "text": F.coalesce(redacted_text, "text"),
            "n_chars": F.coalesce(F.length(redacted_text), "n_chars"),
        }
        return documents.withColumns(
            {
                name: value
                for name, value in columns.items()
                if name in documents.columns
            }
        )

    def _per_row(
        self, documents: DataFrame, batch_fn, return_type: pa.DataType, path_column: str
    ) -> Column:
        spark = documents.sparkSession
        # Safe to broadcast: the forest is bounded by tree count and depth, and the lexicon by the training set size.
        broadcast_scanner = spark.sparkContext.broadcast(self)
        udf = make_arrow_udf(
            spark,
            lambda texts, paths: pa.array(
                batch_fn(broadcast_scanner.value, texts, paths), return_type
            ),
            from_arrow_type(return_type).simpleString(),
        )
        return udf(F.col("text"), F.col(path_column).cast("string"))

    def _verdicts(self, texts: pa.Array, paths: pa.Array) -> list[list[dict]]:
        candidates_by_row = find_candidates(texts)
        features = [
            self.lexicon.features(
                Finding(candidate.value, candidate.before, candidate.after, path)
            )
            for candidates, path in zip(candidates_by_row, to_strings(paths))
            for candidate in candidates
        ]
        scores = iter(
            self.forest.probabilities(np.array(features)).tolist() if features else ()
        )
        return [
            [self._verdict(candidate, next(scores)) for candidate in candidates]
            for candidates in candidates_by_row
        ]

    def _verdict(self, candidate: Candidate, score: float) -> dict:
        return {name: getattr(candidate, name) for name in _SPAN_FIELDS} | {
            "score": score,
            "is_secret": score >= self.min_score,
        }


def _mask_secrets(text: str, verdicts: list[dict], mask: str) -> str | None:
    """Return the redacted text, or ``None`` if it has no secrets, to avoid serializing it back to the JVM."""
    secret_offsets = [
        offset
        for verdict in verdicts
        if verdict["is_secret"]
        for offset in (verdict["start"], verdict["end"])
    ]
    if not secret_offsets:
        return None
    bounds = [0, *secret_offsets, len(text)]
    return mask.join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))
