"""Quality rules with adaptive thresholds per language and source, using only built-in DataFrame functions.

Fixed cutoffs for word length or symbol frequency do not generalize across languages and page types. Instead, each
signal's quartiles are estimated from a mergeable sketch per group, and outliers are rejected. Unlike a percentile
cutoff, this removes nothing from a group that contains only good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import quantile_sketches
from starmart.llm.text_measures import measures
from starmart.operators.joins import materialize_lookup
from starmart.storage.scratch import materialize


@dataclass(frozen=True)
class Signal:
    """A ratio of two text metrics. ``least_spread`` is a floor on its interquartile range (IQR), which may be zero."""

    name: str
    part: str
    whole: str
    least_spread: float
    has_lower_bound: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    Signal(
        "word_length", "word_chars", "n_words", least_spread=0.75, has_lower_bound=True
    ),
    Signal("symbols_per_word", "n_symbols", "n_words", least_spread=0.03),
    Signal("capital_share", "n_capitals", "word_chars", least_spread=0.06),
    Signal("duplicate_line_share", "n_dup_lines", "n_lines", least_spread=0.1),
    Signal("repeated_word_share", "n_repeat_words", "n_words", least_spread=0.06),
)

_QUARTILES = {"lower_quartile": 0.25, "upper_quartile": 0.75}
# Fallback order, from the most specific group to the whole corpus.
_GROUPING_LEVELS = (
    ("lang_key", "source_key", "signal"),
    ("lang_key", "signal"),
    ("signal",),
)


@dataclass(frozen=True)
class QualityRules:
    """Two base rules for all documents, plus adaptive per-signal thresholds for the documents that pass them.

    Each threshold lies ``reach`` times the IQR beyond the nearest quartile. A (language, source) group with fewer
    than ``min_group_documents`` documents falls back to the language's quartiles, then to those of the corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 3.0
    min_group_documents: int = 100

    def measure(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang``, ``source``, ``text`` metrics and ``base_failed`` flag."""
        # A generator keeps the optimizer from copying the expression into each field and filter.
        metrics = documents.select(
            "doc_id", "lang", "source", F.inline(F.array(measures(F.col("text"))))
        )
        is_short = F.col("n_words") < self.min_words
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return metrics.withColumn("base_failed", is_short | is_repetitive)

    def sketches(self, metrics: DataFrame) -> DataFrame:
        """Build a quantile sketch per language, source and signal from the documents that pass the base rules.

        Persist the sketches to evaluate a later batch against the union of its own and the previous sketches.
        """
        signal_map = F.create_map(
            *(
                column
                for signal in SIGNALS
                for column in (F.lit(signal.name), signal.value())
            )
        )
        signal_values = metrics.filter(~F.col("base_failed")).select(
            "*", F.explode(signal_map).alias("signal", "value")
        )
        return quantile_sketches.build_sketches(
            signal_values, ("lang", "source", "signal"), F.col("value")
        )

    def thresholds(self, sketches: DataFrame) -> DataFrame:
        """Return one row per ``lang`` and ``source``, with ``min_<signal>`` and ``max_<signal>`` for every signal."""
        # Wrap the join keys in structs so that null languages and sources still match.
        keyed_sketches = sketches.withColumns(
            {"lang_key": F.struct("lang"), "source_key": F.struct("source")}
        )
        joined, level_cols = None, []
        for level, keys in enumerate(_GROUPING_LEVELS):
            has_min_docs = (
                F.lit(True)
                if keys == _GROUPING_LEVELS[-1]
                else F.col("count") >= self.min_group_documents
            )
            level_cols.append(f"level_{level}")
            quartiles = quantile_sketches.estimate_quantiles(
                keyed_sketches, keys, _QUARTILES
            )
            quartiles = quartiles.select(
                *keys, F.when(has_min_docs, F.struct(*_QUARTILES)).alias(level_cols[-1])
            )
            joined = quartiles if joined is None else joined.join(quartiles, list(keys))
        q1, q3 = (F.coalesce(*level_cols)[name] for name in _QUARTILES)
        bounds = []
        for signal in SIGNALS:
            margin = self.reach * F.greatest(q3 - q1, F.lit(signal.least_spread))
            lower_bound = q1 - margin if signal.has_lower_bound else F.lit(0.0)
            for prefix, bound in (("min", lower_bound), ("max", q3 + margin)):
                bounds.append(
                    F.max(F.when(F.col("signal") == signal.name, bound)).alias(
                        f"{prefix}_{signal.name}"
                    )
                )
        return joined.groupBy("lang_key.lang", "source_key.source").agg(*bounds)

    def judge(
        self, documents: DataFrame, previous_sketches: DataFrame | None = None
    ) -> DataFrame:
        """Return the output of :meth:`measure` with ``failed_signals`` and ``kept`` added, one row per input row.

        Null text has no words and fails the base rules. A null language or source forms its own group. Thresholds
        are inclusive. Duplicate rows each count, extra columns are ignored, and empty input produces empty output.
        """
        metrics = materialize(self.measure(documents), "measures")
        sketches = self.sketches(metrics)
        if previous_sketches is not None:
            sketches = sketches.unionByName(previous_sketches)
        bounds = self.thresholds(sketches).withColumnsRenamed(
            {"lang": "group_lang", "source": "group_source"}
        )
        same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col(
            "source"
        ).eqNullSafe(F.col("group_source"))
        violations = [
            F.when(
                ~signal.value().between(
                    F.col(f"min_{signal.name}"), F.col(f"max_{signal.name}")
                ),
                signal.name,
            )
            for signal in SIGNALS
        ]
        joined = metrics.join(
            materialize_lookup(bounds, "thresholds"), same_group, "left"
        )
        evaluated = joined.select(
            *metrics.columns,
            F.array_compact(F.array(*violations)).alias("failed_signals"),
        )
        return evaluated.withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_signals") == 0)
        )

    def filter(self, documents: DataFrame) -> DataFrame:
        """Drop every row whose ``doc_id`` has a failing row, keeping all columns. Null IDs are treated as equal."""
        rejected = materialize_lookup(
            self.judge(documents).filter(~F.col("kept")).select("doc_id").distinct(),
            "rejected",
        )
        return documents.join(
            rejected, documents["doc_id"].eqNullSafe(rejected["doc_id"]), "anti"
        )
