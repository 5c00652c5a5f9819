"""Features for classifying candidate credentials: length, character transitions, dictionary words, path and context."""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_WORD_PATTERN = re.compile(r"[A-Z]{2,}(?![a-z])|[A-Z]?[^\W\d_A-Z]{2,}")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:>]\s*["']?\Z""")
_CHAR_CLASS_TABLE = str.maketrans(
    dict.fromkeys(string.ascii_lowercase, "a")
    | dict.fromkeys(string.ascii_uppercase, "A")
    | dict.fromkeys(string.digits, "0")
    | dict.fromkeys(string.punctuation, "-")
)
_CHAR_CLASS_TRANSITIONS = (("aA", "Aa"), ("a0", "0a", "A0", "0A"), ("a-", "A-", "0-"))

_NUM_CONTEXT_WORDS = 3
# Words that occur in fewer labelled findings than this are too rare to be informative.
_MIN_OCCURRENCES = 5
_SHORTEST_WORD, _LONGEST_WORD = 3, 16


class Finding(NamedTuple):
    """A candidate value, its surrounding context, and the path or source of its document."""

    value: str
    before: str
    after: str
    path: str


@dataclass(frozen=True)
class Lexicon:
    """A word dictionary, plus the log odds of a true secret for each context word, path word and value prefix."""

    dictionary: frozenset[str]
    neighbour_odds: dict[str, float]
    path_odds: dict[str, float]
    prefix_odds: dict[str, float]

    @classmethod
    def learn(
        cls,
        findings: Sequence[Finding],
        labels: Sequence[bool],
        dictionary: Iterable[str] = (),
    ) -> Lexicon:
        """Fit the log odds and extend ``dictionary`` with frequent words from contexts and non-secret values."""
        word_counts = Counter(
            word
            for finding, is_secret in zip(findings, labels)
            for word in set(
                _words(
                    f"{finding.before} {'' if is_secret else finding.value} {finding.after}"
                )
            )
        )
        frequent_words = (
            word
            for word, count in word_counts.items()
            if count >= _MIN_OCCURRENCES and not _is_hex(word)
        )
        return cls(
            frozenset(itertools.chain(frequent_words, map(str.lower, dictionary))),
            _fit_log_odds(
                (itertools.chain(*_get_context_words(finding)) for finding in findings),
                labels,
            ),
            _fit_log_odds((_words(finding.path) for finding in findings), labels),
            _fit_log_odds(([_prefix(finding.value)] for finding in findings), labels),
        )

    def features(self, finding: Finding) -> list[float]:
        """Return the finding's feature vector for the random forest."""
        value = finding.value
        length = max(len(value), 1)
        char_classes = value.translate(_CHAR_CLASS_TABLE)
        delta_counts = Counter(
            ord(second) - ord(first) for first, second in itertools.pairwise(value)
        )
        before_odds, after_odds = (
            _lookup_log_odds(words, self.neighbour_odds)
            for words in _get_context_words(finding)
        )
        path_odds = _lookup_log_odds(_words(finding.path), self.path_odds)
        return [
            float(len(value)),
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(value).values()
            ),
            float(_is_hex(value.replace("-", ""))),
            *(char_classes.count(char_class) / length for char_class in "aA0-"),
            *(
                sum(map(char_classes.count, pairs)) / length
                for pairs in _CHAR_CLASS_TRANSITIONS
            ),
            delta_counts[0] / length,
            delta_counts[1] / length,
            self.coverage(value),
            self.prefix_odds.get(_prefix(value), 0.0),
            float(bool(_ASSIGNMENT_PATTERN.search(finding.before))),
            float("://" in finding.before and finding.after.startswith("@")),
            before_odds[-1],
            max(before_odds),
            min(before_odds),
            min(after_odds),
            max(path_odds),
            min(path_odds),
        ]

    def coverage(self, value: str) -> float:
        """Return the fraction of the value's characters covered by dictionary words."""
        lowered = value.lower()
        num_covered = 0
        last_end = 0
        for start in range(len(lowered) - _SHORTEST_WORD + 1):
            ends = range(
                min(start + _LONGEST_WORD, len(lowered)),
                max(start + _SHORTEST_WORD - 1, last_end),
                -1,
            )
            if end := next(
                (end for end in ends if lowered[start:end] in self.dictionary), None
            ):
                num_covered = num_covered + end - max(start, last_end)
                last_end = end
        return num_covered / max(len(lowered), 1)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _get_context_words(finding: Finding) -> tuple[list[str], list[str]]:
    return (
        _words(finding.before)[-_NUM_CONTEXT_WORDS:],
        _words(finding.after)[:_NUM_CONTEXT_WORDS],
    )


def _lookup_log_odds(words: list[str], log_odds: dict[str, float]) -> list[float]:
    return [log_odds.get(word, 0.0) for word in words] or [0.0]


def _prefix(value: str) -> str:
    """Return the lowercased prefix, which often identifies a key's provider."""
    return value[:4].lower()


def _is_hex(text: str) -> bool:
    return not text.strip(string.hexdigits)


def _fit_log_odds(
    word_lists: Iterable[Iterable[str]], labels: Sequence[bool]
) -> dict[str, float]:
    counts = {True: Counter(), False: Counter()}
    for words, is_secret in zip(word_lists, labels):
        counts[is_secret].update(set(words))
    total_counts = counts[True] + counts[False]
    vocabulary = (
        word for word, count in total_counts.items() if count >= _MIN_OCCURRENCES
    )
    return {
        word: math.log((counts[True][word] + 1) / (counts[False][word] + 1))
        for word in vocabulary
    }
