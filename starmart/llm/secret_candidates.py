"""Regex detection of candidate credentials. The patterns are tuned for recall, so most matches are false positives."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.spans import to_strings

CONTEXT_CHARS = 48

_SECRET_NAME_PATTERN = "key|token|secret|passw(?:or)?d|passphrase|pwd|credentials?|auth"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9_+/-]"
# Each pattern's only capture group is the candidate. All are valid in both RE2 and Python; earlier patterns win ties.
_PATTERNS = {
    "private_key": r"(-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----(?:\s+[\w-]+: [^\n]*)*"
    r"(?:(?:\s|\\n)+[A-Za-z0-9+/=]{16,})+(?:[\s\\A-Za-z0-9+/=]{0,32}-----END [A-Z ]{0,48}-----)?)",
    "url_password": r"://[^\s/:@]{0,128}:([^\s/@]{3,})@",
    "assignment": rf"""(?i)(?:{_SECRET_NAME_PATTERN})[\w.-]{{0,24}}["']?[ \t]*(?::=|=>|=|:)[ \t]*["']?([^\s"',;]{{6,}})""",
    "web_token": r"\b(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "opaque": rf"({_TOKEN_CHAR_PATTERN}{{16,}}={{0,2}})",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}


class Candidate(NamedTuple):
    """A matched text span with zero-based character offsets and its surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each full text's candidates in offset order. Overlaps resolve to the leftmost, then longest, match.

    RE2 prefilters the texts for each pattern in linear time, and only matching texts are searched for offsets.
    """
    strings = to_strings(texts)
    spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in strings]
    for kind, pattern in _PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = _COMPILED_PATTERNS[kind].finditer(strings[row])
            spans_by_row[row] += [
                (kind, *m.span(1))
                for m in matches
                if kind != "opaque" or not _is_word(m[1])
            ]
    return [
        _resolve_overlaps(text, spans) for text, spans in zip(strings, spans_by_row)
    ]


def _is_word(value: str) -> bool:
    return value.isalpha() and value[1:].islower()


def _resolve_overlaps(text: str, spans: list[tuple[str, int, int]]) -> list[Candidate]:
    candidates: list[Candidate] = []
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if not candidates or start >= candidates[-1].end:
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(
                Candidate(kind, start, end, text[start:end], before, after)
            )
    return candidates
