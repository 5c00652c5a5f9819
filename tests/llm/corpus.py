"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

from starmart.llm.queries import SCHEMAS

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words. Texts with different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall("[^ \t-\r]+", text or "")


def documents(spark, rows, lang="en", source="web"):
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts using their 0-based index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(records, SCHEMAS["documents"])


def with_conflicting_columns(df, *names: str):
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )
