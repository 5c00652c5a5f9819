"""Column expressions for slicing and normalising strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, matching CSV semantics."""
    return F.nullif(text, F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only; ``upper`` would also map characters such as the long s to ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def offset_after_first(text: Column, delimiter: str) -> Column:
    """Return the byte offset just after the first ``delimiter``, or an offset past the end if it is not found.

    Byte offsets avoid the extra string scan that each character offset would require.
    """
    return F.octet_length(F.substring_index(text, delimiter, 1)) + len(
        delimiter.encode()
    )


def offset_of_last(text: Column, delimiter: str) -> Column:
    """Return the starting byte offset of the last ``delimiter``, or a negative value if it is not found."""
    return (
        F.octet_length(text)
        - F.octet_length(F.substring_index(text, delimiter, -1))
        - len(delimiter.encode())
    )


def substring_between_offsets(text: Column, start: Column, end: Column) -> Column:
    """Return the substring in the byte range ``[start, end)``, or null if ``end`` is before ``start``."""
    return F.when(
        start <= end,
        F.substr(text.cast("binary"), start + 1, end - start).cast("string"),
    )
