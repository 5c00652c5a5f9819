"""Column expressions for validating and parsing a single CSV line.

Spark's CSV reader silently repairs malformed quoting; these expressions detect it. The patterns use
possessive quantifiers to avoid backtracking and stack overflows on very long lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'


def is_well_quoted(line: Column) -> Column:
    """Check that every field either contains no quotes or is fully quoted with embedded quotes doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def is_header(line: Column, column_aliases: Sequence[Sequence[str]]) -> Column:
    """Check that the line names each column by one of its ``column_aliases``, allowing a leading byte order mark."""
    name_patterns = ("|".join(map(re.escape, aliases)) for aliases in column_aliases)
    return line.rlike(
        r"\A\x{FEFF}?"
        + ",".join(f'(?:{pattern}|"(?:{pattern})")' for pattern in name_patterns)
        + r"\z"
    )


def field_count(line: Column) -> Column:
    """Count the fields in a correctly quoted line."""
    stripped_line = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return F.size(F.split(stripped_line, ","))


def fields(line: Column) -> Column:
    """Split a correctly quoted line into a field array, stripping enclosing quotes and unescaping doubled ones."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
