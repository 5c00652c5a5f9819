"""Column expressions for parsing numeric strings and summing them without precision loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_VEHICLE_COUNT_PATTERN = r"\A *+[0-9]{1,9}+ *+\z"
_SIGNED_DECIMAL_PATTERN = r"\A *+-?[0-9]{1,9}+(?:\.[0-9]++)? *+\z"
_SIGNED_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_BILLION = 10**9

# The smallest non-negative integer for each length from one to nine digits.
_MIN_VALUE_BY_LENGTH = (
    f"array(0, {', '.join(str(10**exponent) for exponent in range(1, 9))})"
)


def _is_canonical_integer(text: Column) -> Column:
    """Check whether the text is a canonical non-negative integer below one billion, as nearly all counts are.

    Comparing the value with the minimum for its length rules out signs and spaces, much faster than a regex.
    """
    starts_with_digit = (text >= "0") & (text < ":")
    return starts_with_digit & (
        text.try_cast("bigint")
        >= F.get(F.expr(_MIN_VALUE_BY_LENGTH), F.octet_length(text) - 1)
    )


def vehicle_count(text: Column) -> Column:
    """Parse one to nine digits as a bigint, ignoring surrounding spaces; return null for any other input."""
    return F.when(
        _is_canonical_integer(text) | text.rlike(_VEHICLE_COUNT_PATTERN),
        text.try_cast("bigint"),
    )


def parse_int32(text: Column) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding spaces; return null for any other input."""
    return F.when(text.rlike(_SIGNED_INTEGER_PATTERN), text.try_cast("int"))


def parse_integer_part(text: Column) -> Column:
    """Parse the integer part of a signed decimal such as ``-12.5``; return null for any other input.

    Decimals are summed as two bigints: this part and :func:`parse_fraction_limb`. Unlike summing doubles,
    this is exact regardless of row order, and it is twice as fast as summing high-precision decimals.
    """
    return F.when(
        _is_canonical_integer(text) | text.rlike(_SIGNED_DECIMAL_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_fraction_limb(text: Column, limb_index: Column | int = 0) -> Column:
    """Parse a zero-indexed, nine-digit limb of a decimal's fraction as a signed bigint; null without a fraction."""
    fraction = F.rtrim(F.substring_index(text, ".", -1))
    digits = F.rpad(
        F.substr(fraction, F.lit(limb_index) * 9 + 1, F.lit(9)), 9, "0"
    ).try_cast("bigint")
    sign = F.when(text.contains("-"), -1).otherwise(1)
    return F.when(
        text.contains(".") & text.rlike(_SIGNED_DECIMAL_PATTERN), sign * digits
    )


def limb_indices(*texts: Column) -> Column:
    """Return the limb indices the longest decimal string could need: only 0 unless it exceeds eleven characters."""
    max_length = F.greatest(F.lit(len("0.0")), *map(F.octet_length, texts))
    return F.sequence(F.lit(0), integer_divide(max_length - len("0.0"), 9).cast("int"))


def scale_and_truncate(
    integer_part: Column,
    fraction: Column,
    multiplier: Column | int = 1,
    extra_limbs: Column | None = None,
) -> Column:
    """Compute ``(integer_part + fraction / 1e9) * multiplier`` from summed decimal parts, truncating toward zero.

    ``extra_limbs`` holds the sums of any remaining limbs, least significant first. Their carry is also exact.
    """
    scaled = (integer_part.cast("decimal(20,0)") * _BILLION + fraction) * multiplier
    if extra_limbs is not None:
        lower_bound, upper_bound = (
            scaled + F.zeroifnull(_compute_carry(extra_limbs, multiplier, rounding))
            for rounding in (1, -1)
        )
        scaled = (
            F.when(extra_limbs.isNull(), scaled)
            .when(lower_bound >= 0, lower_bound)
            .otherwise(upper_bound)
        )
    return F.when(fraction.isNull(), integer_part * multiplier).otherwise(
        integer_divide(scaled, _BILLION)
    )


def _compute_carry(
    extra_limbs: Column, multiplier: Column | int, rounding: int
) -> Column:
    """Compute the carry from the extra limbs in units of 1e-9, rounded down if ``rounding`` is 1 and up if -1."""

    def propagate_carry(carry: Column, limb: Column) -> Column:
        value = F.zeroifnull(limb).cast("decimal(20,0)") * multiplier * rounding + carry
        return integer_divide(value - F.pmod(value, F.lit(_BILLION)), _BILLION)

    return F.aggregate(extra_limbs, F.lit(0).cast("bigint"), propagate_carry) * rounding


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` for a non-negative dividend."""
    return integer_divide(dividend + (divisor - 1), divisor)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def doubles(values: Sequence[float]) -> Column:
    """Build an array literal of finite doubles. A SQL expression needs one JVM call instead of one per value."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def bigint_array(values: Sequence[int]) -> Column:
    """Build an array literal of bigints from a single SQL expression, as in :func:`doubles`."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance from the named columns to a fixed point."""
    squared_diffs = [
        f"pow(`{name}` - ({float(value)!r}D), 2)"
        for name, value in zip(columns, point, strict=True)
    ]
    return F.expr(" + ".join(squared_diffs))
