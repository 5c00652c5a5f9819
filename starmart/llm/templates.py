"""Convert texts to templates with typed placeholders for numbers, names and units, and hash their token windows."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm import spans

WORD, NUMBER, NAME, UNIT = range(4)
"""Token kinds. Every kind except ``WORD`` is replaced by a placeholder in templates."""

# English words replaced by placeholders. Slash-separated variants normalise to the same value.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
_UNITS = """
    millimeter/millimeters/millimetre/millimetres/mm centimeter/centimeters/centimetre/centimetres/cm
    meter/meters/metre/metres/m kilometer/kilometers/kilometre/kilometres/km inch/inches foot/feet/ft yard/yards
    mile/miles acre/acres hectare/hectares milligram/milligrams/mg gram/grams/g kilogram/kilograms/kg
    ton/tons/tonne/tonnes ounce/ounces/oz pound/pounds/lb/lbs milliliter/milliliters/millilitre/millilitres/ml
    liter/liters/litre/litres/l cup/cups pint/pints quart/quarts gallon/gallons second/seconds/sec
    minute/minutes/min hour/hours/hr/h day/days week/weeks month/months year/years cent/cents dollar/dollars
    euro/euros rupee/rupees yen percent degree/degrees mph kph watt/watts volt/volts joule/joules calorie/calories
"""
# Pronouns change along with the names in a question, so each group normalises to one token.
_PRONOUNS = "he/she/him/her/his/hers himself/herself"

_NUMBER_SEPARATORS = [ord(character) for character in ".,:/"]
_GAP, _LETTERS, _DIGITS, _SINGLE = range(4)
# Maps each character kind to the run type used to group adjacent characters into tokens.
_RUN_TYPE_BY_KIND = np.zeros(spans.SIGN + 1, np.uint8)
_RUN_TYPE_BY_KIND[[spans.LETTER, spans.CAPITAL, spans.MARK]] = _LETTERS
_RUN_TYPE_BY_KIND[spans.DIGIT] = _DIGITS
_RUN_TYPE_BY_KIND[[spans.IDEOGRAPH, spans.SIGN]] = _SINGLE

_PLACEHOLDER_HASHES = spans.mix64(np.arange(UNIT + 1, dtype=np.uint64))
_PREFILTER_BITS = 16


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts: letter runs, numbers, signs and ideographs, excluding punctuation."""

    counts: np.ndarray
    values: np.ndarray
    """The hash of each lowercased token."""
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise whole texts. A word starting with a capital and then a lowercase letter is a name in any position."""
        tokens = _split_tokens(texts)
        variant_hashes, canonical_hashes, kinds, prefilter = _build_word_lookup()
        candidates = np.flatnonzero(
            prefilter[(tokens.values >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        indices = np.minimum(
            np.searchsorted(variant_hashes, tokens.values[candidates]),
            len(variant_hashes) - 1,
        )
        is_match = variant_hashes[indices] == tokens.values[candidates]
        tokens.values[candidates[is_match]], tokens.kinds[candidates[is_match]] = (
            canonical_hashes[indices[is_match]],
            kinds[indices[is_match]],
        )
        return tokens

    def windows(self, width: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield ``(is_template, hashes, valid_mask)`` for the windows starting at each token.

        Windows with a placeholder are also yielded in literal form. That form matches copies whose names go
        undetected after a change of case, and copies with too few words for a meaningful template.
        """
        is_valid = spans.valid_window_mask(self.counts, width)
        template_tokens = np.where(
            self.kinds == WORD, self.values, _PLACEHOLDER_HASHES.take(self.kinds)
        )
        template_hashes = spans.window_hashes(template_tokens, width)
        literal_hashes = spans.window_hashes(self.values, width)
        yield True, template_hashes.view(np.int64), is_valid & (
            template_hashes != literal_hashes
        )
        yield False, literal_hashes.view(np.int64), is_valid

    def place(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat token indices to text indices and positions within those texts."""
        offsets = spans.group_offsets(self.counts)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return text_indices, (starts - offsets[text_indices]).astype(np.int32)


def window_lists(values: np.ndarray, starts: np.ndarray, width: int) -> pa.ListArray:
    """Return the window of ``width`` values at each start index."""
    windows = values[starts[:, None] + np.arange(width)]
    return pa.ListArray.from_arrays(np.arange(len(starts) + 1) * width, windows.ravel())


def _split_tokens(texts: pa.Array) -> Tokens:
    joined = spans.JoinedTexts.as_code_points(
        pa.array(map(_expand_sharp_s, spans.to_strings(texts)), pa.large_string())
    )
    kind_table, lowercase = spans.character_tables()
    code_points = joined.units.astype(np.intp)
    char_kinds = kind_table.take(code_points)
    run_types = _RUN_TYPE_BY_KIND.take(char_kinds)
    between_digits = (
        np.flatnonzero((run_types[:-2] == _DIGITS) & (run_types[2:] == _DIGITS)) + 1
    )
    run_types[
        between_digits[np.isin(code_points[between_digits], _NUMBER_SEPARATORS)]
    ] = _DIGITS
    boundaries = (
        np.flatnonzero((run_types[1:] != run_types[:-1]) | (run_types[1:] == _SINGLE))
        + 1
    )
    token_runs = np.flatnonzero(run_types[boundaries] != _GAP)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    first_char_kinds = char_kinds[starts]
    kinds = np.full(len(starts), WORD, np.int8)
    kinds[
        (first_char_kinds == spans.CAPITAL) & (char_kinds[starts + 1] == spans.LETTER)
    ] = NAME
    kinds[first_char_kinds == spans.DIGIT] = NUMBER
    kinds[first_char_kinds == spans.SIGN] = UNIT
    return Tokens(
        joined.count_per_text(starts),
        spans.span_hashes(lowercase.take(code_points), starts, ends),
        kinds,
    )


def _expand_sharp_s(text: str) -> str:
    """Replace the sharp s with ``ss`` so that it matches its uppercase form, ``SS``, after lowercasing."""
    return text.replace("ß", "ss")


@functools.cache
def _build_word_lookup() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of all known variants, their canonical hashes and kinds, and a hash-prefix filter."""
    entries = [
        (variant, variant_group.partition("/")[0], kind)
        for kind, word_list in (
            (NUMBER, _NUMBER_WORDS),
            (UNIT, _UNITS),
            (WORD, _PRONOUNS),
        )
        for variant_group in word_list.split()
        for variant in variant_group.split("/")
    ]
    variants, canonical_forms, kinds = zip(*entries)
    variant_hashes = _split_tokens(pa.array(variants)).values
    canonical_hashes = _split_tokens(pa.array(canonical_forms)).values
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[variant_hashes >> 64 - _PREFILTER_BITS] = True
    order = np.argsort(variant_hashes)
    return (
        variant_hashes[order],
        canonical_hashes[order],
        np.array(kinds, np.int8)[order],
        prefilter,
    )
