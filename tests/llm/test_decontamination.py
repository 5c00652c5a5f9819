"""Tests for detecting verbatim and reparameterised benchmark items, using synthetic questions."""

from __future__ import annotations

from starmart.llm.decontamination import Decontaminator
from starmart.llm.queries import SCHEMAS
from starmart.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

QUESTION = (
    "{0} walks {2} {4} to the market, where {1} sells pears. Later {5} walks {3} {6} to the lake and waves to {7}. "
    "How far has {8} walked in all?"
)
ORIGINAL = QUESTION.format(
    "Anna", "Ben", 3, 12, "miles", "Anna", "miles", "Ben", "Anna"
)
CHANGED = QUESTION.format(
    "Zoë", "Li", "1,250.5", "seven", "km", "Zoë", "kilometres", "Li", "Zoë"
)
INCONSISTENT = QUESTION.format("Zoë", "Li", 5, 7, "km", "Omar", "hours", "Eve", "Kim")
MERGED_NAMES = QUESTION.format("Li", "Li", 5, 7, "km", "Li", "km", "Li", "Li")
ITEMS = [
    (7, ORIGINAL),
    (1, ORIGINAL),
    (2, "Welche Straße führt nach Rom?"),
    (3, "17 4 93 8 21 60 5 38 72"),
    (4, "Yes"),
    (5, None),
    (6, ""),
    (None, generate_text(60, 1)),
]


def test_flags_only_verbatim_and_reparameterised_items(spark):
    cases = [
        (f"{generate_text(100_000, 0)} {ORIGINAL}", 1, False),
        (ORIGINAL.upper().replace(" ", "!!\n"), 1, False),
        (f"{generate_text(30, 2)} {CHANGED} {generate_text(30, 3)}", 1, True),
        (CHANGED.replace("Later", "Later on"), 1, True),
        ("also WELCHE STRASSE FÜHRT NACH ROM", 2, False),
        ("it was 17, 4, 93, 8, 21, 60, 5, 38, 72", 3, False),
        (f"{generate_text(13, 1)} {generate_text(20, 4)}", -1, False),
        (f"{generate_text(12, 1)} {generate_text(20, 4)}", None, False),
        (INCONSISTENT, None, False),
        (MERGED_NAMES, None, False),
        ("1 2 3 4 5 6 7 8 9 10 11 12", None, False),
        ("Yes", None, False),
        ("", None, False),
        (None, None, False),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [case[0] for case in cases]), "item_id", "content", "coverage"
    )
    flagged_df = Decontaminator().flag(
        input_df, spark.createDataFrame(ITEMS, SCHEMAS["benchmark"])
    )
    expected = [
        (doc_id, item_id is not None, item_id, reparameterised)
        for doc_id, (_, item_id, reparameterised) in enumerate(cases)
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_id", "reparameterised"),
        expected,
    )


def test_changed_number_sequences_match_only_next_to_item_text(spark):
    def number_sequence(start, count=14):
        return " ".join(map(str, range(start, start + count)))

    task = "Find the mean and the median of the following numbers:"
    question = "which of these is the largest prime?"
    items = [
        (1, f"{task} {number_sequence(1)}"),
        (2, f"{number_sequence(1, 30)} {question}"),
    ]
    items += [(3, f"{ORIGINAL} {number_sequence(20, 8)} 27")]
    cases = [
        (
            f"{generate_text(9, 1)} {task} {number_sequence(100)} {generate_text(9, 2)}",
            1,
            True,
        ),
        (f"{number_sequence(100, 40)} {question}", 2, True),
        (f"{CHANGED} {number_sequence(100, 9)}", 3, False),
        (f"{task} {number_sequence(100, 5)} {generate_text(9, 2)}", None, False),
        (task, None, False),
        (number_sequence(100, 40), None, False),
    ]
    input_df = documents(spark, [text for text, _, _ in cases])
    flagged_df = Decontaminator().flag(
        input_df, spark.createDataFrame(items, SCHEMAS["benchmark"])
    )
    expected = [
        (doc_id, item_id, is_full_match)
        for doc_id, (_, item_id, is_full_match) in enumerate(cases)
    ]
    assert_same_rows(
        flagged_df.selectExpr("doc_id", "item_id", "coverage = 1"), expected
    )


def test_rows_with_null_or_duplicate_ids_are_filtered_by_text(spark, settings):
    clean_rows = [(None, "clean"), (1, "clean"), (1, "clean"), (2, None)]
    input_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (None, CHANGED), (1, CHANGED), (1, CHANGED)]),
        "content",
        "n_items",
    )
    with settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        filtered_df = Decontaminator().filter(
            input_df, spark.createDataFrame(ITEMS, SCHEMAS["benchmark"])
        )
        assert filtered_df.columns == input_df.columns
        assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = Decontaminator().flag(
        documents(spark, [ORIGINAL]), spark.createDataFrame([], SCHEMAS["benchmark"])
    )
    assert_same_rows(flagged_df, [(0, False, 0, None, 0.0, False)])
