"""Pivot and unpivot totals between long and wide formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.functions.text import null_if_empty
from starmart.operators.ordering import add_row_number
from starmart.storage.plain import overwrite_table
from starmart.storage.scratch import materialize


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    value: Column,
    columns: Mapping[str, str],
    other: str,
) -> DataFrame:
    """Sum ``value`` per key into a fixed set of columns in a single aggregation.

    ``columns`` maps each known label, matched exactly, to its output column. All remaining labels, including
    null, are summed into ``other``, so no value is lost. Empty cells are 0.
    """
    agg_exprs = [
        total(F.when(label == known_label, value)).alias(name)
        for known_label, name in columns.items()
    ]
    is_unknown = label.isNull() | ~label.isin(list(columns))
    return df.groupBy(*keys).agg(
        *agg_exprs, total(F.when(is_unknown, value)).alias(other)
    )


@dataclass(frozen=True)
class CrossTab:
    """A wide table with one column per distinct label in the data.

    ``legend`` maps each ``column_name`` to its label. Each column also stores its exact ``label`` as metadata,
    which is preserved in Parquet. Very wide tables are split by column into multiple ``sheets``,
    each containing all rows.
    """

    keys: Sequence[str]
    label: str
    legend: DataFrame
    sheets: Sequence[DataFrame]

    def whole(self) -> DataFrame:
        """Join all sheets on their keys into a single wide DataFrame."""
        if len(self.sheets) == 1:
            return self.sheets[0]
        keyed_dfs = [
            sheet.withColumn("_key", F.struct(*self.keys)).drop(*self.keys)
            for sheet in self.sheets
        ]
        return (
            reduce(lambda left, right: left.join(right, "_key"), keyed_dfs)
            .select("_key.*", "*")
            .drop("_key")
        )

    def cells(self, value: str) -> DataFrame:
        """Unpivot to long format, with one row per key and label, including empty cells."""
        long_dfs = [
            sheet.unpivot(list(self.keys), None, "column_name", value)
            for sheet in self._filled_sheets()
        ]
        if not long_dfs:
            placeholder_cols = {
                "column_name": F.lit(""),
                value: F.lit(0).cast("bigint"),
            }
            long_dfs = [self.sheets[0].withColumns(placeholder_cols)]
        labelled_df = reduce(DataFrame.unionByName, long_dfs).join(
            self.legend, "column_name"
        )
        return labelled_df.select(*self.keys, self.label, value)

    def store(self, location: str) -> CrossTab:
        """Write the ``legend`` and ``sheet_<n>`` tables and return a CrossTab backed by the written files."""

        def write_and_reload(name: str, df: DataFrame) -> DataFrame:
            return df.sparkSession.read.schema(df.schema).parquet(
                overwrite_table(df, location, name)
            )

        sheets = [
            write_and_reload(f"sheet_{number}", sheet)
            for number, sheet in enumerate(self.sheets, 1)
        ]
        return CrossTab(
            self.keys, self.label, write_and_reload("legend", self.legend), sheets
        )

    def _filled_sheets(self) -> list[DataFrame]:
        return [sheet for sheet in self.sheets if len(sheet.columns) > len(self.keys)]


def cross_tab(
    totals_df: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    sheet_width: int = 500,
) -> CrossTab:
    """Pivot long-format ``totals_df`` to one column per distinct label, in label order; empty cells are 0."""
    totals_df = materialize(totals_df, "totals")
    legend_df = materialize(
        _build_legend(totals_df.select(label).distinct(), keys, label, sheet_width),
        "legend",
    )
    joined_df = totals_df.join(legend_df, totals_df[label].eqNullSafe(legend_df[label]))
    # The query plan needs the column names up front; the collected legend is only as large as the output schema.
    columns = sorted(
        legend_df.select(
            "sheet", "column_no", "column_name", F.col(label).cast("string")
        ).collect()
    )
    sheets = []
    for sheet_columns in [
        list(group) for _, group in groupby(columns, itemgetter(0))
    ] or [[]]:
        labels = {name: text for _, _, name, text in sheet_columns}
        cells = [
            F.zeroifnull(name).alias(name, metadata={"label": text})
            for name, text in labels.items()
        ]
        sheets.append(
            joined_df.groupBy(*keys)
            .pivot("column_name", list(labels))
            .sum(value)
            .select(*keys, *cells)
        )
    return CrossTab(keys, label, legend_df, sheets)


def _build_legend(
    labels_df: DataFrame, keys: Sequence[str], label: str, sheet_width: int
) -> DataFrame:
    """Map each label to a unique lowercase column name.

    Colliding names get a suffix for the label's text style, such as ``e__upper`` and ``e__lower``. If they
    still collide, the column number is appended.
    """
    text = F.col(label).cast("string")
    normalized = F.regexp_replace(F.lower(F.upper(text)), r"[^\p{L}\p{M}\p{N}]+", "_")
    slug = F.coalesce(null_if_empty(F.btrim(normalized, F.lit("_"))), F.lit("none"))
    slugs_df = add_row_number(labels_df, [label], "column_no").withColumns(
        {"slug": slug, "style": _classify_text_style(text)}
    )
    counts_df = (
        slugs_df.groupBy("slug", "style")
        .agg(F.count("*").alias("style_uses"))
        .withColumn("slug_uses", F.sum("style_uses").over(Window.partitionBy("slug")))
    )
    name = (
        F.when(
            (F.col("slug_uses") == 1)
            & ~F.col("slug").isin([key.lower() for key in keys]),
            F.col("slug"),
        )
        .when(F.col("style_uses") == 1, F.concat_ws("__", "slug", "style"))
        .otherwise(F.concat_ws("__", "slug", "style", "column_no"))
    )
    sheet = F.ceil(F.col("column_no") / sheet_width).alias("sheet")
    return slugs_df.join(counts_df, ["slug", "style"]).select(
        label, "column_no", sheet, name.alias("column_name")
    )


def _classify_text_style(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(text != F.trim(text), "padded")
        .when(text == F.lower(text), "lower")
        .when(text == F.upper(text), "upper")
        .otherwise("mixed")
    )
