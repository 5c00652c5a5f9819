"""The three standard analyses. Each sums a measure per period and region, pivoted by series."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.pivot import CrossTab, cross_tab, pivot_sum
from starmart.plans.analyses import star
from starmart.plans.warehouse.store import StarSchema
from starmart.storage.scratch import get_named_lock

# Expected values of each series attribute. Each gets its own pivot column.
_CONDITIONS = (
    "Dry calm",
    "Dry windy",
    "Fog",
    "Not observed",
    "Rain calm",
    "Rain windy",
    "Snow calm",
    "Snow windy",
    star.NO_VALUE,
)
_ROAD_CATEGORIES = ("MB", "MCU", "PA", "PM", "TA", "TM")
_DIRECTION_SPELLINGS = ("C", "E", "J", "N", "S", "W", "e", "n", "s", "w")


@dataclass(frozen=True)
class Analysis:
    """An analysis with a fixed output schema, so downstream charts and SQL keep working when the data changes."""

    measure: str
    period: str
    series: str
    columns: Mapping[str, str]
    other_column: str
    view_name: str

    def table(self, warehouse: StarSchema, period: str | None = None) -> DataFrame:
        """Return the pivot table for one period or all periods. An invalid period returns no rows."""
        return self._wide(warehouse, [self.period, "region_name"], period)

    def as_found(self, warehouse: StarSchema, period: str | None = None) -> CrossTab:
        """Return the pivot table with columns inferred from the data, for sources that use different labels."""
        keys = [self.period, "region_name"]
        return cross_tab(
            self._totals(warehouse, keys, period), keys, self.series, "total"
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort the pivot table by period and region. Month labels are not zero-padded, so they need a numeric sort."""
        return df.orderBy(
            F.split(F.col(self.period).cast("string"), "-").cast("array<int>"),
            "region_name",
        )

    def preview(self, warehouse: StarSchema, num_rows: int = 100) -> DataFrame:
        """Return the first ``num_rows`` rows of the pivot table, ordered by period and region."""
        return self.in_order(self.table(warehouse)).limit(num_rows)

    def publish(self, warehouse: StarSchema, period: str) -> DataFrame:
        """Create or replace the temporary view for one period, and return its contents."""
        pivot_df = self.table(warehouse, period)
        # Lock so that another thread cannot replace the view between creating and reading it.
        with get_named_lock(self.view_name):
            pivot_df.createOrReplaceTempView(self.view_name)
            return warehouse.spark.sql(
                "SELECT * FROM IDENTIFIER(:view)", {"view": self.view_name}
            )

    def chart(self, warehouse: StarSchema, period: str | None = None) -> DataFrame:
        """Return the ``total`` of each ``series`` per region, for one period or all periods."""
        return self._wide(warehouse, ["region_name"], period).unpivot(
            "region_name", None, "series", "total"
        )

    def _totals(
        self, warehouse: StarSchema, keys: list[str], period: str | None
    ) -> DataFrame:
        filters = {} if period is None else {self.period: period}
        return star.totals(warehouse, self.measure, [*keys, self.series], filters)

    def _wide(
        self, warehouse: StarSchema, keys: list[str], period: str | None
    ) -> DataFrame:
        totals_df = self._totals(warehouse, keys, period)
        return pivot_sum(
            totals_df,
            keys,
            F.col(self.series),
            F.col("total"),
            self.columns,
            self.other_column,
        )


VEHICLES_BY_WEATHER = Analysis(
    measure="sum_all_vehicles",
    period="particular_month",
    series="condition",
    columns={
        condition: condition.lower().replace(" ", "_") for condition in _CONDITIONS
    },
    other_column="other_condition",
    view_name="analysis1_vehicles_number",
)
TRUCKS_BY_ROAD = Analysis(
    measure="sum_hgvs",
    period="particular_month",
    series="road_category",
    columns={category: category.lower() for category in _ROAD_CATEGORIES},
    other_column="other_category",
    view_name="analysis2_trucks_number",
)
# Spark column names are case-insensitive, so encode the letter's case in a prefix.
VEHICLES_BY_DIRECTION = Analysis(
    measure="sum_all_vehicles",
    period="hour",
    series="direction_of_travel",
    columns={
        letter: f"{'upper' if letter.isupper() else 'lower'}_{letter.lower()}"
        for letter in _DIRECTION_SPELLINGS
    },
    other_column="other_direction",
    view_name="analysis3_vehicles_number",
)

ANALYSES = {
    "weather": VEHICLES_BY_WEATHER,
    "road": TRUCKS_BY_ROAD,
    "direction": VEHICLES_BY_DIRECTION,
}


def compute_chart_totals(warehouse: StarSchema) -> DataFrame:
    """Return the union of the chart data for all three analyses."""
    chart_dfs = [
        analysis.chart(warehouse).select(F.lit(name).alias("analysis"), "*")
        for name, analysis in ANALYSES.items()
    ]
    return reduce(DataFrame.unionByName, chart_dfs)
