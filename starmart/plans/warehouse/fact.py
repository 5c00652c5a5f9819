"""The star schema's fact table: vehicle counts aggregated by five dimension keys.

Two of its joins fan out and count a row more than once. A count matches every road type in its
category, and every weather row, from any authority, whose period ends in the hour of the count.
Published figures depend on this behaviour, so it is preserved; ``build_local_fact`` counts each row once.

The fan-out is never computed row by row. Counts are summed per key, weather rows are counted per
hour and id, and each sum is then multiplied by the number of matching weather rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import (
    parse_fraction_limb,
    limb_indices,
    scale_and_truncate,
    parse_integer_part,
)
from starmart.operators.joins import broadcast_if_small
from starmart.operators.merge import make_reducer
from starmart.operators.shares import SHARD_COLUMN, WritePartitioner
from starmart.plans.warehouse import keys
from starmart.plans.warehouse.dimensions import with_authority_id
from starmart.plans.warehouse.store import StarSchema, Warehouse
from starmart.schemas import MEASURES, SUM_COLUMNS
from starmart.sources.counts import field, normalize_authority_column
from starmart.storage.scratch import materialize
from starmart.storage.table import BY_MONTH

_NATURAL_KEYS = ("authority_code", "road_category", "road_type", "direction_of_travel")
FACT_MEASURES = (*SUM_COLUMNS.values(), "sum_all_vehicles")

_GRAIN = ("region_auth_id", "road_category", "direction_of_travel", "timestamp_id")
_INTEGER_PART_COLUMNS = tuple(f"{measure}_whole" for measure in MEASURES)
_FRACTION_COLUMNS = tuple(f"{measure}_billionths" for measure in MEASURES)


def select_keys_and_measures(counts: DataFrame) -> DataFrame:
    """Select each count row's natural dimension keys and its measures as raw strings."""
    time_id = keys.timestamp_id(F.col("count_date"), F.col("hour"))
    return normalize_authority_column(counts).select(
        *map(field, _NATURAL_KEYS), time_id.alias("timestamp_id"), *MEASURES
    )


def sum_by_limb(keyed_counts: DataFrame, *group_columns: str) -> DataFrame:
    """Sum keyed counts per group and ``limb``, with the number of source rows in ``count_rows``.

    Measures are parsed leniently: they may be negative and have any number of decimal places. Limb 0 holds the integer
    part and the first nine decimal places. The rare group with higher precision gets an extra row per nine more.
    """
    aggregations = [F.sum(term).alias(name) for name, term in _limb_sum_terms().items()]
    return _with_limbs(keyed_counts).groupBy(*group_columns, "limb").agg(*aggregations)


def _with_limbs(keyed_counts: DataFrame) -> DataFrame:
    """Explode rows by limb. Integer parts are parsed separately to keep codegen within the JVM's method size limit."""
    integer_parts = {
        name: parse_integer_part(F.col(measure))
        for measure, name in zip(MEASURES, _INTEGER_PART_COLUMNS)
    }
    return keyed_counts.withColumns(integer_parts).withColumn(
        "limb", F.explode(limb_indices(*map(F.col, MEASURES)))
    )


def _limb_sum_terms() -> dict[str, Column]:
    """Return the per-limb expressions to sum, keyed by output column name."""
    limb = F.col("limb")
    return {
        "count_rows": (limb == 0).cast("bigint"),
        **{
            measure: F.when(limb == 0, F.col(name))
            for measure, name in zip(MEASURES, _INTEGER_PART_COLUMNS)
        },
        **{
            name: parse_fraction_limb(F.col(measure), limb)
            for measure, name in zip(MEASURES, _FRACTION_COLUMNS)
        },
    }


def merge_limb_sums(
    sums: DataFrame, group_columns: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge the output of :func:`sum_by_limb` into one row per group, for use with :func:`truncated_total`."""
    base_sums = make_reducer(
        group_columns,
        dict.fromkeys([*MEASURES, *_FRACTION_COLUMNS, *extra_columns], F.sum),
    )(sums.filter("limb = 0"))
    return _with_high_precision_limbs(base_sums, sums, group_columns)


def _with_high_precision_limbs(
    base_sums: DataFrame, sums: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Join the rare limbs above 0. They are materialized and sized for broadcast, to avoid shuffling the other rows."""
    extra_limb_sums = make_reducer(
        [*group_columns, "limb"], dict.fromkeys(_FRACTION_COLUMNS, F.sum)
    )(sums.filter("limb > 0"))
    limbs_desc = F.sort_array(
        F.collect_list(F.struct("limb", *_FRACTION_COLUMNS)), asc=False
    )
    limb_lookup = materialize(
        extra_limb_sums.groupBy(F.struct(*group_columns).alias("_group")).agg(
            limbs_desc.alias("finer")
        ),
        "finer-limbs",
    )
    return base_sums.join(
        broadcast_if_small(limb_lookup),
        F.struct(*group_columns) == F.col("_group"),
        "left",
    ).drop("_group")


def truncated_total(measure: str, multiplier: Column | int = 1) -> Column:
    """Multiply a measure's exact sum from :func:`merge_limb_sums` by ``multiplier`` and truncate to an integer."""
    fraction_column = f"{measure}_billionths"
    return scale_and_truncate(
        F.col(measure),
        F.col(fraction_column),
        multiplier,
        F.col("finer")[fraction_column],
    )


def count_terms(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Project count rows to the star schema's keys and the :func:`sum_by_limb` columns, in one scan with no shuffle.

    The keys are authority, road, direction and hour. ``has_region`` is null for unknown authorities.
    """
    flagged_regions = regions.withColumn("has_region", F.lit(True))
    keyed_counts = with_authority_id(
        select_keys_and_measures(counts), flagged_regions, "has_region", how="left"
    )
    terms = [term.alias(name) for name, term in _limb_sum_terms().items()]
    return _with_limbs(keyed_counts).select(
        *_GRAIN, "road_type", "has_region", "limb", *terms
    )


def aggregate_counts(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum :func:`count_terms` per key, repartitioned by ``year`` and ``month`` (both 0 if the timestamp is null)."""
    time_fields = keys.extract_time_fields(F.col("timestamp_id"))
    dated_terms = count_terms(counts, regions).withColumns(
        {name: F.zeroifnull(time_fields[name]) for name in BY_MONTH}
    )
    return WritePartitioner(dated_terms, BY_MONTH, ["timestamp_id"]).folded(
        dict.fromkeys(_limb_sum_terms(), F.sum)
    )


def with_all_vehicles(sums: DataFrame) -> DataFrame:
    """Add ``sum_all_vehicles`` as motor vehicles plus pedal cycles. The result is null if either is null."""
    return sums.withColumn(
        "sum_all_vehicles", F.col("sum_all_motor_vehicles") + F.col("sum_pedal_cycles")
    )


def count_weather_by_end_hour(weather: DataFrame) -> DataFrame:
    """Count weather rows by ``weather_id`` and the ``clock_hour`` in which their period ends."""
    closed_periods = weather.filter(F.col("to_date").isNotNull())
    by_hour = closed_periods.groupBy(
        keys.clock_hour(F.col("to_date")).alias("clock_hour"), "weather_id"
    )
    return by_hour.agg(F.count("*").alias("weather_rows"))


def fact_rows(
    sums: DataFrame, warehouse: Warehouse, dim_time: DataFrame | None = None
) -> DataFrame:
    """Build the fact table from materialized :func:`count_terms` or :func:`aggregate_counts` and the stored dimensions.

    Counts are shuffled once, by the table's ``year`` and ``month`` partition columns, then aggregated and joined
    within each partition. Pass a materialized subset of the time dimension as ``dim_time`` to build only those hours.
    """
    time_columns = (*BY_MONTH, "timestamp_id")
    dim_time = broadcast_if_small(
        warehouse.read("dim_time") if dim_time is None else dim_time
    ).select(*time_columns)
    hours = dim_time.withColumn(
        "clock_hour", keys.extract_clock_hour(F.col("timestamp_id"))
    )
    # Most periods end at midnight, which has very few traffic counts. The semi join drops them before aggregation.
    weather_counts = count_weather_by_end_hour(warehouse.read("dim_weather")).join(
        hours, "clock_hour", "left_semi"
    )
    dated_sums = (
        sums.filter("has_region")
        .select(*_GRAIN, "limb", *MEASURES, *_FRACTION_COLUMNS)
        .join(dim_time, "timestamp_id")
    )
    base_sums, weather = WritePartitioner(
        dated_sums.filter("limb = 0").drop("limb"), BY_MONTH, ["timestamp_id"]
    ).folded_beside(
        dict.fromkeys([*MEASURES, *_FRACTION_COLUMNS], F.sum),
        weather_counts.join(hours, "clock_hour").drop("clock_hour"),
    )
    # A sort-merge join orders its output by the partition columns, so the writer need not sort after the fan-out.
    with_weather = base_sums.join(
        weather.hint("merge"), [*time_columns, SHARD_COLUMN], "left"
    )
    joined = (
        _with_high_precision_limbs(with_weather, dated_sums, _GRAIN)
        .join(warehouse.lookup("dim_directions"), "direction_of_travel")
        .join(warehouse.lookup("dim_road"), "road_category")
    )
    multiplier = F.coalesce("weather_rows", F.lit(1))
    measures = [
        truncated_total(measure, multiplier).alias(name)
        for measure, name in SUM_COLUMNS.items()
    ]
    foreign_keys = (
        "region_auth_id",
        "road_id",
        "weather_id",
        "direction_id",
        "timestamp_id",
    )
    return with_all_vehicles(joined.select(*foreign_keys, "year", "month", *measures))


def resolve_dimension_ids(
    df: DataFrame, warehouse: StarSchema, columns: Sequence[str]
) -> DataFrame:
    """Select the fact key and ``columns``, replacing road and direction ids with their natural keys."""
    key_columns = (
        "region_auth_id",
        "road_category",
        "road_type",
        "weather_id",
        "direction_of_travel",
        "timestamp_id",
    )
    return (
        df.join(warehouse.lookup("dim_road"), "road_id")
        .join(warehouse.lookup("dim_directions"), "direction_id")
        .select(*key_columns, *columns)
    )


def read_resolved_fact(warehouse: StarSchema) -> DataFrame:
    """Read the fact table, replacing road and direction ids with their natural keys."""
    return resolve_dimension_ids(warehouse.read("fact"), warehouse, FACT_MEASURES)
