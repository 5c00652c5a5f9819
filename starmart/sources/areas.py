"""Build the authority and region hierarchy from the two official lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.text import null_if_empty
from starmart.operators.joins import broadcast_if_small
from starmart.schemas import CODE_COLUMN


def get_authority_codes(authorities: DataFrame) -> DataFrame:
    """Return the ``authority_code`` of every authority, including those without a region."""
    return authorities.select(null_if_empty(CODE_COLUMN).alias("authority_code"))


def build_area_hierarchy(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per authority with a matching region, keyed by ``authority_code``; all columns are strings."""

    def select_cleaned(df: DataFrame, *names: str) -> DataFrame:
        return df.select(
            *[null_if_empty(name).alias(name) for name in ("region_ons_code", *names)]
        )

    authority_lookup = select_cleaned(
        authorities, "local_authority_id", "local_authority_name", CODE_COLUMN
    )
    region_lookup = broadcast_if_small(
        select_cleaned(regions, "region_id", "region_name")
    )
    return authority_lookup.join(region_lookup, "region_ons_code").withColumnRenamed(
        CODE_COLUMN, "authority_code"
    )


def with_region(
    df: DataFrame, areas: DataFrame, *extra_cols: str, how: str = "inner"
) -> DataFrame:
    """Add ``region_name`` and ``extra_cols`` from the hierarchy; the default inner join drops unmatched rows."""
    lookup = broadcast_if_small(
        areas.select("authority_code", "region_name", *extra_cols)
    )
    return df.join(lookup, "authority_code", how)
