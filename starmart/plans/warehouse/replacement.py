"""Replace an existing warehouse and report the changes visible to downstream consumers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.operators.shares import repartition_and_aggregate
from starmart.plans.warehouse import build
from starmart.plans.warehouse.fact import read_resolved_fact
from starmart.plans.warehouse.store import TABLES, ExternalTables, StarSchema, Warehouse
from starmart.storage.scratch import interim_tables, materialize

# With 128-bit digests, the probability of any collision among a trillion rows is below 1 in 10**14.
_DIGEST_BYTES = 16


def replace(
    source: build.Source, existing: ExternalTables, table_format: str
) -> DataFrame:
    """Rebuild the tables in ``table_format`` and return per-table counts of rows before, after, removed and added.

    Roads and directions are compared by natural key, since a build reassigns their surrogate keys. Only a digest
    of each old row is retained, so the old files can be deleted before the new ones are written.
    """
    spark = existing.spark
    location = existing.location
    with interim_tables(spark) as write_interim:
        before = write_interim(_compute_digests(existing, "before"), "digests")
        build.build(source, Warehouse(spark, location, table_format))
        after = _compute_digests(ExternalTables(spark, location, table_format), "after")
        table_names = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(TABLES))).alias("table_name")
        )
        combined = before.unionByName(after, allowMissingColumns=True).unionByName(
            table_names, allowMissingColumns=True
        )
        digest_counts = repartition_and_aggregate(
            combined, ["place"], {"before": total, "after": total}
        )
        count_diff = F.col("after") - F.col("before")
        report = digest_counts.groupBy("table_name").agg(
            total("before").alias("rows_before"),
            total("after").alias("rows_after"),
            total(F.when(count_diff < 0, -count_diff)).alias("rows_removed"),
            total(F.when(count_diff > 0, count_diff)).alias("rows_added"),
        )
        return materialize(report, "replacement")


def _compute_digests(tables: StarSchema, side: str) -> DataFrame:
    def hash_rows(name: str) -> DataFrame:
        df = (
            read_resolved_fact(tables)
            if name == "fact"
            else tables.read(name).drop("road_id", "direction_id")
        )
        digest = F.substring(
            F.unhex(F.sha2(F.to_json(F.struct(*sorted(df.columns))), 256)),
            1,
            _DIGEST_BYTES,
        )
        # Identical rows share the partition key "place", so partitions can be sized without computing any digests.
        ids = [
            F.col(key).cast("string")
            for key in ("timestamp_id", "weather_id")
            if key in df.columns
        ]
        columns = {
            "table_name": F.lit(name),
            "place": F.hash(F.lit(name), *ids),
            "digest": digest,
            side: F.lit(1),
        }
        return df.select(*[value.alias(column) for column, value in columns.items()])

    return reduce(DataFrame.union, map(hash_rows, TABLES))
