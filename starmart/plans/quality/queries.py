"""Entry points for running data quality checks and audits on an archive folder.

Queries that write accepted and quarantined rows take an output ``location``, which defaults to
a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.routing import accepted, quarantined, get_routed_table
from starmart.plans.quality import (
    audits,
    deliveries,
    landing,
    profiling,
    repair,
    validation,
)
from starmart.plans.warehouse.queries import get_or_build_warehouse
from starmart.sources.archive import Archive
from starmart.storage.scratch import new_scratch_path


def _write_and_read_back(routed_rows: DataFrame, location: str | None) -> DataFrame:
    spark = routed_rows.sparkSession
    table = get_routed_table(spark, location or new_scratch_path(spark, "validated"))
    table.overwrite(routed_rows)
    return table.read()


def check_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name, header and line structure of each landing file."""
    return landing.check_files(Archive(spark, data_dir).landing_lines())


def read_count_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Read records from the landed count files, quarantining invalid files and malformed lines."""
    return accepted(
        _write_and_read_back(
            landing.route_lines(Archive(spark, data_dir).landing_lines()), location
        )
    )


def validate_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write valid counts as typed rows, quarantine the rest, and return row counts by validation result."""
    archive = Archive(spark, data_dir)
    return validation.summarise_verdicts(
        _write_and_read_back(
            validation.route_counts(archive.counts(), archive.areas()), location
        )
    )


def repair_quarantined_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Repair quarantined rows and accept those that now pass, running ``validate_counts`` first if needed."""
    table = get_routed_table(spark, location or new_scratch_path(spark, "validated"))
    if not table.exists():
        validate_counts(spark, data_dir, table.location)
    return repair.reprocess_quarantine(table, Archive(spark, data_dir).areas())


def validate_weather_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write valid weather reports as typed rows, and return the quarantined lines with their rejection reasons."""
    archive = Archive(spark, data_dir)
    routed_rows = validation.route_weather_lines(
        archive.weather_lines(), archive.authorities()
    )
    return quarantined(_write_and_read_back(routed_rows, location))


def profile_count_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, maximum length and mode of each text column in the counts."""
    return profiling.profile_columns(Archive(spark, data_dir).counts())


def motor_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count rows whose reported motor vehicle total differs from the sum of their classes."""
    return profiling.find_total_mismatches(Archive(spark, data_dir).counts())


def survey_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surveys with missing or duplicate hours in the twelve-hour survey day."""
    return profiling.find_incomplete_surveys(Archive(spark, data_dir).counts())


def late_deliveries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery delays per survey month to identify stored months that need a reload."""
    return deliveries.compute_delays_by_month(Archive(spark, data_dir).counts())


def corrections_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, repeated and corrected readings per delivery, with the net vehicle change from corrections."""
    return deliveries.summarise_corrections(Archive(spark, data_dir).counts())


def dropped_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many count rows the fact load drops per authority code, and which dimension lookup fails."""
    archive = Archive(spark, data_dir)
    return audits.audit_dropped_counts(archive.counts(), archive.areas())


def reconcile_fact_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored fact table with its source by region and year."""
    archive = Archive(spark, data_dir)
    return audits.reconcile_with_source(
        archive.counts(), get_or_build_warehouse(archive)
    )


def warehouse_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored dimension for null, duplicate and unused keys, and the fact table for orphaned foreign keys."""
    return audits.key_checks(get_or_build_warehouse(Archive(spark, data_dir)))
