"""Command-line interface, with subcommands for scheduled jobs and ad hoc analysis."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import catalog
from starmart.plans.analyses import star
from starmart.plans.analyses.standard import ANALYSES
from starmart.plans.incremental import jobs as incremental
from starmart.plans.incremental.totals import reload_month
from starmart.plans.incremental.warehouse import WarehouseUpdates
from starmart.plans.quality.audits import key_checks
from starmart.plans.quality.landing import ValidatedSourceFolder, check_files
from starmart.plans.warehouse import build
from starmart.plans.warehouse.fact import FACT_MEASURES
from starmart.plans.warehouse.store import TABLES, ExternalTables, StarSchema, Warehouse
from starmart.session import get_spark_session
from starmart.sources.archive import SCHEMAS, Archive
from starmart.sources.areas import build_area_hierarchy
from starmart.sources.folder import SourceFolder
from starmart.sources.landing import read_landing_folder
from starmart.storage.scratch import materialize
from starmart.storage.table import BY_MONTH, TableNotFoundError, Table, folders_by
from starmart.streaming import feeds, jobs
from starmart.streaming.sinks import run_available_now

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


class WarehouseValidationError(RuntimeError):
    """Raised when the warehouse fails an integrity check."""


def _open_source_folder(spark: SparkSession, args: argparse.Namespace) -> SourceFolder:
    if args.checked:
        return ValidatedSourceFolder(spark, args.source, checked_location=args.checked)
    return SourceFolder(spark, args.source, args.multiline)


def _open_star_schema(spark: SparkSession, args: argparse.Namespace) -> StarSchema:
    return (
        ExternalTables(spark, args.warehouse, args.plain)
        if args.plain
        else Warehouse(spark, args.warehouse)
    )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from source files, or finish a build that stopped."""
    warehouse = Warehouse(spark, args.warehouse, args.format, args.calendar)
    if args.resume:
        return build.summarise_resumed_build(
            warehouse, build.resume(_open_source_folder(spark, args), warehouse)
        )
    build.build(_open_source_folder(spark, args), warehouse)
    return build.summarise_tables(warehouse)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one table of the warehouse from source files."""
    return build.load(
        _open_source_folder(spark, args),
        Warehouse(spark, args.warehouse, args.format, args.calendar),
        args.table,
    )


def _run_check_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the name, header and lines of every file in a landing folder."""
    return check_files(read_landing_folder(spark, args.landing)).orderBy("file_name")


def _run_check_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the keys of the warehouse; fails if a fact row refers to a missing dimension row."""
    report_df = materialize(key_checks(_open_star_schema(spark, args)), "key-checks")
    _deliver(report_df, args)
    if not report_df.filter(F.col("orphan_facts") > 0).isEmpty():
        raise WarehouseValidationError(
            "fact rows refer to missing dimension rows; load the fact table again"
        )


def _run_analysis(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the three standard analyses."""
    analysis = ANALYSES[args.name]
    warehouse = _open_star_schema(spark, args)
    if args.chart:
        return analysis.chart(warehouse, args.period).orderBy("region_name", "series")
    if args.as_found:
        return analysis.in_order(analysis.as_found(warehouse, args.period).whole())
    return analysis.in_order(analysis.table(warehouse, args.period))


def _run_pivot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Total any measure with one attribute as rows and another as columns."""
    pivot_table = star.analyse(
        _open_star_schema(spark, args),
        args.measure,
        args.rows,
        args.columns,
        dict(args.where),
    )
    return pivot_table.whole().orderBy(args.rows)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the six tables of the warehouse."""
    _open_star_schema(spark, args).publish_views()
    return spark.sql(args.statement)


def _run_list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a merged or streamed table that nothing refers to any more."""
    for folder in Table(spark, args.location).unused_folders():
        print(folder)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the many small files of a streamed or merged table as few large ones."""
    Table(spark, args.location).compact()


def _run_apply(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply one day's delivery from the archive to a stored table."""
    return incremental.JOBS[args.job](
        Archive(spark, args.archive), args.day, args.location, args.calendar
    )


def _run_update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the warehouse up to date with the archive's new deliveries, and list the fact rows that changed."""
    archive = Archive(spark, args.archive)
    updates = WarehouseUpdates(Warehouse(spark, args.warehouse), args.state)
    if args.built_before:
        updates.adopt(*archive.deliveries(F.col("delivered_on") < args.built_before))
    return updates.apply(*archive.deliveries(F.col("delivered_on") <= args.through))


def _run_reload_month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one month of daily totals again from all deliveries in the archive."""
    table = Table(spark, args.location, BY_MONTH)
    reload_month(table, Archive(spark, args.archive).counts(), args.year, args.month)
    return table.read([(args.year, args.month)])


def _read_input_stream(
    spark: SparkSession, feed: str, input_dir: str, is_parquet: bool
) -> DataFrame:
    if is_parquet:
        return feeds.read_inbox(spark, input_dir, SCHEMAS[feed], "parquet")
    return (
        feeds.read_count_stream(spark, input_dir)
        if feed == jobs.COUNTS
        else feeds.read_weather_stream(spark, input_dir)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a table up to date with the files that have arrived, or keep it so."""
    job = jobs.JOBS[args.job]
    input_dirs = {jobs.COUNTS: args.counts, jobs.LINES: args.weather}
    if missing_feeds := [feed for feed in job.feeds if not input_dirs[feed]]:
        raise ValueError(
            f"{args.job} needs an inbox of {' and of '.join(missing_feeds)}"
        )
    areas = None
    if job.needs_areas:
        if not args.source:
            raise ValueError(
                f"{args.job} needs --source, the folder with the code lists"
            )
        reference_data = SourceFolder(spark, args.source)
        areas = build_area_hierarchy(
            reference_data.authorities(), reference_data.regions()
        )
    table = job.table(spark, args.location, args.calendar)
    streams = [
        _read_input_stream(spark, feed, input_dirs[feed], args.parquet)
        for feed in job.feeds
    ]
    writer = job.writer(table, areas, *streams)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
    return job.result(table)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on an archive folder."""
    query = catalog.get_all_queries().get(args.name)
    if query is None:
        raise ValueError(f"unknown query {args.name!r}; 'starmart queries' lists them")
    defaults = catalog.get_query_parameters(query)
    if unknown_params := [name for name, _ in args.set if name not in defaults]:
        raise ValueError(
            f"{args.name} has no parameter {unknown_params[0]!r}; it has: {', '.join(defaults) or 'none'}"
        )
    converters = {int: int, float: float, date: date.fromisoformat}
    query_kwargs = {
        name: converters.get(type(defaults[name]), str)(text) for name, text in args.set
    }
    return query(spark, args.archive, **query_kwargs)


def _format_query_list() -> str:
    lines = []
    for name, query in catalog.get_all_queries().items():
        parameters = "".join(
            f" [{key}={value or '…'}]"
            for key, value in catalog.get_query_parameters(query).items()
        )
        lines += [name + parameters, f"    {inspect.getdoc(query).splitlines()[0]}"]
    return "\n".join(lines)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starmart", description="A warehouse for road traffic counts and weather."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "queries", help="List the named queries and their parameters."
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="how many rows to print"
    )
    output_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new Parquet folder instead",
    )
    partition_parser = argparse.ArgumentParser(add_help=False)
    calendar_kwargs = {"type": folders_by, "default": "month", "metavar": "month|year"}
    partition_parser.add_argument(
        "--calendar",
        help="what a new table gets a folder for; by default each month",
        **calendar_kwargs,
    )
    source_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser, partition_parser]
    )
    source_parser.add_argument(
        "source", help="the folder with the CSV files and weather.txt"
    )
    source_parser.add_argument(
        "--format",
        default="parquet",
        help="of the tables, such as parquet, orc or delta",
    )
    read_mode_group = source_parser.add_mutually_exclusive_group()
    read_mode_group.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted values"
    )
    read_mode_group.add_argument(
        "--checked",
        metavar="FOLDER",
        help="check count files first, and keep the quarantine here",
    )

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="where the warehouse is kept")
    tables_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser, warehouse_parser]
    )
    tables_parser.add_argument(
        "--plain",
        metavar="FORMAT",
        help="read tables that another loader wrote in this format",
    )
    archive_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    archive_parser.add_argument("archive", help="the folder with the Parquet tables")
    location_parser = argparse.ArgumentParser(add_help=False)
    location_parser.add_argument("location", help="where the table is kept")
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    add_command("build", _run_build, source_parser, warehouse_parser).add_argument(
        "--resume", action="store_true", help="keep finished tables"
    )
    add_command("load", _run_load, source_parser, warehouse_parser).add_argument(
        "table", choices=TABLES
    )
    add_command("check-files", _run_check_files, output_parser).add_argument(
        "landing", help="the folder of landed files"
    )
    add_command("check-keys", _run_check_keys, tables_parser)
    add_command("sql", _run_sql, tables_parser).add_argument("statement")
    add_command("unused", _run_list_unused, location_parser)
    add_command("compact", _run_compact, location_parser)

    command = add_command("analysis", _run_analysis, tables_parser)
    command.add_argument("name", choices=ANALYSES)
    command.add_argument(
        "--period", help="a month such as 2006-4, or an hour for the direction analysis"
    )
    layout_group = command.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--chart", action="store_true", help="total each series per region"
    )
    layout_group.add_argument(
        "--as-found",
        action="store_true",
        help="give every series in the data its own column",
    )

    command = add_command("pivot", _run_pivot, tables_parser)
    command.add_argument("--measure", choices=FACT_MEASURES, default="sum_all_vehicles")
    command.add_argument("--rows", choices=star.ATTRIBUTES, required=True)
    command.add_argument("--columns", choices=star.ATTRIBUTES, required=True)
    command.add_argument(
        "--where", help="keep only this value of an attribute", **assignment_kwargs
    )

    command = add_command(
        "apply", _run_apply, archive_parser, location_parser, partition_parser
    )
    command.add_argument("job", choices=incremental.JOBS)
    command.add_argument(
        "day",
        type=date.fromisoformat,
        help="the day of the delivery, such as 2014-01-10",
    )

    command = add_command("update", _run_update, archive_parser, warehouse_parser)
    command.add_argument(
        "state",
        help="where the updates keep their exact sums and their list of changes",
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "DAY"}
    command.add_argument(
        "--built-before",
        help="for the first update: the build had the deliveries before this",
        **date_kwargs,
    )
    command.add_argument(
        "--through",
        default=date.max,
        help="leave out deliveries after this day",
        **date_kwargs,
    )

    command = add_command(
        "reload-month", _run_reload_month, archive_parser, location_parser
    )
    command.add_argument("year", type=int)
    command.add_argument("month", type=int, choices=range(1, 13))

    command = add_command("stream", _run_stream, output_parser, partition_parser)
    command.add_argument("job", choices=jobs.JOBS)
    command.add_argument(
        "location", help="where the job keeps its table and its progress"
    )
    command.add_argument(
        "--counts", metavar="INBOX", help="the folder in which count files arrive"
    )
    command.add_argument(
        "--weather", metavar="INBOX", help="the folder in which weather lines arrive"
    )
    command.add_argument(
        "--parquet",
        action="store_true",
        help="read Parquet files instead of CSV and text",
    )
    command.add_argument(
        "--source",
        metavar="FOLDER",
        help="the folder with the authority and region lists",
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every so often: '5 minutes'",
    )

    command = add_command("query", _run_query, output_parser)
    command.add_argument("name")
    command.add_argument("archive", help="the folder with the Parquet tables")
    command.add_argument(
        "--set", help="give a parameter of the query a value", **assignment_kwargs
    )
    return parser


def _deliver(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
        for field in df.schema:
            if "label" in field.metadata:
                print(f"{field.name}: {field.metadata['label']!r}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Exit with status 1 on a validation failure, or 2 on a usage or input error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        print(_format_query_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        result_df = args.run(get_spark_session(f"starmart {args.command}"), args)
    except WarehouseValidationError as validation_error:
        parser.exit(1, f"starmart: {validation_error}\n")
    except (TableNotFoundError, ValueError, FileExistsError) as usage_error:
        parser.exit(2, f"starmart: {usage_error}\n")
    if result_df is not None:
        _deliver(result_df, args)
    return 0
