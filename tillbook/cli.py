"""Command-line interface. The Spark master and configuration come from the environment or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.files import HadoopFileSystem
from tillbook.jobs import export, follow_up
from tillbook.period import DEFAULT_PERIOD, Period, end_time
from tillbook.plans import inputs
from tillbook.plans.catalog import all_queries
from tillbook.schemas import REPORTS
from tillbook.sinks.report_folder import FORMAT_OPTIONS, ReportFolder
from tillbook.sources.pages import read_landed_pages
from tillbook.sources.tables import output_names, read_table, get_store_names

# Distinct from exit codes 1 (unhandled Python exception) and 2 (argparse usage error).
EXIT_STORES_REJECTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Order analytics for online stores, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, add_arguments in (
        ("export", _export, _add_export_arguments),
        ("locate", _locate, _add_folder_arguments),
        ("compare", _compare, _add_compare_arguments),
        ("run", _run, _add_run_arguments),
        ("list", _list, None),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, refuse=subparser.error)
        if add_arguments:
            add_arguments(subparser)
    arguments = parser.parse_args(argv)
    return arguments.command(arguments)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tillbook").getOrCreate()


def _add_period_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=DEFAULT_PERIOD.start,
        help="local, inclusive",
    )
    options.add_argument(
        "--end", type=end_time, default=DEFAULT_PERIOD.end, help="local, inclusive"
    )
    options.add_argument(
        "--zone", default=DEFAULT_PERIOD.zone, help="IANA zone (default: %(default)s)"
    )


def _parse_period(arguments: argparse.Namespace) -> Period:
    try:
        return Period(arguments.start, arguments.end, arguments.zone)
    except ValueError as error:
        return arguments.refuse(str(error))


def _add_folder_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", required=True, help="the folder of the published reports"
    )


def _add_export_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--input",
        required=True,
        help="the folder of the input tables, or of store=<name>/ pages",
    )
    options.add_argument(
        "--source",
        choices=["order_pages", "order_docs", "page-lines", "page-files"],
        default="order_pages",
        help="an input table, or landed JSON with one page per line or per file (default: %(default)s)",
    )
    _add_folder_arguments(options)
    options.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        help="default: that of earlier exports, or parquet",
    )
    options.add_argument(
        "--stores",
        nargs="+",
        help="default: the stores table, or all stores with landed pages",
    )
    _add_period_arguments(options)
    options.add_argument(
        "--strict",
        action="store_true",
        help="with order_docs, refuse stores with invalid documents",
    )
    options.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty pages aside and refuse no store",
    )
    options.add_argument(
        "--name",
        help="resume the export of this name, skipping the stores that it finished",
    )
    options.add_argument(
        "--wave-starts",
        nargs="+",
        default=(),
        metavar="STORE",
        help="publish in several waves",
    )


def _export(arguments: argparse.Namespace) -> int:
    """Publish five reports per store. The exit status is 3 if a store was rejected."""
    if arguments.quarantine and arguments.source == "order_docs":
        arguments.refuse(
            "--quarantine applies to pages; invalid order_docs are counted and left out"
        )
    if arguments.quarantine and arguments.strict:
        arguments.refuse("--quarantine and --strict exclude each other")
    period = _parse_period(arguments)
    spark = _get_spark_session()
    input_df, store_output_names = _load_export_input(spark, arguments)
    config = export.ExportConfig(
        arguments.stores or list(store_output_names),
        period,
        arguments.name,
        arguments.wave_starts,
        store_output_names,
    )
    folder = ReportFolder(spark, arguments.output, arguments.format)
    if arguments.source == "order_docs":
        result = export.export_documents(input_df, folder, config, arguments.strict)
    elif arguments.quarantine:
        result = export.export_with_quarantine(input_df, folder, config)
    else:
        result = export.export_download(input_df, folder, config)
    print(json.dumps(asdict(result)))
    return EXIT_STORES_REJECTED if result.failed else 0


def _load_export_input(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[DataFrame, dict[str, str]]:
    """Return the input DataFrame and each known store's output name. Landed pages fall back to the store name."""
    if arguments.source.startswith("page-"):
        pages_df = read_landed_pages(
            spark, arguments.input, page_per_file=arguments.source == "page-files"
        )
        return pages_df, {
            store: store for store in arguments.stores or get_store_names(pages_df)
        }
    return read_table(spark, arguments.input, arguments.source), output_names(
        inputs.stores(spark, arguments.input)
    )


def _add_compare_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument("earlier", help="a folder of published reports")
    options.add_argument("later", help="another one")
    options.add_argument(
        "--output",
        required=True,
        help="a new folder for the differing rows and their summary",
    )


def _compare(arguments: argparse.Namespace) -> int:
    """List the report rows that differ between two published exports."""
    folders = [
        ReportFolder(_get_spark_session(), path)
        for path in (arguments.earlier, arguments.later)
    ]
    for folder in folders:
        if not folder.published():
            arguments.refuse(f"nothing has been published to {folder.path}")
    follow_up.compare_exports(*folders, arguments.output).write.parquet(
        f"{arguments.output}/changes"
    )
    return 0


def _locate(arguments: argparse.Namespace) -> int:
    """Print the current output directory for each store and report."""
    folder = ReportFolder(_get_spark_session(), arguments.output)
    if not folder.newest_commit():
        arguments.refuse(f"nothing has been published to {arguments.output}")
    for report in REPORTS:
        for store, location in folder.locations(report).items():
            print(store, report, location, sep="\t")
    return 0


def _add_run_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument("query", help="a name from 'tillbook list'")
    options.add_argument(
        "--input", required=True, help="the folder of the input tables"
    )
    options.add_argument(
        "--output",
        help="a new folder for the result and any tables that the query keeps",
    )
    _add_period_arguments(options)


def _run(arguments: argparse.Namespace) -> int:
    """Run a built-in query and write its result or show its first rows."""
    query = all_queries().get(arguments.query) or arguments.refuse(
        f"no query is named {arguments.query!r}"
    )
    accepts_output = "output" in inspect.signature(query).parameters
    period = _parse_period(arguments)
    spark = _get_spark_session()
    if arguments.output and HadoopFileSystem(spark, arguments.output).names_in(
        arguments.output
    ):
        arguments.refuse(f"{arguments.output} is not empty")
    with inputs.override_reporting_period(spark, period):
        result_df = query(
            spark,
            arguments.input,
            **({"output": arguments.output} if accepts_output else {}),
        )
    if arguments.output:
        result_df.write.parquet(f"{arguments.output}/result")
    else:
        result_df.show(truncate=False)
    return 0


def _list(_: argparse.Namespace) -> int:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0
