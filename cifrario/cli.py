"""The command line: list, query, run, ingest, batch and stream."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from cifrario.operators.reshape import stack
from cifrario.plans import batch, registry
from cifrario.plans.budget.folder import report_downloads, sync_reports
from cifrario.plans.budget.reports import DOWNLOAD_TYPE as BUDGET_REPORT
from cifrario.plans.departments.bucketed import DEFAULT_BUCKETS
from cifrario.plans.intake.workbook_folder import load_workbook_folder
from cifrario.plans.job import Outcome, run_job
from cifrario.plans.prices.inflation import EnteredRates
from cifrario.plans.prices.release import read_stored_prices
from cifrario.runtime import staging_scope
from cifrario.session import build_session
from cifrario.sinks.store import Store
from cifrario.sinks.warehouse import Warehouse
from cifrario.sources.downloads import read_text_reports
from cifrario.sources.inputs import Inputs
from cifrario.streaming import arrivals, fuel, jobs, news, quotes

# The table whose rows each stream takes in.
STREAMS = {
    "quotes": "lecturas",
    "fuel": "ventas_combustible",
    "jobs": "dp_empleo",
    "news": "descargas",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    return arguments.command(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cifrario", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__[1:], help=function.__doc__, parents=shared
        )
        added.set_defaults(command=function)
        return added

    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--data", help="folder with the input tables, as Parquet or CSV"
    )
    reading.add_argument("--master", help="Spark master, such as local[8]")
    writing = argparse.ArgumentParser(add_help=False, parents=[reading])
    writing.add_argument("--store", required=True, help="folder of the stored tables")
    writing.add_argument(
        "--database", help="offer the stored tables to SQL in this database"
    )
    loading = argparse.ArgumentParser(add_help=False, parents=[writing])
    loading.add_argument(
        "--from-database", help="catalog database with input tables or views"
    )
    loading.add_argument(
        "--workbooks", help="folder of <kind>/*.xlsx to read instead of celdas"
    )
    loading.add_argument("--reports", help="folder of text and PDF budget reports")

    command(_list)
    query = command(_query, reading)
    query.add_argument("name", choices=registry.discover_queries(), metavar="QUERY")
    query.add_argument("--out", help="write the result to this new Parquet folder")
    query.add_argument(
        "--rows", type=int, default=20, help="rows to print without --out"
    )
    run = command(_run, loading)
    run.add_argument("names", nargs="+", choices=registry.jobs(), metavar="JOB")
    run.add_argument(
        "--repair", action="store_true", help="reload all baskets, grown or not"
    )
    run.add_argument(
        "--set-aside",
        action="store_true",
        help="load panels without their rows of unknown codes",
    )
    run.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="of the bucketed panel"
    )
    run.add_argument(
        "--rates",
        action="append",
        default=[],
        type=_entered_rates,
        metavar="SOURCE:YYYY-MM:RATE,...",
        help="monthly rates in percent, from that month on, in place of a stored inflation source",
    )
    run.add_argument(
        "--released-prices",
        type=int,
        metavar="WORKBOOK",
        help="use the indices that publish_prices stored from this workbook as ipc_valores",
    )
    ingest = command(_ingest, writing)
    ingest.add_argument("name", choices=registry.discover_folder_jobs(), metavar="JOB")
    ingest.add_argument("folder", help="folder of the published files")
    ingest.add_argument(
        "--encoding", default="UTF-8", help="of text files, such as windows-1252"
    )
    command(_batch, loading).add_argument(
        "--run-id",
        default=str(datetime.date.today()),
        help="reuse it to resume; default: today",
    )
    stream = command(_stream, writing)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    """name all jobs and queries"""
    listed = {
        "Jobs": registry.jobs(),
        "Jobs to ingest a folder": registry.discover_folder_jobs(),
        "Queries": registry.discover_queries(),
    }
    for title, functions in listed.items():
        print(f"{title}:")
        for name, function in sorted(functions.items()):
            print(f"  {name:36} {registry.get_summary(function)}")


def _query(arguments: argparse.Namespace) -> None:
    """compute a query and print or save its result"""
    result = registry.discover_queries()[arguments.name](
        build_session(arguments.master), arguments.data
    )
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show(arguments.rows, truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    """run jobs against the store, printing a JSON line for each"""
    inputs, store = _open_inputs_and_store(build_session(arguments.master), arguments)
    options = {
        name: getattr(arguments, name) for name in ("repair", "set_aside", "buckets")
    }
    options["entered"] = dict(arguments.rates)
    for name in arguments.names:
        if arguments.released_prices is not None:
            inputs = inputs.replacing(
                ipc_valores=read_stored_prices(store, arguments.released_prices)
            )
        job = _bind_supported_options(registry.jobs()[name], **options)
        with staging_scope():
            _print_outcome(name, run_job(job, inputs, store, name))
    _report_malformed_lines(inputs, store)


def _ingest(arguments: argparse.Namespace) -> None:
    """load a folder of files as they were published, printing a JSON line"""
    store = _store(build_session(arguments.master), arguments)
    job = _bind_supported_options(
        registry.discover_folder_jobs()[arguments.name], encoding=arguments.encoding
    )
    _print_outcome(arguments.name, job(arguments.folder, store))


def _batch(arguments: argparse.Namespace) -> int:
    """run the regular load jobs in order; the exit status is 1 if any failed"""
    inputs, store = _open_inputs_and_store(build_session(arguments.master), arguments)
    log = batch.run_batch(inputs, store, arguments.run_id)
    _report_malformed_lines(inputs, store)
    log.orderBy("orden").show(len(batch.REGULAR_JOBS), truncate=False)
    return 0 if log.filter(col("estado") == batch.FAILED).isEmpty() else 1


def _stream(arguments: argparse.Namespace) -> None:
    """bring a table up to date with the files that have arrived"""
    spark = build_session(arguments.master)
    store = _store(spark, arguments)
    rows = arrivals.read_parquet_stream(
        spark, arguments.arrivals, STREAMS[arguments.name]
    )
    match arguments.name:
        case "quotes":
            queries = quotes.start_daily_ranges_stream(rows, store, arguments.every)
        case "fuel":
            catalog = Inputs(spark, arguments.data).catalog
            queries = fuel.start_fuel_totals_stream(
                rows, catalog, store, arguments.every
            )
        case "jobs":
            queries = jobs.start_job_totals_stream(rows, store, arguments.every)
        case "news":
            queries = news.start_news_stream(rows, store, arguments.every)
    arrivals.await_all(queries)


def _bind_supported_options(
    job: Callable[..., Outcome], **options
) -> Callable[..., Outcome]:
    """`job` with those of the `options` that it takes."""
    taken = options.keys() & inspect.signature(job).parameters.keys()
    return partial(job, **{name: options[name] for name in taken})


def _entered_rates(text: str) -> tuple[str, EnteredRates]:
    source, month, rates = text.split(":")
    start = datetime.date.fromisoformat(f"{month}-01")
    return source, EnteredRates(start, [float(rate) for rate in rates.split(",")])


def _open_inputs_and_store(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[Inputs, Store]:
    """The inputs and the store. New raw files are decoded, and damaged ones reported."""
    inputs = Inputs(spark, arguments.data)
    store = _store(spark, arguments)
    if arguments.from_database:
        inputs = Inputs.of_database(spark, arguments.from_database, arguments.data)
    if arguments.workbooks:
        inputs = inputs.replacing(
            celdas=load_workbook_folder(arguments.workbooks, store).result
        )
    if arguments.reports:
        pages = report_downloads(sync_reports(arguments.reports, store).rows)
        texts = read_text_reports(spark, arguments.reports, BUDGET_REPORT)
        inputs = inputs.replacing(descargas=stack([texts, pages]))
    return inputs, store


def _store(spark: SparkSession, arguments: argparse.Namespace) -> Store:
    if arguments.database:
        return Warehouse(spark, arguments.store, arguments.database)
    return Store(spark, arguments.store)


def _report_malformed_lines(inputs: Inputs, store: Store) -> None:
    for name, lines in inputs.faulty_lines().items():
        report = store.report(f"{name}_lineas_invalidas", lines)
        if report.rows:
            logging.warning(
                "%s has %d faulty lines; see %s.", name, report.rows, report.table.name
            )


def _print_outcome(name: str, outcome: Outcome) -> None:
    report = {
        "job": name,
        "loaded": outcome.loaded,
        "bulletin_due": outcome.bulletin_due,
        "rows_written": outcome.rows_written,
    }
    print(json.dumps({**report, **outcome.counts}))
