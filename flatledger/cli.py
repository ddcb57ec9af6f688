"""The command line: the daily load, the warehouse refresh, questions, and any job by name."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flatledger import settings
from flatledger.dashboard.selection import NO_FILTERS, Selection
from flatledger.dashboard.star import query_average_prices
from flatledger.jobs import JOB_PACKAGES, discover_all_jobs, discover_jobs
from flatledger.plans.continuous import ingest_arrivals
from flatledger.plans.daily import ingest_day
from flatledger.plans.refresh import refresh_warehouse
from flatledger.session import build_session
from flatledger.sources.lock import RunInProgress
from flatledger.warehouse.catalog import open_warehouse
from flatledger.warehouse.upkeep import FullRefreshNeeded


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command. A failure ends the process with a status other than 0."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatledger").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, FullRefreshNeeded, RunInProgress) as problem:
        raise SystemExit(f"flatledger: {problem}") from problem


def _ingest(options: Namespace) -> None:
    """Load the run day's downloads into the main table."""
    spark = _create_spark_session(options)
    target = options.target or options.data
    ingest_day(spark, options.data, target, settings.run_day(spark))


def _watch(options: Namespace) -> None:
    """Load downloads into the main table as they appear, each exactly once."""
    ingest_arrivals(
        _create_spark_session(options),
        options.data,
        options.target or options.data,
        options.every,
    )


def _refresh(options: Namespace) -> None:
    """Build the dimensions and the fact table from the main table."""
    spark = _create_spark_session(options)
    target = options.target or options.data
    refresh_warehouse(
        spark,
        options.source or target,
        target,
        settings.run_day(spark),
        lookup_dir=options.data,
        incremental=options.incremental,
        strict=options.strict,
    )


def _prices(options: Namespace) -> None:
    """Show average prices from the warehouse, by any of its columns."""
    tables = open_warehouse(_create_spark_session(options), options.data)
    _output_result(
        query_average_prices(tables, options.by, _build_filters(options)).orderBy(
            *options.by
        ),
        options,
    )


def _sql(options: Namespace) -> None:
    """Run a Spark SQL statement on the tables of the warehouse."""
    spark = _create_spark_session(options)
    open_warehouse(spark, options.data)
    _output_result(spark.sql(options.statement), options)


def _run(options: Namespace) -> None:
    """Run any job by name."""
    job = discover_all_jobs()[options.job]
    selection = _build_filters(options)
    offered = {
        "target": options.target,
        "strict": options.strict,
        "selection": selection if selection != NO_FILTERS else None,
    }
    given = {name: value for name, value in offered.items() if value}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"flatledger: {options.job} takes no {' or '.join(sorted(unknown))}"
        )
    _output_result(job(_create_spark_session(options), options.data, **given), options)


def _list(_: Namespace) -> None:
    """Name all jobs and say what each is for."""
    for package in JOB_PACKAGES:
        print(package)
        for name, job in discover_jobs(package).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _create_spark_session(options: Namespace) -> SparkSession:
    spark = build_session(options.master)
    run_day = (
        options.run_day or spark.conf.get(settings.RUN_DAY_KEY, None) or date.today()
    )
    spark.conf.set(settings.RUN_DAY_KEY, str(run_day))
    return spark


def _build_filters(options: Namespace) -> Selection:
    return Selection(
        tuple(options.years), tuple(options.flat_types), tuple(options.regions)
    )


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)


def _build_parser() -> ArgumentParser:
    common, target, selection, result = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument("--data", required=True, help="folder to read from")
    common.add_argument(
        "--run-day", type=date.fromisoformat, help="YYYY-MM-DD, by default today"
    )
    common.add_argument("--master", help="Spark master, if not given to spark-submit")
    target.add_argument(
        "--target", help="folder for the tables, if not the data folder"
    )
    selection.add_argument("--years", type=int, nargs="+", default=())
    selection.add_argument("--flat-types", nargs="+", default=())
    selection.add_argument("--regions", nargs="+", default=())
    result.add_argument("--output", help="new folder for the whole result, as Parquet")
    result.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = ArgumentParser(prog="flatledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    add(_ingest, common, target)

    watch = add(_watch, common, target)
    watch.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )

    refresh = add(_refresh, common, target)
    refresh.add_argument(
        "--source", help="folder with the main table, if not the target"
    )
    refresh.add_argument(
        "--incremental", action="store_true", help="add only the new sales"
    )

    prices = add(_prices, common, selection, result)
    prices.add_argument("--by", nargs="+", default=["flat_type"], metavar="COLUMN")

    add(_sql, common, result).add_argument("statement")

    run = add(_run, common, selection, result)
    run.add_argument("job", choices=discover_all_jobs(), metavar="job")
    run.add_argument("--target", help="folder for the tables that the job stores")

    for builds in (refresh, run):
        builds.add_argument(
            "--strict", action="store_true", help="stop at bad months, zero areas"
        )
    add(_list)
    return parser
