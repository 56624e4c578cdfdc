"""The command line: list and run jobs, query a warehouse, and compact its tables."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayspark import catalog
from stayspark.model.analytics import DAILY_PERFORMANCE, DAILY_SOURCES
from stayspark.plans.views import register_views
from stayspark.session import build_session
from stayspark.shared_folder import scratch_space
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    if options.command == "run" and options.job not in catalog.get_all_jobs():
        parser.error(f"there is no job {options.job}; the list command shows them all")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        options.action(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=40, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="stayspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    run_parser = subparsers.add_parser("run", parents=[output_parser], help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", help="the folder with the input tables that the warehouse lacks"
    )
    run_parser.add_argument(
        "--warehouse", help="the warehouse to read and write, by default a new one"
    )
    run_parser.add_argument(
        "--run-id", help="the name under which an end-to-end run can be resumed"
    )
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query tables by name with Spark SQL"
    )
    sql_parser.add_argument("query")
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="query the stored tables of a data folder")
    source_group.add_argument("--warehouse", help="query all tables of a warehouse")
    sql_parser.set_defaults(action=_run_query)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite tables that many commits have changed"
    )
    compact_parser.add_argument("tables", nargs="+", metavar="layer.table")
    compact_parser.add_argument("--warehouse", required=True)
    compact_parser.set_defaults(action=_compact_tables)
    return parser


def _list_jobs() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.get_jobs(area).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = catalog.get_all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    if not (options.data or options.warehouse):
        raise SystemExit("Name the input with --data, --warehouse or both")
    data_dir = options.data or _open_existing_warehouse(spark, options.warehouse).root
    if options.run_id:
        if "run_id" not in parameters:
            raise SystemExit(f"{options.job} takes no --run-id")
        job = partial(job, run_id=options.run_id)
    if "root" in parameters:
        root = Warehouse(spark, options.warehouse).root
        print(f"Warehouse: {root}")
        job = partial(job, root=root)
    elif options.warehouse:
        data_dir = [_open_existing_warehouse(spark, options.warehouse).root, data_dir]
    _write_or_show(job(spark, data_dir), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.data:
        register_views(spark, partial(read_table, spark, options.data))
    else:
        warehouse = _open_existing_warehouse(spark, options.warehouse)
        for name in warehouse.table_names():
            warehouse.read(name).createOrReplaceTempView(name.partition(".")[2])
        register_views(spark, warehouse.read)
        if warehouse.is_current(DAILY_PERFORMANCE, *DAILY_SOURCES):
            warehouse.read(DAILY_PERFORMANCE).createOrReplaceTempView(
                DAILY_PERFORMANCE.name
            )
    _write_or_show(spark.sql(options.query), options)


def _compact_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(spark, options.warehouse)
    for table in options.tables:
        warehouse.compact(table)


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    if not warehouse.table_names():
        raise SystemExit(f"There is no warehouse at {root}")
    return warehouse


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
