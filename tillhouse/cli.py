"""The command line: run a job or a stream, query the tables in SQL, or maintain a warehouse."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import JOBS, STREAMS
from tillhouse.model import TABLES, Table
from tillhouse.plans.inserts import insert_rows
from tillhouse.plans.loads import recover_orphan_fees
from tillhouse.plans.retries import retry_fees, retry_payments
from tillhouse.runtime.scratch import temporary_steps
from tillhouse.runtime.session import build_session
from tillhouse.sources.lookups import LOOKUPS, find
from tillhouse.sources.tables import register_views
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with temporary_steps(spark):
        options.command(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("folder", help="an export or a warehouse")
    io_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of previewing it",
    )

    run_parser = subparsers.add_parser("run", help="run a job; `run --help` lists them")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        job_parser = job_subparsers.add_parser(
            name, parents=[io_parser], help=summary, description=inspect.getdoc(job)
        )
        job_params = list(inspect.signature(job).parameters.values())[2:]
        for param in job_params:
            arg_type = str if param.default is None else type(param.default)
            flag = f"--{param.name.replace('_', '-')}"
            job_parser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )
        job_parser.set_defaults(
            command=_run_job, job=job, settings=[param.name for param in job_params]
        )

    sql_parser = subparsers.add_parser(
        "sql", parents=[io_parser], help="run Spark SQL with every table as a view"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    stream_parser = subparsers.add_parser(
        "stream", help="apply what lands in a folder to a warehouse"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("landing_dir")
    stream_parser.add_argument("warehouse_dir")
    stream_parser.add_argument(
        "--every",
        help="keep polling at this interval, such as '5 minutes', instead of stopping",
    )
    stream_parser.set_defaults(command=_run_stream)

    insert_parser = subparsers.add_parser(
        "insert", help="add rows to a table, all or none, with its constraints enforced"
    )
    insert_parser.add_argument("warehouse_dir")
    insert_parser.add_argument("table", choices=TABLES)
    insert_parser.add_argument(
        "rows",
        help="a Parquet file or folder; ids and defaulted columns may be left out",
    )
    insert_parser.set_defaults(command=_run_insert)

    retry_parser = subparsers.add_parser(
        "retry",
        help="apply the late, quarantined and parentless changes that now can be",
    )
    retry_parser.add_argument("warehouse_dir")
    retry_parser.set_defaults(command=_run_retry)

    lookup_parser = subparsers.add_parser(
        "find", parents=[io_parser], help="look payments or fees up in a warehouse"
    )
    lookup_parser.add_argument("lookup", choices=LOOKUPS)
    lookup_parser.add_argument(
        "keys",
        help="a query for the keys, such as 'SELECT 7 AS merchant_id, 20250630 AS date_id'",
    )
    lookup_parser.set_defaults(command=_run_lookup)

    cleanup_parser = subparsers.add_parser(
        "tidy", help="list the files that are no longer needed"
    )
    cleanup_parser.add_argument("warehouse_dir")
    cleanup_parser.add_argument(
        "--rewrite",
        nargs="*",
        default=[],
        metavar="TABLE",
        help="first gather their small files",
    )
    cleanup_parser.set_defaults(command=_run_cleanup)
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {name: getattr(options, name) for name in options.settings}
    _write_or_show(options.job(spark, options.folder, **job_kwargs), options.output)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_views(spark, options.folder)
    _write_or_show(spark.sql(options.statement), options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    landing = LandingZone(options.landing_dir)
    STREAMS[options.name].start(
        spark, landing, options.warehouse_dir, options.every
    ).awaitTermination()


def _run_insert(spark: SparkSession, options: argparse.Namespace) -> None:
    input_df = spark.read.parquet(options.rows)
    insert_rows(
        Warehouse(spark, options.warehouse_dir), TABLES[options.table], input_df
    ).show(truncate=False)


def _run_retry(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse_dir)
    retry_payments(warehouse).groupBy("outcome").count().show()
    print(
        f"{retry_fees(warehouse).count() + recover_orphan_fees(warehouse).count()} fees changed"
    )


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        find(Warehouse(spark, options.folder), options.lookup, spark.sql(options.keys)),
        options.output,
    )


def _run_cleanup(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse_dir)
    for table in (TABLES.get(name) or Table(name) for name in options.rewrite):
        warehouse.rewrite(table)
        warehouse.publish()
    for path in warehouse.unused_files():
        print(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
