"""Apply a text operator to the tables of a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stayspark.llm import jobs
from stayspark.session import build_session
from stayspark.shared_folder import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser(prog="stayspark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
