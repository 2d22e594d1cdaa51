"""Run a built-in corpus job: ``python -m mastwatch.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mastwatch.llm.queries import JOBS
from mastwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="mastwatch.llm", description="Jobs on text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.job(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
