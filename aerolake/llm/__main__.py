"""Run a built-in corpus job on a data directory without modifying the input."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from aerolake.catalog import get_module_jobs, get_docstring_summary
from aerolake.llm import jobs
from aerolake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Cluster configuration comes from ``spark-submit``."""
    parser = ArgumentParser(prog="aerolake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_module_jobs(jobs).items():
        subparser = subparsers.add_parser(
            name,
            help=get_docstring_summary(job),
            description=get_docstring_summary(job),
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder with the tables, each named <table>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"aerolake {args.job.__name__}"
    )
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
