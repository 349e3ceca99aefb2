"""Command-line interface for the corpus jobs: ``python -m starcast.llm JOB DATA_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starcast import cli
from starcast.llm import jobs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected corpus job."""
    parser = argparse.ArgumentParser(
        prog="starcast.llm", description="Prepare a text corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in cli.discover_jobs([jobs]).items():
        cli.add_job_command(subparsers, name, job)
    cli.run_command(parser.parse_args(argv), spark)


if __name__ == "__main__":
    main()
