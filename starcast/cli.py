"""Command-line interface: ``python -m starcast`` or ``spark-submit starcast/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starcast.models.boosting import COMPACT_MODELS, FULL_MODELS, with_min_leaf_rows
from starcast.plans import (
    baselines,
    coverage,
    delivery,
    experiments,
    feature_reports,
    loading,
    matrices,
    merging,
    predictors,
    rating_reports,
    serving,
    similarity,
)
from starcast.session import build_session
from starcast.streaming import feed, profiles, scoring

Job = Callable[..., DataFrame]

JOB_MODULES = (
    delivery,
    loading,
    merging,
    coverage,
    matrices,
    feature_reports,
    rating_reports,
    baselines,
    similarity,
    predictors,
    serving,
    experiments,
    feed,
    profiles,
    scoring,
)

_OPTION_TYPES = {"int": int, "float": float, "str | None": str}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _rename(option: str) -> tuple[str, str]:
    key, field_name = option.rsplit("=", 1)
    return key, field_name


def _add_naming_options(parser: argparse.ArgumentParser) -> None:
    """Add a command-line option for each field of ``delivery.Naming``."""
    for entity in ("ratings", "users", "businesses"):
        parser.add_argument(
            f"--{entity}-file", help=f"the path of the {entity}, if not the usual one"
        )
    for entity in ("user", "business"):
        parser.add_argument(
            f"--{entity}-field",
            dest=f"{entity}_fields",
            action="append",
            default=[],
            type=_rename,
            metavar="KEY=FIELD",
            help=f"read a {entity} field from another key; may be given several times",
        )


def _pop_naming_options(options: dict) -> delivery.Naming:
    values = (options.pop(field.name) for field in fields(delivery.Naming))
    return delivery.Naming(
        *(dict(value) if isinstance(value, list) else value for value in values)
    )


def add_job_command(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    """Register a job as a subcommand, with an option for each parameter of a supported type."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    job_parser = subparsers.add_parser(name, help=summary, description=description)
    job_parser.add_argument("data_dir", help="the folder with the input tables")
    job_parser.add_argument(
        "--result", help="a new folder to store the result in, as Parquet"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation == "bool":
            job_parser.add_argument(flag, action="store_true")
        elif parameter.annotation == "Naming":
            _add_naming_options(job_parser)
        elif option_type := _OPTION_TYPES.get(parameter.annotation):
            job_parser.add_argument(flag, type=option_type, default=parameter.default)
    job_parser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with the ``predict`` and ``similar`` subcommands, plus one per job."""
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict star ratings on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    predict = subparsers.add_parser(
        "predict", help="Predict the stars of every pair in a file."
    )
    predict.add_argument(
        "data_dir", help="holds ratings.csv, user.json and business.json"
    )
    predict.add_argument("pairs_file")
    predict.add_argument("output_dir")
    predict.add_argument(
        "--compact",
        dest="models",
        action="store_const",
        const=COMPACT_MODELS,
        default=FULL_MODELS,
        help="train two small models instead of the full-size ones",
    )
    predict.add_argument(
        "--training-ranges",
        action="store_true",
        help="scale the pairs by the training ranges instead of their own",
    )
    predict.add_argument(
        "--min-leaf-rows",
        type=int,
        help="the fewest ratings in a leaf; some hundred predict better on little data",
    )
    _add_naming_options(predict)
    predict.set_defaults(job=delivery.predict_ratings)

    similar = subparsers.add_parser(
        "similar", help="Find the similar businesses in a ratings file."
    )
    similar.add_argument("ratings_file")
    similar.add_argument("output_dir")
    similar.set_defaults(job=similarity.export_similar_businesses)

    for name, job in discover_jobs().items():
        add_job_command(subparsers, name, job)
    return parser


def run_command(args: argparse.Namespace, spark: SparkSession | None) -> None:
    """Run a parsed command and either write its result as Parquet or show it."""
    options = dict(vars(args))
    job, master, result_path = (
        options.pop(name, None) for name in ("job", "master", "result")
    )
    if "user_fields" in options:
        options["naming"] = _pop_naming_options(options)
    if min_leaf_rows := options.pop("min_leaf_rows", None):
        options["models"] = with_min_leaf_rows(options["models"], min_leaf_rows)
    result_df = job(spark or build_session(master), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_command(build_parser().parse_args(argv), spark)
