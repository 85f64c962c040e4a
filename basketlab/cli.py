"""Command-line interface for running jobs on basket files and analyses on Parquet tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlab.jobs import reports, states
from basketlab.plans import (
    basket_clusters,
    basket_tables,
    plant_patterns,
    sales_patterns,
    specimen_clusters,
    state_clusters,
    state_patterns,
    streams,
    vectors,
)
from basketlab.session import build_session

JOBS = (reports, states)
ANALYSES = (
    basket_tables,
    state_patterns,
    plant_patterns,
    sales_patterns,
    vectors,
    state_clusters,
    basket_clusters,
    specimen_clusters,
    streams,
)
OPTION_HELP = {
    "path": "basket file, folder or glob",
    "data_dir": "folder of Parquet tables",
    "output": "folder for what the job stores",
    "n": "number of rows to report",
    "support": "least share of baskets, from 0 to 1",
    "confidence": "least confidence of a rule, from 0 to 1",
    "k": "number of clusters",
    "seed": "random seed",
    "probes": "Parquet table or .csv file with plant and state",
    "pairs": "Parquet table or .csv file with state_a and state_b",
    "vectors": "Parquet table with state, block and vector",
    "state_list": "Parquet table or .csv file with pos and state",
}


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job and analysis modules, keyed by name."""
    return {
        name: function
        for module in JOBS + ANALYSES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and one option per parameter."""
    parser = argparse.ArgumentParser(prog="basketlab", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in commands().items():
        summary = inspect.getdoc(function).splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(function)
        )
        command.set_defaults(function=function)
        for parameter in _get_parameters(function):
            if parameter.annotation is not SparkSession:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=(
                        parameter.annotation
                        if parameter.annotation in (int, float)
                        else str
                    ),
                    required=parameter.default is parameter.empty,
                    help=OPTION_HELP[parameter.name],
                )
        command.add_argument(
            "--result", help="store the result in this new folder, as Parquet"
        )
        command.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result to Parquet or show the first rows."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.cores)
    arguments = (
        _resolve_argument(spark, options, param)
        for param in _get_parameters(options.function)
    )
    result = options.function(*arguments)
    if options.result is None:
        result.show(truncate=80)
    else:
        result.write.parquet(options.result)


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(options, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    is_csv = value.endswith(".csv")
    return spark.read.csv(value, header=True) if is_csv else spark.read.parquet(value)
