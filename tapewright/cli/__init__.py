"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapewright.cli import batch_jobs, stream_jobs, tools
from tapewright.session import build_session
from tapewright.sources.files import require_no_path_overlap
from tapewright.sources.tables import SCHEMAS, table_path

# Names of the CLI arguments that hold paths.
_INPUT_PATH_ARGS = ("source", "stored", "dataset", "location")
_OUTPUT_PATH_ARGS = ("output", "refused")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapewright", description="Run a Spark job.")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (batch_jobs, stream_jobs, tools):
        module.commands.add_to(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, reporting its results through the `tapewright` loggers."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapewright").setLevel(logging.INFO)
    spark = spark or build_session(f"tapewright {options.command}")
    _validate_output_paths(spark, vars(options))
    options.run(spark, options)


def _validate_output_paths(spark: SparkSession, options: dict[str, str]) -> None:
    input_paths = [options[name] for name in _INPUT_PATH_ARGS if options.get(name)]
    if "data_dir" in options:
        input_paths += [table_path(options["data_dir"], table) for table in SCHEMAS]
    for name in _OUTPUT_PATH_ARGS:
        if options.get(name):
            require_no_path_overlap(spark, options[name], *input_paths)
