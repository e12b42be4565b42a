"""Command registration and shared CLI arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tapewright.sources.warehouse import SESSION_CATALOG, Warehouse

Argument = Callable[[ArgumentParser], object]
Handler = Callable[[SparkSession, Namespace], None]


def argument(name: str, description: str, **kwargs: object) -> Argument:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


class CommandRegistry:
    """Registry of subcommands, each named after its handler and using its docstring as help."""

    def __init__(self) -> None:
        self._arguments: dict[Handler, tuple[Argument, ...]] = {}

    def taking(self, *arguments: Argument) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._arguments[handler] = arguments
            return handler

        return register

    def add_to(self, add_parser: Callable[..., ArgumentParser]) -> None:
        for handler, arguments in self._arguments.items():
            name = handler.__name__.replace("_", "-")
            summary = handler.__doc__
            parser = add_parser(name, help=summary, description=summary)
            parser.set_defaults(run=handler)
            for add_argument in arguments:
                add_argument(parser)


OUTPUT = argument("output", "Parquet folder to replace")
RUN_TIME = argument(
    "--run-time",
    "ISO time to stamp rows with; repeat it on a retry (default: now)",
    type=datetime.fromisoformat,
)
WAREHOUSE = (
    argument("--schema", "schema that holds the tables", required=True),
    argument("--location", "folder of the schema, if it has to be created"),
    argument("--catalog", "catalog of the schema", default=SESSION_CATALOG),
)


def source(table: str) -> Argument:
    return argument("source", f"Parquet file or folder in the layout of {table}")


def run_time(options: Namespace) -> datetime:
    return options.run_time or datetime.now(UTC)


def open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.schema, options.location, options.catalog)
