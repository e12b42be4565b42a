"""CLI commands for data inspection, ad hoc queries and synthetic data generation."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tapewright.catalogue import QUERIES
from tapewright.cli.arguments import (
    OUTPUT,
    WAREHOUSE,
    CommandRegistry,
    argument,
    open_warehouse,
)
from tapewright.sources import synthetic
from tapewright.sources.database import Database
from tapewright.sources.datasets import list_data_files, write_dataset
from tapewright.streaming.watch import get_latest_rows, read_table_if_exists
from tapewright.views import register_views

commands = CommandRegistry()

_ROWS = argument("--rows", "rows to show", type=int, default=10)
_DATA_DIR = argument(
    "data_dir", "folder that holds the input tables as <table>.parquet"
)
_RESULT_ARGS = (
    argument(
        "--output",
        "Parquet folder to replace by the result (default: show the first rows)",
    ),
    _ROWS,
)
_GENERATORS = {
    "balances": synthetic.balances,
    "bank_transactions": synthetic.bank_transactions,
    "order_events": synthetic.order_events,
    "pii_records": synthetic.pii_records,
}


@commands.taking()
def list_queries(spark: SparkSession, options: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, function in QUERIES.items():
        print(f"{name:30}{function.__doc__}")


@commands.taking(
    argument("name", "see list-queries", choices=QUERIES, metavar="name"),
    _DATA_DIR,
    *_RESULT_ARGS,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(QUERIES[options.name](spark, options.data_dir), options)


@commands.taking(
    argument("statement", "Spark SQL over the input tables and their decoded views"),
    _DATA_DIR,
    argument(
        "--from-database",
        "database tables to make views of as well",
        nargs="+",
        default=(),
    ),
    *_RESULT_ARGS,
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run an ad hoc SQL statement, which can join files, the order topic and database tables."""
    register_views(spark, options.data_dir)
    for table in options.from_database:
        Database.of_session(spark).read(spark, table).createOrReplaceTempView(
            table.split(".")[-1]
        )
    _write_or_show(spark.sql(options.statement), options)


@commands.taking(*WAREHOUSE, _ROWS)
def show_tables(spark: SparkSession, options: Namespace) -> None:
    """Show the row count and first rows of every table in a schema."""
    warehouse = open_warehouse(spark, options)
    for name in warehouse.tables():
        df = warehouse.read(name)
        print(f"{name}: {df.count()} rows")
        df.show(options.rows, truncate=False)


@commands.taking(
    argument("dataset", "a table in a stream's folder, such as FOLDER/price_samples"),
    argument("--newest-by", "time column; show only the latest rows of each key"),
    argument("--per", "the columns of that key (default: none)", nargs="+", default=()),
    argument("--count", "latest rows of each key", type=int, default=5),
    *_RESULT_ARGS,
)
def show_live_table(spark: SparkSession, options: Namespace) -> None:
    """Show the row count and rows of a running or stopped stream's output table."""
    df = read_table_if_exists(spark, options.dataset)
    print(f"{options.dataset}: {df.count() if df else 0} rows")
    if df and options.newest_by:
        latest_df = get_latest_rows(df, options.per, options.newest_by, options.count)
        _write_or_show(latest_df.orderBy(*options.per, "recency"), options)
    elif df:
        _write_or_show(df, options)


@commands.taking(argument("dataset", "Parquet file or folder"), _ROWS)
def show_files(spark: SparkSession, options: Namespace) -> None:
    """Show file sizes and row counts for a dataset."""
    list_data_files(spark, options.dataset).orderBy("file_name").show(
        options.rows, truncate=False
    )


@commands.taking(
    argument("table", "the kind of rows", choices=_GENERATORS),
    argument("rows", "how many to make", type=int),
    OUTPUT,
    argument("--seed", "another seed gives other rows", type=int, default=0),
)
def generate(spark: SparkSession, options: Namespace) -> None:
    """Write a table of synthetic data."""
    write_dataset(
        _GENERATORS[options.table](spark, options.rows, options.seed), options.output
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        write_dataset(df, options.output)
    else:
        df.show(options.rows, truncate=False)
