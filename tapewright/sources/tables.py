"""Input table schemas and readers. Each table is a file or folder: `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.sources.files import FileSystem, escape_glob

SCHEMAS = {
    "trade_rows": "tradeid string, portfolioid string, businessdate string, pnl string",
    "pii_records": """
        id bigint, full_name string, email string, signup_date timestamp_ntz,
        transaction_amount double""",
    "series_payloads": "fetch_id bigint, ticker string, fetched_at timestamp_ntz, body string",
    "stored_bars": """
        ticker string, date date, datetime timestamp_ntz, open decimal(10,4), high decimal(10,4),
        low decimal(10,4), close decimal(10,4), volume int, inserted_at timestamp_ntz""",
    "market_responses": """
        response_id bigint, endpoint string, symbol string, exchange string,
        fetched_at timestamp_ntz, body string""",
    "daily_bars": """
        bar_id bigint, symbol string, date date, open decimal(14,4), high decimal(14,4),
        low decimal(14,4), close decimal(14,4), volume bigint""",
    "feed_messages": """
        msg_id bigint, endpoint string, routing_key string, received_at timestamp_ntz,
        payload string""",
    "order_messages": """
        topic_partition bigint, topic_offset bigint, appended_at timestamp_ntz, message string""",
    "message_types": "message_type string, order_book_impact string",
    "balances": """
        as_of_date timestamp_ntz, company_code string, account_name string, account_number string,
        balance float, currency_code string""",
    "bank_transactions": """
        transaction_id bigint, user_id string, product_name string, transaction_date date,
        amount_gbp decimal(35,2)""",
    "company_events": """
        event_id bigint, symbol string, event_date date, event_type string, amount decimal(14,4)""",
}

# Key and ordering columns. Jobs assume that these are non-null.
REQUIRED_COLUMNS = {
    "pii_records": ("id",),
    "series_payloads": ("fetch_id", "ticker", "fetched_at"),
    "stored_bars": (
        "ticker",
        "datetime",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "inserted_at",
    ),
    "market_responses": ("response_id", "endpoint", "symbol", "fetched_at"),
    "daily_bars": ("bar_id", "symbol", "date"),
    "feed_messages": ("msg_id", "endpoint", "received_at"),
    "order_messages": ("topic_partition", "topic_offset", "appended_at"),
    "message_types": ("message_type", "order_book_impact"),
    "company_events": ("event_id", "symbol"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at `path` with the declared schema of table `name`.

    Spark reads missing columns as nulls, so this raises if any `REQUIRED_COLUMNS` are missing.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if name in REQUIRED_COLUMNS and df.inputFiles():
        file_columns = {column.lower() for column in spark.read.parquet(path).columns}
        if missing := [
            column for column in REQUIRED_COLUMNS[name] if column not in file_columns
        ]:
            raise ValueError(f"{path} lacks the columns {missing} of the table {name}.")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of unparsed text, repartitioning small scans for parallelism.

    Raw text compresses so well that a single split of a few megabytes takes seconds to parse. Scans
    that would use at most half the cores are repartitioned across all; others are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    return _repartition_to_cores(df, splits=df.rdd.getNumPartitions())


def stream_with_schema(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_with_schema` that processes each file once, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file stream source rejects a plain file path but accepts a glob matching that file.
        folder, separator, filename = escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_with_schema(spark, table_path(data_dir, name), name)


def stream_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Streaming version of `read_raw_table`, for processing the files available so far."""
    splits = read_table(spark, data_dir, name).rdd.getNumPartitions()
    return _repartition_to_cores(stream_table(spark, data_dir, name), splits)


def _repartition_to_cores(df: DataFrame, splits: int) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 2 * splits <= num_cores else df
