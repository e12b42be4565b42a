"""Helpers for building small test DataFrames and collecting results."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tapewright.sources.database import Database
from tapewright.sources.tables import SCHEMAS

NOON = datetime(2025, 6, 30, 12)
NOON_MS = 1_751_284_800_000
FIRST_DAY = date(2024, 1, 1)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from `rows`. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, inputs: Iterable
) -> dict:
    """Map each input to the result of `expression`, with the input as column `x` of `data_type`."""
    inputs = list(inputs)
    results = table(spark, f"x {data_type}", zip(inputs)).select(expression).collect()
    return {value: row[0] for value, row in zip(inputs, results, strict=True)}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_daily_bars(closes_by_symbol: dict[str, Iterable[float | None]]) -> list[tuple]:
    """Build `daily_bars` rows for consecutive days, skipping days whose close is None."""
    bars = [
        (
            symbol,
            FIRST_DAY + timedelta(day_offset),
            *[to_decimal(round(close, 4))] * 4,
            100 + day_offset * 37 % 91,
        )
        for symbol, closes in closes_by_symbol.items()
        for day_offset, close in enumerate(closes)
        if close is not None
    ]
    return [(bar_id, *bar) for bar_id, bar in enumerate(bars)]


def make_stored_bar(
    ticker: str, timestamp: datetime, close: object, volume: int = 100, **overrides
) -> tuple:
    """Build a `stored_bars` row. Open, high and low default to the close."""
    prices = (
        to_decimal(overrides.get(column, close))
        for column in ("open", "high", "low", "close")
    )
    return (
        ticker,
        timestamp.date(),
        timestamp,
        *prices,
        volume,
        overrides.get("inserted_at", NOON),
    )


def make_feed_message(msg_id: int, endpoint: str, second: float, **fields) -> tuple:
    """Build a `feed_messages` row received `second` seconds after noon, the default event time."""
    payload = json.dumps({"t": NOON_MS + round(1_000 * second), **fields})
    routing_key = str(fields["s"]) if "s" in fields else None
    return (msg_id, endpoint, routing_key, NOON + timedelta(seconds=second), payload)


def make_order_message(
    message_type: str, second: int, shares: object = 100, **fields
) -> str:
    """Build the JSON payload for an order event `second` seconds after noon."""
    event = {
        "message_type": message_type,
        "tracking_number": f"{message_type}{second}",
        "timestamp": (NOON + timedelta(seconds=second)).isoformat(" ", "milliseconds"),
        "order_reference_number": "R1",
        "buy_sell_indicator": "B",
        "stock": "AAA",
        "shares": shares,
        "price": 10.0,
        "attribution": 7,
    }
    return json.dumps(event | fields)


def make_topic_rows(
    messages: Iterable[str | None], first_offset: int = 0
) -> list[tuple]:
    """Build `order_messages` rows with consecutive offsets in a single topic partition."""
    return [
        (0, offset, NOON, message)
        for offset, message in enumerate(messages, first_offset)
    ]


def fill_payments_table(database: Database, transactions_df: DataFrame) -> None:
    """Overwrite the `payments` table over JDBC.

    Derby limits decimal precision to 31 digits, and the default type mapping would drop the cents.
    """
    writer = transactions_df.write.option(
        "createTableColumnTypes", "amount_gbp DECIMAL(31,2)"
    )
    writer.jdbc(database.url, "payments", "overwrite", dict(database.properties))
