"""Parse the compact JSON frames of the live feeds into typed rows.

All functions except the `write_` functions also support streaming DataFrames.
"""

import logging
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    json_object_keys,
    lit,
    size,
    sort_array,
    when,
)

from tapewright.functions.payloads import (
    INT_ARRAY,
    BOOLEAN,
    NUMBER,
    NUMBER_TEXT,
    TEXT,
    INTEGER,
    Field,
    evaluate_once,
    parse_json,
    parse_record,
    typed_columns,
)
from tapewright.functions.times import UTC, from_epoch_millis, second_text
from tapewright.sources.datasets import write_and_read_back

logger = logging.getLogger(__name__)

SYMBOL = Field("s", "symbol", TEXT)
EVENT_TIME = Field("t", "timestamp_ms", INTEGER)

# Per-feed mapping from JSON keys to table columns.
FEED_FIELDS = {
    "crypto": (
        SYMBOL,
        Field("p", "price", NUMBER_TEXT),
        Field("q", "quantity", NUMBER_TEXT),
        Field("dc", "daily_change_pct", NUMBER_TEXT),
        Field("dd", "daily_diff", NUMBER_TEXT),
        EVENT_TIME,
    ),
    "forex": (
        SYMBOL,
        Field("a", "ask", NUMBER),
        Field("b", "bid", NUMBER),
        Field("dc", "daily_change_pct", NUMBER_TEXT),
        Field("dd", "daily_diff", NUMBER_TEXT),
        EVENT_TIME,
    ),
    "us": (
        SYMBOL,
        Field("p", "price", NUMBER),
        Field("v", "volume", INTEGER),
        Field("c", "condition", INT_ARRAY),
        Field("dp", "dark_pool", BOOLEAN),
        Field("ms", "market_status", TEXT),
        EVENT_TIME,
    ),
    "us-quote": (
        SYMBOL,
        Field("ap", "ask_price", NUMBER),
        Field("as", "ask_size", INTEGER),
        Field("bp", "bid_price", NUMBER),
        Field("bs", "bid_size", INTEGER),
        EVENT_TIME,
    ),
}
OTHER_FEED_FIELDS = (EVENT_TIME,)


def decode_frames(
    messages: DataFrame, fields: Sequence[Field], tally: Observation | None = None
) -> DataFrame:
    """Add a column for each of `fields`, dropping messages whose payload is not a JSON object.

    `tally` records the number of dropped messages in its `unreadable` metric.
    """
    frame = parse_record(col("payload"), fields)
    parsed = messages.select("*", evaluate_once(frame).alias("frame"))
    if tally is not None:
        parsed = parsed.observe(tally, expr("count_if(frame IS NULL) AS unreadable"))
    valid_messages = parsed.where("frame IS NOT NULL")
    return valid_messages.select(
        *messages.columns, *typed_columns(col("frame"), fields)
    )


def decode_feed(messages: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    """Return the parseable messages of one feed, decoding only the given `columns`."""
    fields = [field for field in FEED_FIELDS[endpoint] if field.column in columns]
    return decode_frames(messages.where(col("endpoint") == endpoint), fields)


def extract_stock_trades(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return stock trades that have a symbol, a timestamp, and a positive price and volume."""
    columns = ("symbol", "timestamp_ms", "price", "volume", *extra_columns)
    return (
        decode_feed(messages, "us", *columns)
        .where("symbol != '' AND timestamp_ms IS NOT NULL AND price > 0 AND volume > 0")
        .select("msg_id", "received_at", *columns)
    )


def extract_stock_quotes(messages: DataFrame) -> DataFrame:
    """Return stock quotes that have a symbol, a timestamp, and positive, uncrossed prices."""
    columns = ("symbol", "timestamp_ms", "bid_price", "ask_price")
    return (
        decode_feed(messages, "us-quote", *columns)
        .where("symbol != '' AND timestamp_ms IS NOT NULL")
        .where("bid_price > 0 AND bid_price <= ask_price")
        .select("msg_id", *columns)
    )


def normalise_feed(
    messages: DataFrame,
    endpoint: str,
    zone: str = UTC,
    tally: Observation | None = None,
) -> DataFrame:
    """Decode one feed into named columns, with event time in `zone`. Status frames are kept."""
    fields = FEED_FIELDS.get(endpoint, OTHER_FEED_FIELDS)
    return (
        decode_frames(messages.where(col("endpoint") == endpoint), fields, tally)
        .withColumn("datetime", from_epoch_millis(col("timestamp_ms"), zone))
        .select(
            "msg_id",
            second_text(col("datetime")).alias("datetime_str"),
            "datetime",
            *(field.column for field in fields),
        )
    )


def unify_feeds(messages: DataFrame, tally: Observation | None = None) -> DataFrame:
    """Decode all feeds into one table in a single pass. Columns that a feed lacks are null.

    `other_fields` lists the keys that are not mapped for a frame's feed, and `other_values` holds
    their values as strings, so that fields added by schema drift are preserved and visible.
    """
    # Feeds that share a key parse it the same way, so the first declaration applies to all of them.
    fields_by_key = {}
    for field in chain((SYMBOL, EVENT_TIME), *FEED_FIELDS.values()):
        fields_by_key.setdefault(field.key, field)
    fields = list(fields_by_key.values())
    unmapped_keys = array_except(json_object_keys("payload"), _renamed_keys())
    all_values = when(
        size("others") > 0, parse_json(col("payload"), "map<string, string>")
    )
    other_values = (
        "map_from_arrays(others, transform(others, name -> all_values[name]))"
    )
    return (
        decode_frames(messages, fields, tally)
        .withColumn("others", sort_array(unmapped_keys))
        .withColumn("all_values", evaluate_once(all_values))
        .select(
            "msg_id",
            "endpoint",
            *(_null_unless_in_feed(field).alias(field.column) for field in fields),
            array_join("others", ",").alias("other_fields"),
            expr(other_values).alias("other_values"),
        )
    )


def write_feed(
    messages: DataFrame, endpoint: str, path: str, zone: str = UTC
) -> DataFrame:
    """Write `normalise_feed` output, warn about malformed frames, and return the stored table."""
    observation = Observation()
    return _write_and_warn(
        normalise_feed(messages, endpoint, zone, observation), observation, path
    )


def write_unified_feeds(messages: DataFrame, path: str) -> DataFrame:
    """Write `unify_feeds` output, warn about malformed frames, and return the stored table."""
    observation = Observation()
    return _write_and_warn(unify_feeds(messages, observation), observation, path)


def _write_and_warn(df: DataFrame, tally: Observation, path: str) -> DataFrame:
    stored = write_and_read_back(df, path)
    if malformed_count := tally.get["unreadable"]:
        logger.warning(
            "Skipped %d unreadable frames while writing %s", malformed_count, path
        )
    return stored


def _null_unless_in_feed(field: Field) -> Column:
    if field in OTHER_FEED_FIELDS:
        return col(field.column)
    feeds = [
        endpoint
        for endpoint, fields in FEED_FIELDS.items()
        if field.key in _keys(fields)
    ]
    return when(col("endpoint").isin(feeds), col(field.column))


def _renamed_keys() -> Column:
    keys_per_feed = (
        when(col("endpoint") == endpoint, lit(_keys(fields)))
        for endpoint, fields in FEED_FIELDS.items()
    )
    return coalesce(*keys_per_feed, lit(_keys(OTHER_FEED_FIELDS)))


def _keys(fields: Sequence[Field]) -> list[str]:
    return [field.key for field in fields]
