"""Parse API response bodies into typed records."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from tapewright.functions.payloads import (
    NUMBER_TEXT,
    INTEGER_TEXT,
    Field,
    parse_records,
    record_type,
    typed_columns,
)
from tapewright.functions.symbols import DEFAULT_EXCHANGE, qualify_symbol
from tapewright.scratch import materialise

logger = logging.getLogger(__name__)

# Fields common to all record types. The timestamp is in epoch seconds.
PRICE_FIELDS = (
    Field("timestamp", "timestamp", INTEGER_TEXT),
    Field("open", "open", NUMBER_TEXT),
    Field("high", "high", NUMBER_TEXT),
    Field("low", "low", NUMBER_TEXT),
    Field("close", "close", NUMBER_TEXT),
    Field("volume", "volume", INTEGER_TEXT),
)


def parse_response_records(
    responses: DataFrame,
    endpoint: str,
    fields: Sequence[Field],
    default_exchange: str = DEFAULT_EXCHANGE,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Parse the endpoint's responses into one typed row per record, with its `position` in the body.

    A body must be an array of records or a single record. Other bodies are skipped and their count
    is logged as a warning. Parsing is eager: `transform` is applied and the result is checkpointed.
    """
    symbol = qualify_symbol(col("symbol"), col("exchange"), default_exchange)
    observation = Observation()
    records = (
        responses.where(col("endpoint") == endpoint)
        .select(
            "response_id",
            "fetched_at",
            symbol.alias("symbol"),
            parse_records(col("body"), record_type(fields)).alias("records"),
        )
        .observe(observation, expr("count_if(records IS NULL) AS unreadable"))
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
        )
        .where("record IS NOT NULL")
        .select("*", *typed_columns(col("record"), fields))
        .drop("record")
    )
    checkpointed_df = materialise(transform(records))
    if malformed_count := observation.get["unreadable"]:
        logger.warning(
            "Skipped %d unreadable '%s' responses", malformed_count, endpoint
        )
    return checkpointed_df
