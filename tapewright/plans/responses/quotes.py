"""Parse delayed quotes and aggregate them into daily exchange summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapewright.functions.payloads import NUMBER_TEXT, TEXT, Field
from tapewright.functions.symbols import exchange_of
from tapewright.functions.times import NEW_YORK, from_epoch_seconds, format_zoned_time
from tapewright.operators.latest import latest_per_key
from tapewright.plans.responses.records import PRICE_FIELDS, parse_response_records

# Fields extracted from each quote.
QUOTE_FIELDS = (
    Field("code", "code", TEXT),
    *PRICE_FIELDS,
    Field("previousClose", "previous_close", NUMBER_TEXT),
    Field("change", "change", NUMBER_TEXT),
    Field("change_p", "change_p", NUMBER_TEXT),
)


def parse_delayed_quotes(responses: DataFrame, time_zone: str = NEW_YORK) -> DataFrame:
    """Parse single- and multi-symbol responses into one row per quote, with times in `time_zone`."""
    epoch_seconds = col("timestamp")
    return parse_response_records(responses, "real-time", QUOTE_FIELDS).select(
        "response_id",
        "position",
        "code",
        format_zoned_time(epoch_seconds, time_zone).alias("datetime_str"),
        from_epoch_seconds(epoch_seconds, time_zone).alias("datetime"),
        *(field.column for field in QUOTE_FIELDS if field.column != "code"),
    )


def summarise_exchange_days(quotes: DataFrame) -> DataFrame:
    """Compute daily risers, fallers, volume and top mover per exchange from each code's latest quote."""
    order_by = ["timestamp", "response_id", "position"]
    valid_quotes = quotes.where("code IS NOT NULL AND datetime IS NOT NULL").selectExpr(
        "code", "date(datetime) AS date", "volume", "change_p", *order_by
    )
    return (
        latest_per_key(valid_quotes, ["code", "date"], order_by)
        .groupBy(exchange_of(col("code")).alias("exchange"), "date")
        .agg(
            expr("count(*) AS symbol_count"),
            expr("count_if(change_p > 0) AS risers"),
            expr("count_if(change_p < 0) AS fallers"),
            expr("coalesce(sum(volume), 0) AS volume"),
            expr("""min(struct(-abs(change_p), code, change_p))
                   FILTER (WHERE change_p IS NOT NULL) AS top"""),
        )
        .selectExpr(
            "* EXCEPT (top)", "top.code AS top_mover", "top.change_p AS top_change_p"
        )
    )
