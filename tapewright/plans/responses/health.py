"""Data quality metrics for raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    expr,
    lit,
    map_keys,
    to_date,
)

from tapewright.functions.payloads import parse_json, parse_records
from tapewright.plans.intraday.payloads import SERIES_KEY

SERIES_ENDPOINT = "series"


def build_fetch_report(responses: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count total, malformed and empty responses, and their records, per endpoint and fetch date.

    The loads skip bad responses without failing, so exhausted quotas and outages surface here.
    Responses from the 15-minute price service are reported under the endpoint 'series'.
    """
    body = col("body")
    records = array_compact(parse_records(body, "struct<timestamp: string>"))
    series = parse_json(body, f"struct<`{SERIES_KEY}`: map<string, string>>")[
        SERIES_KEY
    ]
    record_counts = responses.select(
        "endpoint", "fetched_at", array_size(records).alias("size")
    ).union(
        payloads.select(
            lit(SERIES_ENDPOINT), "fetched_at", array_size(map_keys(series))
        )
    )
    return record_counts.groupBy(
        "endpoint", to_date("fetched_at").alias("fetch_date")
    ).agg(
        expr("count(*) AS response_count"),
        expr("count_if(size IS NULL) AS unreadable_count"),
        expr("count_if(size = 0) AS empty_count"),
        expr("coalesce(sum(size), 0) AS record_count"),
    )
