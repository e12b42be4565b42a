"""Arrival latency metrics for feed frames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    percentile_approx,
    try_subtract,
    unix_millis,
)

from tapewright.functions.times import period_start, to_instant
from tapewright.plans.feeds.frames import EVENT_TIME, decode_frames


def compute_latency_profile(
    messages: DataFrame,
    period_minutes: int = 10,
    slow_threshold_ms: int = 50,
    alert_fraction: float = 0.25,
    relative_error: float = 0.001,
) -> DataFrame:
    """Aggregate latency (arrival time minus event time) by feed and arrival period.

    `alert` is set if more than `alert_fraction` of a period's frames took `slow_threshold_ms` or
    longer. Counts and the maximum are exact. Quantiles come from a sketch that is merged across
    tasks, with a relative rank error of at most `relative_error`.
    """
    arrival_ms = unix_millis(to_instant(col("received_at")))
    period = period_start(col("received_at"), period_minutes)
    quantiles = percentile_approx(
        "latency", [0.5, 0.95, 0.99], round(1 / relative_error)
    )
    return (
        decode_frames(messages, [EVENT_TIME])
        .where("timestamp_ms IS NOT NULL")
        .withColumn("latency", try_subtract(arrival_ms, "timestamp_ms"))
        .groupBy("endpoint", period.alias("period_start"))
        .agg(
            expr("count(*) AS message_count"),
            expr(f"count_if(latency >= {slow_threshold_ms}) AS slow_count"),
            expr("max(latency) AS max_ms"),
            quantiles.alias("quantiles"),
        )
        .selectExpr(
            "* EXCEPT (max_ms, quantiles)",
            f"slow_count > message_count * {alert_fraction} AS alert",
            "max_ms",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
        )
    )
