"""Sessionise feed messages to detect gaps in activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tapewright.functions.numbers import floor_to_multiple
from tapewright.functions.times import to_instant
from tapewright.operators.latest import latest_per_key
from tapewright.scratch import materialise
from tapewright.streaming.live_table import LiveTable, by_key, by_period, merge_together

SESSION_GAP = timedelta(seconds=120)

_SESSION_KEYS = ["endpoint", "routing_key"]
_SESSION_SCHEMA = """
    endpoint string, routing_key string, session_start timestamp_ntz, session_end timestamp_ntz,
    message_count bigint, silence_before_ms bigint"""


def compute_activity_spans(
    messages: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each symbol's frames into one span per time bucket of length `max_gap`.

    Gaps within a bucket cannot exceed `max_gap`, so a span always belongs to a single session.
    Spark's built-in session window would send all frames for a hot symbol to one task.
    """
    arrival_us = unix_micros(to_instant(col("received_at")))
    bucket = floor_to_multiple(arrival_us, max_gap // timedelta(microseconds=1)).alias(
        "slot"
    )
    return (
        messages.where("routing_key IS NOT NULL")
        .groupBy(*_SESSION_KEYS, bucket)
        .agg(
            expr("min(received_at) AS session_start"),
            expr("max(received_at) AS session_end"),
            expr("count(*) AS message_count"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans that overlap, or are at most `max_gap` apart, into sessions.

    If a symbol's first span is a stored session, its `silence_before_ms` is preserved.
    """
    window = Window.partitionBy(*_SESSION_KEYS).orderBy(
        "session_start", desc("silence_before_ms")
    )
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = col("silence") > lit(max_gap)
    gap_ms = "bigint(CAST(max(break) AS decimal(19,6)) * 1000)"
    return (
        spans.withColumn("silence", col("session_start") - previous_end)
        .withColumn("break", when(starts_session, col("silence")))
        .withColumn("known_ms", expr("if(silence IS NULL, silence_before_ms, NULL)"))
        .withColumn("session", count("break").over(window))
        .groupBy(*_SESSION_KEYS, "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(message_count) AS message_count"),
            expr(f"coalesce({gap_ms}, max(known_ms)) AS silence_before_ms"),
        )
        .drop("session")
    )


def session_table(folder: str) -> LiveTable:
    """Return the table of all sessions. A session merged into another is retracted."""
    keys = [*_SESSION_KEYS, "session_start"]
    by_day = by_period("session_start", 24 * 60)
    return LiveTable(
        folder, "sessions", keys, _SESSION_SCHEMA, by_day, withdrawn="message_count = 0"
    )


def last_session_table(folder: str) -> LiveTable:
    """Return the table of each symbol's latest session, whose end marks its last activity."""
    return LiveTable(
        folder, "last_sessions", _SESSION_KEYS, _SESSION_SCHEMA, by_key(_SESSION_KEYS)
    )


def start_session_stream(
    messages: DataFrame,
    folder: str,
    max_gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `session_table` and `last_session_table`, open sessions included.

    Frames may arrive out of order, and a late frame in a gap can merge the adjacent sessions. The
    history is read only for late data; otherwise a batch needs just the latest sessions.
    """
    history_table = session_table(folder)
    latest_table = last_session_table(folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spans = materialise(compute_activity_spans(batch, max_gap))
        first_arrivals = spans.groupBy(*_SESSION_KEYS).agg(
            F.min("session_start").alias("earliest")
        )
        affected_sessions = latest_table.read(spark).join(first_arrivals, _SESSION_KEYS)
        reopened = affected_sessions.where("earliest >= session_start").drop("earliest")
        late_symbols = affected_sessions.where("earliest < session_start")
        if not late_symbols.isEmpty():
            past_sessions = history_table.read(spark).join(
                late_symbols, _SESSION_KEYS, "left_semi"
            )
            reopened = reopened.unionByName(past_sessions)
        merged = merge_spans(
            reopened.unionByName(spans, allowMissingColumns=True), max_gap
        )
        changes = {
            history_table: merged.unionByName(
                reopened.withColumn("message_count", lit(0))
            ),
            latest_table: latest_per_key(merged, _SESSION_KEYS, ["session_start"]),
        }
        merge_together(changes, batch_id)

    return history_table.follow(
        messages.select(*_SESSION_KEYS, "received_at"), every, write_batch
    )
