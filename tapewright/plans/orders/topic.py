"""Ingestion of the order topic into a table, and partition health checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unhex

from tapewright.functions.hashing import sha256_hex
from tapewright.operators.running import with_running_aggregate
from tapewright.plans.orders.events import EVENT_COLUMNS, PLACE, decode_records
from tapewright.scratch import materialise
from tapewright.sources.datasets import ValidationSplit, write_with_rejects

_OFFSETS_PER_CHUNK = 8_192


def write_decoded_events(records: DataFrame, path: str) -> ValidationSplit:
    """Write decoded events; quarantine undecodable records with partition, offset and payload."""
    message_if_undecodable = expr("if(undecodable, message, NULL)")
    decoded = decode_records(records).withColumn("message", message_if_undecodable)
    accepted, rejected, rejected_count = write_with_rejects(
        decoded, path, col("undecodable")
    )
    return ValidationSplit(
        accepted.select(*PLACE, "appended_at", *EVENT_COLUMNS),
        rejected.select(*records.columns),
        rejected_count,
    )


def build_partition_report(records: DataFrame) -> DataFrame:
    """Count missing offsets and undecodable, redelivered and out-of-order records per partition.

    A record is redelivered if the same payload was appended earlier to any partition, and out of
    order if a lower offset in its partition has a later event time.
    """
    # Compare payloads by SHA-256 digest to shuffle only 32 bytes per payload.
    digest = unhex(sha256_hex(col("message"))).alias("digest")
    record_metadata = materialise(
        decode_records(records).select(
            *PLACE, "appended_at", "undecodable", "timestamp", digest
        )
    )
    first_delivery_counts = (
        record_metadata.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            expr(
                "min(struct(appended_at, topic_partition)).topic_partition AS topic_partition"
            )
        )
        .groupBy("topic_partition")
        .agg(expr("count(*) AS originals"))
    )
    with_prior_max_timestamp = with_running_aggregate(
        record_metadata.selectExpr(
            *PLACE, "undecodable", "timestamp", "digest IS NOT NULL AS has_text"
        ),
        keys=["topic_partition"],
        order=["topic_offset"],
        chunk=expr(f"topic_offset div {_OFFSETS_PER_CHUNK}"),
        aggregate=F.max,
        values={"latest_before": col("timestamp")},
        include_current=False,
    )
    return (
        with_prior_max_timestamp.groupBy("topic_partition")
        .agg(
            expr("min(topic_offset) AS first_offset"),
            expr("max(topic_offset) AS last_offset"),
            expr("count(*) AS record_count"),
            expr("count_if(undecodable) AS undecodable"),
            expr("count_if(has_text) AS texts"),
            expr("count_if(timestamp < latest_before) AS out_of_order"),
        )
        .join(first_delivery_counts, "topic_partition", "left")
        .selectExpr(
            "topic_partition",
            "first_offset",
            "last_offset",
            "record_count",
            "last_offset - first_offset - record_count + 1 AS missing_offsets",
            "undecodable",
            "texts - coalesce(originals, 0) AS redelivered",
            "out_of_order",
        )
    )
