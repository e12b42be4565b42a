"""Predefined batch queries over `order_messages` and `message_types`."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans.orders import topic
from tapewright.scratch import materialise, create_run_folder
from tapewright.sources.tables import read_raw_table, read_table
from tapewright.sources.topics import FolderTopic


def order_events_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic into a table and return the accepted events."""
    path = f"{create_run_folder(spark, 'orders')}/events"
    return topic.write_decoded_events(
        _read_order_messages(spark, data_dir), path
    ).accepted


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report health metrics for each topic partition."""
    return topic.build_partition_report(_read_order_messages(spark, data_dir))


def _read_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "order_messages")
