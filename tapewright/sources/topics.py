"""Message topics backed by Kafka or by a folder of files with one message per line."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewright.functions.times import NEW_YORK, from_instant
from tapewright.sources.datasets import log_shape, write_with_row_count


def from_kafka_rows(kafka_df: DataFrame, time_zone: str = NEW_YORK) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `order_messages` schema."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        from_instant(col("timestamp"), time_zone).alias("appended_at"),
        col("value").cast("string").alias("message"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return from_kafka_rows(
            spark.read.load(format="kafka", **self._source_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records, from the earliest offset by default."""
        return from_kafka_rows(
            spark.readStream.load(format="kafka", **self._source_options())
        )

    def publish(self, messages: DataFrame) -> int:
        """Publish the `message` column without keys, at least once, and return the row count."""
        options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        values = messages.selectExpr("encode(message, 'UTF-8') AS value")
        values.write.save(format="kafka", mode="append", **options)
        # The write fails unless the brokers have acknowledged every message.
        return log_shape(values.count(), values, self.name).rows

    def _source_options(self) -> dict[str, str]:
        return {
            "startingOffsets": "earliest",
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic emulated by a folder of UTF-8 text files."""

    path: str

    def publish(self, messages: DataFrame) -> int:
        """Append the `message` column, one message per line, and return the row count."""
        return write_with_row_count(
            messages.select("message"),
            self.path,
            lambda writer: writer.mode("append").text(self.path),
        ).rows
