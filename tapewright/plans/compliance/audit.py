"""Build a per-record audit log of user, operation and checksum, and verify records against it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, format_string, lit

from tapewright.functions.hashing import row_checksum, short_hash
from tapewright.operators.ranking import with_row_index
from tapewright.sources.datasets import write_with_value_counts

DEFAULT_USER = "system"
STATUSES = ("intact", "changed", "missing", "unlogged")


def build_audit_log(
    records: DataFrame,
    operation_time: datetime,
    operation_type: str = "update",
    user_id: str | None = None,
    include_checksums: bool = True,
) -> DataFrame:
    """Build one audit entry per record, numbered consecutively in `id` order.

    The batch ID is derived from the operation time and record count, so a retry produces the same
    log. A naive `operation_time` is treated as UTC.
    """
    if operation_time.tzinfo is None:
        operation_time = operation_time.replace(tzinfo=UTC)
    iso_timestamp = lit(operation_time.isoformat())
    batch_id = short_hash(concat(iso_timestamp, expr("string(record_count)")))
    entries_df = checksums(records)
    if not include_checksums:
        entries_df = entries_df.drop("row_checksum")
    return with_row_index(entries_df, ["record_id"], "position", "record_count").select(
        format_string("AUD-%s-%06d", batch_id, "position").alias("audit_id"),
        "record_id",
        iso_timestamp.alias("operation_time"),
        lit(operation_type).alias("operation_type"),
        lit(user_id or DEFAULT_USER).alias("user_id"),
        batch_id.alias("batch_id"),
        "record_count",
        lit(operation_time.timestamp()).alias("timestamp_utc"),
        *(["row_checksum"] if include_checksums else []),
        lit(",".join(records.columns)).alias("columns_accessed"),
    )


def checksums(records: DataFrame) -> DataFrame:
    """Return each record's ID and a checksum over all its columns."""
    return records.select(
        expr("id AS record_id"), row_checksum(records.schema).alias("row_checksum")
    )


def compare_with_log(records: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Reconcile `records` with `audit_log` and return a status for every ID in either.

    The status is 'missing' (only in the log), 'unlogged' (no logged checksum), 'changed' (checksum
    mismatch) or 'intact'.
    """
    logged_df = audit_log.selectExpr("record_id", "row_checksum AS logged_checksum")
    current_df = checksums(records).withColumnRenamed(
        "row_checksum", "current_checksum"
    )
    return logged_df.join(current_df, "record_id", "full").selectExpr(
        "*",
        """CASE WHEN logged_checksum IS NULL THEN 'unlogged'
                WHEN current_checksum IS NULL THEN 'missing'
                WHEN logged_checksum != current_checksum THEN 'changed'
                ELSE 'intact' END AS status""",
    )


def verify_against_log(
    records: DataFrame, audit_log: DataFrame, findings_path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the results of `compare_with_log` and return them with the count per status."""
    return write_with_value_counts(
        compare_with_log(records, audit_log), findings_path, "status", STATUSES
    )
