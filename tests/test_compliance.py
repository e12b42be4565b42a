"""Tests for PII masking and the audit log. All names and email addresses are fictitious."""

import hashlib
import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import upper

from tapewright.plans.compliance import audit, job, masking
from tapewright.sources.warehouse import MissingTableError, Warehouse
from tests.support.faults import SimulatedJobFailure, stop_at_call
from tests.support.rows import table, collect_sorted_rows

RUN_TIME = datetime(2025, 7, 1, 5, tzinfo=UTC)
PEOPLE = [
    (30, "René Oak", "rene@example.org", datetime(2025, 3, 9, 2, 30, 0, 7), 12345678.5),
    (-4, "Rene\u0301 Oak", "", None, math.nan),
    (12, None, None, datetime(2025, 1, 1), 100.0),
]


def sha256_hex(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def people(spark):
    return table(spark, "pii_records", PEOPLE)


def test_masking_hashes_text_without_normalization(people):
    masked_rows = collect_sorted_rows(
        masking.mask_pii(people), "id", "full_name", "email"
    )
    assert masked_rows == sorted(
        (row[0], sha256_hex(row[1]), sha256_hex(row[2])) for row in PEOPLE
    )


def test_audit_log_numbers_records_by_id_and_computes_checksums(people):
    batch_id = sha256_hex("2025-07-01T05:00:00+00:003")[:16]
    audit_log_df = audit.build_audit_log(people.drop("full_name", "email"), RUN_TIME)
    assert collect_sorted_rows(
        audit_log_df, "audit_id", "record_id", "user_id", "row_checksum"
    ) == [
        (f"AUD-{batch_id}-000000", -4, "system", sha256_hex("-4")[:16]),
        (
            f"AUD-{batch_id}-000001",
            12,
            "system",
            sha256_hex("122025-01-01 00:00:00100.0")[:16],
        ),
        (
            f"AUD-{batch_id}-000002",
            30,
            "system",
            sha256_hex("302025-03-09 02:30:0012345678.5")[:16],
        ),
    ]


def test_checksums_can_be_disabled(people):
    assert (
        "row_checksum"
        not in audit.build_audit_log(people, RUN_TIME, include_checksums=False).columns
    )


def test_stages_raise_when_source_table_is_missing(spark):
    warehouse = Warehouse.temporary(spark, "test")
    with pytest.raises(MissingTableError, match=job.PII_TABLE):
        job.mask(warehouse)
    with pytest.raises(MissingTableError, match=job.MASKED_TABLE):
        job.write_audit_log(warehouse, RUN_TIME)


def test_job_retry_is_idempotent(spark, people):
    warehouse = Warehouse.temporary(spark, "test")
    with stop_at_call(Warehouse, "replace", 3, after=True), pytest.raises(
        SimulatedJobFailure
    ):
        job.run_compliance(warehouse, people, RUN_TIME)
    log_before_retry = collect_sorted_rows(warehouse.read(job.AUDIT_TABLE))
    shapes = job.run_compliance(warehouse, people, RUN_TIME)
    assert [shape.rows for shape in shapes.values()] == [3, 3, 3]
    assert collect_sorted_rows(warehouse.read(job.AUDIT_TABLE)) == log_before_retry
    assert collect_sorted_rows(
        job.profile_tables(warehouse), "table_name", "total_records", "max_amount"
    ) == [
        (job.AUDIT_TABLE, 3, None),
        (job.MASKED_TABLE, 3, 12345678.5),
        (job.PII_TABLE, 3, 12345678.5),
    ]


def test_verification_reports_missing_unlogged_and_changed_records(people, folder):
    audit_log_df = audit.build_audit_log(people.where("id != 12"), RUN_TIME)
    drifted_df = people.where("id != -4").withColumn("email", upper("email"))
    findings_df, status_counts = audit.verify_against_log(
        drifted_df, audit_log_df, f"{folder}/findings"
    )
    assert collect_sorted_rows(findings_df, "record_id", "status") == [
        (-4, "missing"),
        (12, "unlogged"),
        (30, "changed"),
    ]
    assert status_counts == {"intact": 0, "changed": 1, "missing": 1, "unlogged": 1}
