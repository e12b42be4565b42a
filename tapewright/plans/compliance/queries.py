"""Predefined queries over `pii_records`."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans import QUERY_RUN_TIME
from tapewright.plans.compliance import job
from tapewright.sources.tables import read_table
from tapewright.sources.warehouse import Warehouse

# Service account recorded in the audit log for scheduled runs.
SERVICE_USER = "af_service_user"


def compliance_mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the masked table, with names and email addresses hashed."""
    warehouse = Warehouse.temporary(spark, "compliance")
    job.extract_pii(warehouse, read_table(spark, data_dir, "pii_records"))
    job.mask(warehouse)
    return warehouse.read(job.MASKED_TABLE)


def compliance_mask_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full compliance job and return its audit log."""
    return _run_job(spark, data_dir).read(job.AUDIT_TABLE)


def compliance_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and amount statistics for the three compliance tables."""
    return job.profile_tables(_run_job(spark, data_dir))


def _run_job(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark, "compliance")
    records = read_table(spark, data_dir, "pii_records")
    job.run_compliance(warehouse, records, QUERY_RUN_TIME, SERVICE_USER)
    return warehouse
