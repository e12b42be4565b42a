"""Compliance job: extract PII, mask it and write an audit log.

Each stage reads only the previous stage's table and overwrites its own, so any stage can be run
independently or rerun after an interruption.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from tapewright.functions.numbers import finite
from tapewright.plans.compliance.audit import build_audit_log
from tapewright.plans.compliance.masking import mask_pii
from tapewright.sources.datasets import Shape
from tapewright.sources.warehouse import MissingTableError, Warehouse

# Output tables: raw records, masked records and the audit log.
PII_TABLE = "trx_pii_data"
MASKED_TABLE = "trx_clear_data"
AUDIT_TABLE = "trx_audit_log"

_AMOUNT_COLUMN = "transaction_amount"


def extract_pii(warehouse: Warehouse, records: DataFrame) -> Shape:
    """Write the raw records to the PII table."""
    return warehouse.replace(PII_TABLE, records)


def mask(warehouse: Warehouse) -> Shape:
    """Write a masked copy for analysts, with names and email addresses hashed."""
    return warehouse.replace(MASKED_TABLE, mask_pii(warehouse.read(PII_TABLE)))


def write_audit_log(
    warehouse: Warehouse,
    run_time: datetime,
    user_id: str | None = None,
    include_checksums: bool = True,
) -> Shape:
    """Write one audit entry per masked record so that the table can be verified later."""
    audit_log = build_audit_log(
        warehouse.read(MASKED_TABLE), run_time, "mask_pii", user_id, include_checksums
    )
    return warehouse.replace(AUDIT_TABLE, audit_log)


def run_compliance(
    warehouse: Warehouse,
    records: DataFrame,
    run_time: datetime,
    user_id: str | None = None,
    include_checksums: bool = True,
) -> dict[str, Shape]:
    """Run all three stages in order and return the shape of each table."""
    return {
        PII_TABLE: extract_pii(warehouse, records),
        MASKED_TABLE: mask(warehouse),
        AUDIT_TABLE: write_audit_log(warehouse, run_time, user_id, include_checksums),
    }


def profile_tables(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and amount statistics for every table in the schema.

    Matching statistics before and after masking indicate no data loss. NaN amounts are excluded.
    """
    tables = warehouse.tables()
    if not tables:
        raise MissingTableError("The schema has no tables to profile.")
    profiles = (_profile_table(table, warehouse.read(table)) for table in tables)
    return reduce(lambda acc, df: acc.unionByName(df), profiles)


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    amount = (
        finite(df[_AMOUNT_COLUMN])
        if _AMOUNT_COLUMN in df.columns
        else lit(None).cast("double")
    )
    return df.agg(
        lit(table).alias("table_name"),
        expr("count(*) AS total_records"),
        avg(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
        F.min(amount).alias("min_amount"),
    )
