"""Predefined queries over `bank_transactions`."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans.transactions.export import export_rows
from tapewright.plans.transactions.reach import compute_user_reach
from tapewright.scratch import create_run_folder
from tapewright.sources.tables import read_table


def transactions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all transactions to a new folder and read them back."""
    path = f"{create_run_folder(spark, 'transactions')}/export"
    return export_rows(
        read_table(spark, data_dir, "bank_transactions"), path, "full"
    ).stored


def transactions_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and median amount per product and day, with subtotals."""
    return compute_user_reach(read_table(spark, data_dir, "bank_transactions"))
