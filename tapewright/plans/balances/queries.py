"""Predefined queries over `balances`, plus a file inventory of the stored datasets."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewright.plans.balances import datasets
from tapewright.plans.balances.month_end import compute_month_end_totals
from tapewright.plans.balances.warehouse_load import load_warehouse_table
from tapewright.scratch import create_run_folder
from tapewright.sources.datasets import list_data_files
from tapewright.sources.tables import read_table, table_path
from tapewright.sources.warehouse import Warehouse


def balances_company_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract Company_A's balances to a new dataset and read it back."""
    output_path = f"{create_run_folder(spark, 'balances')}/extract"
    datasets.extract_company(
        spark, table_path(data_dir, "balances"), output_path, "Company_A"
    )
    return datasets.read_balances(spark, output_path)


def balances_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all balances partitioned by company and read them back."""
    output_path = f"{create_run_folder(spark, 'balances')}/by_company"
    datasets.write_by_company(spark, table_path(data_dir, "balances"), output_path)
    return datasets.read_balances(spark, output_path)


def balances_sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write balances sorted by company and date, and return each key's row offset and count."""
    output_path = f"{create_run_folder(spark, 'balances')}/sorted"
    datasets.write_sorted(spark, table_path(data_dir, "balances"), output_path)
    return datasets.describe_sorted_layout(spark, output_path)


def balances_date_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balances dated strictly after 2023-05-13 00:00."""
    return datasets.filter_after_cutoff(
        read_table(spark, data_dir, "balances"), datetime(2023, 5, 13)
    )


def balances_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end totals per company and currency."""
    return compute_month_end_totals(read_table(spark, data_dir, "balances"))


def warehouse_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed warehouse table, load the balances and read it back."""
    warehouse = Warehouse.temporary(spark, "warehouse")
    rejected_path = f"{create_run_folder(spark, 'balances')}/refused"
    balances = read_table(spark, data_dir, "balances")
    load_warehouse_table(balances, warehouse, "balances", rejected_path)
    return warehouse.read("balances")


def dataset_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files of `balances`, `bank_transactions` and `stored_bars`."""
    inventories = (
        list_data_files(spark, table_path(data_dir, name)).withColumn(
            "table_name", lit(name)
        )
        for name in ("balances", "bank_transactions", "stored_bars")
    )
    combined_df = reduce(lambda acc, df: acc.unionByName(df), inventories)
    return combined_df.selectExpr("table_name", "* EXCEPT (table_name)")
