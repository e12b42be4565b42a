"""Medallion pipeline that loads trade CSV files into bronze, silver and gold tables.

Each layer reads only the previous layer's persisted output and overwrites its own table, so any
layer can be run independently or rerun after a failure.
"""

from datetime import datetime

from tapewright.plans.trades.cleaning import to_bronze, to_silver
from tapewright.plans.trades.risk import headline_var
from tapewright.sources.datasets import Shape
from tapewright.sources.trade_files import read_trade_files
from tapewright.sources.warehouse import Warehouse

BRONZE_TABLE = "bronze_layer"
SILVER_TABLE = "silver_layer"
GOLD_TABLE = "gold_layer"


def build_bronze(warehouse: Warehouse, input_folder: str) -> Shape:
    """Load all trade file rows into the bronze table, renaming columns and casting numeric ones."""
    return warehouse.replace(
        BRONZE_TABLE, to_bronze(read_trade_files(warehouse.spark, input_folder))
    )


def build_silver(warehouse: Warehouse, processed_at: datetime) -> Shape:
    """Build the silver table from bronze, normalising the five date formats to ISO."""
    return warehouse.replace(
        SILVER_TABLE, to_silver(warehouse.read(BRONZE_TABLE), processed_at)
    )


def build_gold(warehouse: Warehouse) -> Shape:
    """Build the gold table from silver: Value-at-Risk per trade, per date and per portfolio."""
    silver = warehouse.read(SILVER_TABLE)
    # Cast to decimal because floating-point sums depend on row order.
    trades = silver.withColumn("pnl", silver["pnl"].cast("decimal(36,2)"))
    return warehouse.replace(GOLD_TABLE, headline_var(trades))


def run_medallion(
    warehouse: Warehouse, input_folder: str, processed_at: datetime
) -> dict[str, Shape]:
    """Build all three layers in order and return the shape of each table."""
    return {
        BRONZE_TABLE: build_bronze(warehouse, input_folder),
        SILVER_TABLE: build_silver(warehouse, processed_at),
        GOLD_TABLE: build_gold(warehouse),
    }
