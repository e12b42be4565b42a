"""Load balances into a warehouse table with an explicit schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tapewright.sources.datasets import Shape, write_dataset
from tapewright.sources.warehouse import MissingTableError, Warehouse

logger = logging.getLogger(__name__)

MAX_NAME_LENGTH = 50
# DDL schema of the warehouse table.
TABLE_COLUMNS = f"""
    field_1 BIGINT, field_2 VARCHAR({MAX_NAME_LENGTH}), field_3 DATE, field_4 DOUBLE,
    field_5 TIMESTAMP_NTZ"""


def load_warehouse_table(
    balances: DataFrame, warehouse: Warehouse, table: str, rejected_path: str
) -> tuple[Shape, Shape]:
    """Create or replace `table`, load it, and return the shapes of the loaded and rejected data.

    Rows whose account name is too long are written unchanged to `rejected_path`, not truncated.
    """
    warehouse.create(table, TABLE_COLUMNS)
    catalog_tables = warehouse.tables()
    if table.lower() not in map(str.lower, catalog_tables):
        raise MissingTableError(
            f"The catalog does not list the new table {table}: {catalog_tables}"
        )
    logger.info("The schema now lists %s", catalog_tables)

    name_too_long = expr(f"(length(account_name) > {MAX_NAME_LENGTH}) IS TRUE")
    account_number = col("account_number")
    valid_df = balances.where(~name_too_long).select(
        when(
            account_number.rlike(r"\A\d{1,18}\z"), account_number.cast("bigint")
        ).alias("field_1"),
        expr("account_name AS field_2"),
        expr("date(as_of_date) AS field_3"),
        expr("double(balance) AS field_4"),
        expr("as_of_date AS field_5"),
    )
    return warehouse.append(table, valid_df), write_dataset(
        balances.where(name_too_long), rejected_path
    )
