"""Tests for balance datasets, the warehouse load and month-end totals."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapewright.plans.balances import datasets, month_end, warehouse_load
from tapewright.sources.warehouse import Warehouse
from tests.support.rows import get_physical_plan, table, collect_sorted_rows

COMPANY_CODES = [
    "007",
    "7",
    "a/b=c",
    " A ",
    "a",
    "A",
    "%2F",
    "é",
    "\U0001f600",
    "\uff5e",
    "",
    None,
]


def make_balance(
    company_code, month=1, amount=1.0, account="1", name="Operating"
) -> tuple:
    return (
        month and datetime(2023, month, 15),
        company_code,
        name,
        account,
        amount,
        "USD",
    )


def get_compression_codecs(folder: str) -> set[str]:
    footers = (pq.read_metadata(file) for file in Path(folder).rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def source(spark, folder) -> str:
    rows = [
        make_balance(code, month) for code in COMPANY_CODES for month in (None, 3, 1)
    ]
    table(spark, "balances", rows + [make_balance("A", 2)] * 200).write.parquet(
        f"{folder}/in"
    )
    return f"{folder}/in"


def test_extract_overwrites_output_directory(spark, source, folder):
    for _ in range(2):
        assert datasets.extract_company(spark, source, f"{folder}/out", "a") == (3, 6)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{folder}/out"), "company_code")
        == [("a",)] * 3
    )


def test_company_codes_round_trip_as_partition_values(spark, source, folder):
    datasets.write_by_company(spark, source, f"{folder}/out")
    partitioned_df = datasets.read_balances(spark, f"{folder}/out")
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
        spark.read.parquet(source).replace("", None, "company_code")
    )
    assert get_compression_codecs(f"{folder}/out") == {"GZIP"}
    company_df = datasets.filter_by_company(partitioned_df, "007")
    assert (
        company_df.count() == 3
        and "PartitionFilters: [isnotnull(company_code" in get_physical_plan(company_df)
    )


@pytest.mark.usefixtures("many_slices")
def test_sorted_write_splits_skewed_key_and_preserves_order(spark, source, folder):
    datasets.write_sorted(spark, source, f"{folder}/out")
    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in sorted(Path(folder).glob("out/*.parquet"))
    ]
    keys = [
        (row["company_code"], row["as_of_date"])
        for rows in rows_by_file
        for row in rows
    ]
    assert keys == sorted(
        keys, key=lambda key: [(value is None, value) for value in key]
    )
    assert max(map(len, rows_by_file)) < 100 and get_compression_codecs(
        f"{folder}/out"
    ) == {"SNAPPY"}
    layout = set(
        collect_sorted_rows(datasets.describe_sorted_layout(spark, f"{folder}/out"))
    )
    assert layout == {(*key, keys.index(key), keys.count(key)) for key in keys}


def test_date_filter_is_pushed_down_to_parquet(spark, source):
    filtered_df = datasets.filter_after_cutoff(
        datasets.read_balances(spark, source), datetime(2023, 2, 15)
    )
    assert filtered_df.count() == len(
        COMPANY_CODES
    ) and "GreaterThan(as_of_date" in get_physical_plan(filtered_df)


def test_long_names_are_rejected_instead_of_truncated(spark, folder):
    rows = [
        make_balance("A", account="007", name="é" * 50),
        make_balance("A", account="+1", name=None),
        make_balance("A", name="x" * 50 + " "),
    ]
    warehouse = Warehouse.temporary(spark, "test")
    balances_df = table(spark, "balances", rows)
    for _ in range(2):
        shapes = warehouse_load.load_warehouse_table(
            balances_df, warehouse, "Items", f"{folder}/bad"
        )
        assert shapes == ((2, 5), (1, 6))
    assert collect_sorted_rows(warehouse.read("Items"), "field_1", "field_2") == [
        (None, None),
        (7, "é" * 50),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/bad")) == rows[2:]


def test_inactive_accounts_are_forward_filled_to_last_month(spark):
    rows = [
        make_balance("A", 1, 5.0),
        make_balance("A", 1, 8.0),
        make_balance("A", 2, math.nan),
        make_balance("A", 2, -1.0, account="2"),
        make_balance("A", 3, 2.0),
        make_balance("B", 4, 1.0),
        make_balance(None, 6, 1.0),
    ]
    totals_df = month_end.compute_month_end_totals(table(spark, "balances", rows)).drop(
        "currency_code"
    )
    assert collect_sorted_rows(totals_df) == [
        ("A", date(2023, 1, 1), 1, 0, 8),
        ("A", date(2023, 2, 1), 2, 1, 7),
        ("A", date(2023, 3, 1), 2, 1, 1),
        ("A", date(2023, 4, 1), 2, 2, 1),
        ("B", date(2023, 4, 1), 1, 0, 1),
    ]
