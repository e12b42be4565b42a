"""Tests for transaction exports, export reconciliation and user reach."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapewright.plans.transactions import export, reach
from tapewright.sources.database import Database
from tests.support.rows import fill_payments_table, table, collect_sorted_rows

DAY = date(2025, 6, 30)
LARGE_AMOUNT = Decimal("9876543210987654.32")
ROWS = [(1, "", "TRANSFER", DAY, LARGE_AMOUNT)] * 2 + [
    (None,) * 5,
    (900, "u", "", DAY, Decimal("-0.01")),
]


def test_database_export_is_idempotent_and_writes_batched_gzip_files(spark, folder):
    database = Database.embedded("bank")
    source_df = table(spark, "bank_transactions", ROWS * 3)
    fill_payments_table(database, source_df)
    for export_id in ("monday", "tuesday", "tuesday"):
        result = export.export_database_table(
            spark, database, "payments", folder, export_id, batch_size=2
        )
        assert (
            collect_sorted_rows(result.stored) == collect_sorted_rows(source_df)
            and result.rows == 12
        )

    footers = [pq.read_metadata(file) for file in Path(folder).glob("*.parquet")]
    assert (
        spark.read.parquet(folder).count() == 24 and len(footers) == 2 * result.batches
    )
    assert max(footer.num_rows for footer in footers) == 2
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"GZIP"}


def test_reconciliation_compares_full_row_occurrence_counts(spark, folder):
    source_df = table(spark, "bank_transactions", ROWS)
    exported_df = table(spark, "bank_transactions", [*ROWS[1:], ROWS[2]])
    assert collect_sorted_rows(
        export.reconcile(source_df, exported_df, f"{folder}/differences")
    ) == [
        (None, None, 1, 2, 0, 1, 0, 0),
        (DAY, "", 1, 1, 0, 0, Decimal("-0.01"), Decimal("-0.01")),
        (DAY, "TRANSFER", 2, 1, 1, 0, 2 * LARGE_AMOUNT, LARGE_AMOUNT),
    ]
    differences = collect_sorted_rows(spark.read.parquet(f"{folder}/differences"))
    assert differences == [(*ROWS[2], 1, 2), (*ROWS[0], 2, 1)]


def test_user_reach_is_within_tolerance_and_separates_subtotals_from_null_keys(spark):
    card_rows = [
        (i, f"user{i % 20_000}", "CARD", DAY, Decimal(i) / 100) for i in range(30_000)
    ]
    result_df = reach.compute_user_reach(
        table(spark, "bank_transactions", card_rows + ROWS)
    )
    metrics_by_group = {row[:3]: row[3:] for row in collect_sorted_rows(result_df)}
    assert len(metrics_by_group) == 9
    assert (
        metrics_by_group["product_day", None, None]
        == metrics_by_group["product", None, None]
        == (1, 0, 0, None)
    )
    assert metrics_by_group["product", "TRANSFER", None] == (
        2,
        2 * LARGE_AMOUNT,
        1,
        LARGE_AMOUNT,
    )
    row_count, total_amount, user_count, median_amount = metrics_by_group[
        "all", None, None
    ]
    assert (row_count, total_amount) == (
        30_004,
        sum(row[4] or 0 for row in card_rows + ROWS),
    )
    assert (
        user_count == pytest.approx(20_002, rel=0.03)
        and abs(100 * median_amount - 15_000) <= 100
    )
