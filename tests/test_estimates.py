"""Tests for approximate and file metadata queries against exact values from the sample tables."""

import math
from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tapewright.catalogue import QUERIES
from tapewright.sql_specs import load_sql
from tests.support.comparison import run_sql
from tests.support.rows import collect_sorted_rows


def compute_rank_error(
    estimate: object, sorted_values: list, target_rank: float
) -> float:
    """Return the distance from `target_rank` to the nearest 1-based rank of `estimate`, which must be present."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def query_exact_aggregates(query: str, data_dir: str, keys: int) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in run_sql(query, data_dir).to_pylist())
    return {row[:keys]: row[keys:] for row in rows}


def test_approximate_var(spark, data_dir):
    query = f"SELECT coalesce(sum(pnl), 0) FROM ({load_sql('bronze_trades')}) GROUP BY trade_id"
    pnl_totals = sorted(run_sql(query, data_dir).column(0).to_pylist())
    actual = collect_sorted_rows(QUERIES["var_approximate"](spark, data_dir))
    assert [str(row[0]) for row in actual] == ["0.900", "0.950", "0.975", "0.990"]
    for confidence, count, estimate in actual:
        target_rank = math.floor((1 - confidence) * count) + 1
        assert count == len(pnl_totals)
        assert (
            compute_rank_error(estimate, pnl_totals, target_rank) <= count / 1_000 + 1
        )


def test_latency_quantiles(spark, data_dir):
    query = f"""
        SELECT endpoint, time_bucket(INTERVAL 10 MINUTE, received_at),
               list_sort(list(epoch_us(received_at) // 1000 - timestamp_ms))
        FROM ({load_sql("readable_frames")}) WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2"""
    expected_by_key = query_exact_aggregates(query, data_dir, keys=2)
    for row in collect_sorted_rows(QUERIES["feed_latency_quantiles"](spark, data_dir)):
        (latencies,) = expected_by_key.pop(row[:2])
        count = len(latencies)
        slow_count = sum(latency_ms >= 50 for latency_ms in latencies)
        assert row[2:6] == (count, slow_count, 4 * slow_count > count, latencies[-1])
        for estimate, quantile in zip(row[6:], (0.5, 0.95, 0.99), strict=True):
            assert (
                compute_rank_error(estimate, latencies, quantile * count)
                <= count / 200 + 1
            )
    assert not expected_by_key


def test_user_reach(spark, data_dir):
    query = """
        SELECT CASE grouping(product_name, transaction_date)
                   WHEN 0 THEN 'product_day' WHEN 1 THEN 'product' ELSE 'all' END,
               product_name, transaction_date, count(*), count(DISTINCT user_id), list(amount_gbp)
        FROM bank_transactions GROUP BY ROLLUP (product_name, transaction_date)"""
    expected_by_key = query_exact_aggregates(query, data_dir, keys=3)
    actual = collect_sorted_rows(QUERIES["transactions_user_reach"](spark, data_dir))
    for *key, row_count, total, user_count, median in actual:
        exact_row_count, exact_user_count, amounts = expected_by_key.pop(tuple(key))
        amounts = sorted(amount for amount in amounts if amount is not None)
        assert (row_count, total) == (exact_row_count, sum(amounts))
        assert abs(user_count - exact_user_count) <= max(2, exact_user_count / 20)
        if amounts:
            assert (
                compute_rank_error(median, amounts, len(amounts) / 2)
                <= len(amounts) / 100 + 1
            )
    assert not expected_by_key


def test_file_inventory(spark, data_dir):
    actual = collect_sorted_rows(QUERIES["dataset_file_inventory"](spark, data_dir))
    assert [row[0] for row in actual] == [
        "balances",
        "bank_transactions",
        "stored_bars",
    ]
    for _, file_name, size_bytes, size_mb, row_count in actual:
        path = Path(data_dir, file_name)
        assert (size_bytes, row_count) == (
            path.stat().st_size,
            pq.read_metadata(path).num_rows,
        )
        assert size_mb == (Decimal(size_bytes) / 2**20).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
