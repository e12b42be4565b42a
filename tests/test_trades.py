"""Tests for trade file ingestion, PnL and Value-at-Risk (VaR). The malformed rows are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tapewright.plans.trades import cleaning, medallion, pnl, risk
from tapewright.sources.tables import read_table
from tapewright.sources.trade_files import MissingColumnError, read_trade_files
from tapewright.sources.warehouse import MissingTableError, Warehouse
from tapewright.sql_specs import load_sql
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.faults import SimulatedJobFailure, stop_at_call
from tests.support.rows import FIRST_DAY, to_decimal, table, collect_sorted_rows

CLEAN_TRADE_SCHEMA = (
    "trade_id string, portfolio_id bigint, business_date date, pnl decimal(35,2)"
)
RUN_TIME = datetime(2025, 7, 1, 5)
TRADE_CSV = (
    "\ufeffTradeID,PortfolioId,businessDate,PnL\r\n"
    '"a,""b""\r\nc", 007 ,3/11/2023 8:20, -1.005 \r\n'
    ' t\\1 ,x,31/2/2024,"1,204.50"\r\n'
    ",,,\r\n"
    'T2,8,3-11-2023,"2e1"\r\n'
)


@pytest.fixture
def landed(tmp_path) -> str:
    (tmp_path / "trades.csv").write_bytes(TRADE_CSV.encode())
    return str(tmp_path)


def make_random_trades(num_trades: int, books: int, days: int) -> list[tuple]:
    rng = random.Random(num_trades)
    return [
        (
            f"T{i}",
            rng.randrange(books),
            FIRST_DAY + timedelta(days=rng.randrange(days)),
            Decimal(rng.randint(-400, 400)) / 4,
        )
        for i in range(num_trades)
    ]


def test_medallion_casts_types_without_dropping_rows(spark, landed):
    warehouse = Warehouse.temporary(spark, "test")
    table_shapes = medallion.run_medallion(warehouse, landed, RUN_TIME)
    assert list(table_shapes.values()) == [(4, 4), (4, 6), (4, 2)]
    assert collect_sorted_rows(
        warehouse.read(medallion.SILVER_TABLE).drop("processed_at")
    ) == [
        (None, None, None, None, None),
        (" t\\1 ", None, None, None, None),
        ("T2", 8, "2023-11-03 00:00:00", "2023-11-03", 20.0),
        ('a,"b"\r\nc', 7, "2023-03-11 08:20:00", "2023-03-11", -1.01),
    ]
    assert (
        collect_sorted_rows(warehouse.read(medallion.GOLD_TABLE), "value")
        == [(-1.01,)] * 4
    )


def test_medallion_retry_after_failure_is_idempotent(spark, landed):
    warehouse = Warehouse.temporary(spark, "test")
    with stop_at_call(Warehouse, "replace", 2, after=True), pytest.raises(
        SimulatedJobFailure
    ):
        medallion.run_medallion(warehouse, landed, RUN_TIME)
    rows_before_retry = collect_sorted_rows(warehouse.read(medallion.SILVER_TABLE))
    medallion.run_medallion(warehouse, landed, RUN_TIME)
    assert (
        collect_sorted_rows(warehouse.read(medallion.SILVER_TABLE)) == rows_before_retry
    )
    assert warehouse.tables() == sorted(
        [medallion.BRONZE_TABLE, medallion.SILVER_TABLE, medallion.GOLD_TABLE]
    )


def test_gold_layer_requires_silver_table(spark):
    with pytest.raises(MissingTableError, match=medallion.SILVER_TABLE):
        medallion.build_gold(Warehouse.temporary(spark, "test"))


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "trades.csv").write_text(
        "PnL,Desk,businessDate,TradeID,PortfolioId\n1,d,2,3,4\n"
    )
    assert collect_sorted_rows(read_trade_files(spark, str(tmp_path))) == [
        ("3", "4", "2", "1")
    ]


@pytest.mark.parametrize(("split_bytes", "least_tasks"), [(10**8, 1), (301, 20)])
def test_parsed_records_are_independent_of_input_split_size(
    spark, landed, configure, split_bytes, least_tasks
):
    long_field = "x\r\n" * 400
    csv_block = (
        f'a\rb,1,d,2\r\n\r\n"{long_field}",2,"d\n\ne",3\n\n' + "plain,3,d,4\r\n" * 90
    )
    header = TRADE_CSV.partition("\r\n")[0]
    Path(landed, "trades.csv").write_bytes(
        f"{header}\r\n{csv_block * 3}last,4,d,5".encode()
    )
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    result_df = read_trade_files(spark, landed)
    block_records = [("a\rb", "1", "d", "2"), (long_field, "2", "d\n\ne", "3")]
    block_records += [("plain", "3", "d", "4")] * 90
    assert collect_sorted_rows(result_df) == sorted(
        [*block_records * 3, ("last", "4", "d", "5")]
    )
    assert result_df.rdd.getNumPartitions() >= least_tasks


@pytest.mark.parametrize("body", ['a",1,d,2\nb,1,d,2\n', 'a",1,d,2\nb",1,d,2\n'])
def test_unescaped_quotes_raise_instead_of_dropping_rows(spark, tmp_path, body):
    (tmp_path / "trades.csv").write_text(
        f"TradeID,PortfolioId,businessDate,PnL\n{body}"
    )
    with pytest.raises(Exception, match="quoted field"):
        read_trade_files(spark, str(tmp_path)).collect()


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "trades.csv").write_text("TradeID,PortfolioId,businessDate\n1,2,3\n")
    with pytest.raises(MissingColumnError, match="PnL"):
        read_trade_files(spark, str(tmp_path))


def test_header_mismatch_in_later_file_raises(spark, landed, tmp_path):
    (tmp_path / "z.csv").write_text("TradeID,Book,businessDate,PnL\r\n1,2,3,4\r\n")
    with pytest.raises(Exception, match="PortfolioId"):
        read_trade_files(spark, landed).collect()


@pytest.mark.usefixtures("many_slices")
def test_bronze_and_gold_match_reference_sql(spark, data_dir):
    raw_df = read_table(spark, data_dir, "trade_rows")
    for result_df, query_name in (
        (cleaning.to_bronze(raw_df), "bronze_trades"),
        (risk.headline_var(cleaning.clean_trades(raw_df)), "headline_var"),
    ):
        assert_same_rows(result_df.toArrow(), run_sql(load_sql(query_name), data_dir))


@pytest.mark.usefixtures("many_slices")
def test_var_is_an_observed_total_even_with_ties(spark):
    amounts = [-30, -20, -10, *[0] * 36, None]
    trades_df = table(
        spark,
        CLEAN_TRADE_SCHEMA,
        [(f"T{i}", 1, None, to_decimal(x)) for i, x in enumerate(amounts)],
    )
    assert dict(collect_sorted_rows(risk.headline_var(trades_df))) == {
        "VaR 95% per trade": -10,
        "VaR 97.5% per trade": -20,
        "VaR 95% across all trades": -60,
        "VaR 99% per book": -60,
    }


def test_var_is_null_for_empty_input(spark):
    trades_df = table(spark, CLEAN_TRADE_SCHEMA, [])
    assert collect_sorted_rows(risk.headline_var(trades_df), "value") == [(None,)] * 4
    assert (
        collect_sorted_rows(
            risk.compute_approximate_var(trades_df), "trade_count", "var_estimate"
        )
        == [(0, None)] * 4
    )


@pytest.mark.parametrize("count", [1, 19, 20_000])
def test_approximate_var_is_within_rank_error_bound(spark, count):
    totals = sorted(
        Decimal(cents) / 100 for cents in random.Random(0).sample(range(10**7), count)
    )
    totals[0] = Decimal("-12345678901234567890.12")
    rows = [(f"T{i}", None, None, total) for i, total in enumerate(totals)]
    result_rows = collect_sorted_rows(
        risk.compute_approximate_var(table(spark, CLEAN_TRADE_SCHEMA, rows))
    )
    for confidence, trade_count, estimate in result_rows:
        assert trade_count == count
        expected_rank = math.floor((1 - confidence) * count)
        assert abs(totals.index(estimate) - expected_rank) <= count / 1000 + 1
    estimates = [estimate for _, _, estimate in result_rows]
    assert estimates == sorted(estimates, reverse=True)


def test_rolling_var_uses_only_preceding_days(spark):
    trades_df = table(
        spark, CLEAN_TRADE_SCHEMA, make_random_trades(300, books=1, days=60)
    )
    backtest_rows = collect_sorted_rows(
        risk.backtest_rolling_var(trades_df, history=20, percent=90)
    )
    daily_pnl = [row[2] for row in backtest_rows]
    expected_var = [None] * 20 + [
        sorted(daily_pnl[i - 20 : i])[2] for i in range(20, len(backtest_rows))
    ]
    assert [row[4] for row in backtest_rows] == expected_var
    assert backtest_rows[-1][6] == sum(
        total < var for total, var in zip(daily_pnl[20:], expected_var[20:])
    )


def test_tail_contributions_sum_to_firm_totals(spark):
    trades_df = table(
        spark,
        CLEAN_TRADE_SCHEMA,
        [*make_random_trades(500, books=4, days=45), ("x", None, FIRST_DAY, 1)],
    )
    tail_totals = [
        total
        for (total,) in collect_sorted_rows(
            pnl.compute_daily_pnl(trades_df), "total_pnl"
        )
    ][:3]
    _, tail_pnl, var_day_pnl, shortfall = zip(
        *collect_sorted_rows(risk.compute_tail_contributions(trades_df))
    )
    assert (sum(tail_pnl), sum(var_day_pnl)) == (sum(tail_totals), tail_totals[-1])
    assert sum(shortfall) == pytest.approx(float(sum(tail_totals)) / 3)


def test_worst_losses_break_ties_by_code_point(spark):
    rows = [
        (trade_id, 1, date(2024, 1, 2), -5)
        for trade_id in ("b", "\U0001f600", "\uff5e", "B", None)
    ]
    result_df = pnl.find_worst_losses(table(spark, CLEAN_TRADE_SCHEMA, rows), count=3)
    assert collect_sorted_rows(result_df, "loss_rank", "trade_id") == [
        (1, "B"),
        (2, "b"),
        (3, "\uff5e"),
    ]
