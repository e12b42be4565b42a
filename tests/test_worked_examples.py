"""Check reports against hand-calculated expected values on small synthetic tables."""

import math
import statistics
from datetime import date, datetime, timedelta

import pytest

from tapewright.plans.daily import direction_model, dividends, history
from tapewright.plans.intraday import stored, studies
from tapewright.plans.intraday.reconcile import reconcile_days
from tapewright.plans.trades import cleaning, pnl, risk
from tapewright.plans.transactions.reach import compute_user_reach
from tests.support.rows import (
    FIRST_DAY,
    make_daily_bars,
    to_decimal,
    make_stored_bar,
    table,
    collect_sorted_rows,
)

CLEAN_TRADE_SCHEMA = (
    "trade_id string, portfolio_id bigint, business_date date, pnl decimal(35,2)"
)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def test_date_format_report_counts_formats_and_ambiguous_dates(spark):
    date_pnl_pairs = [
        ("1/2/2024 9:05", "1.10"),
        ("3/3/2024 9:05", None),
        ("1/13/2024", "2"),
        ("4/5/2024 1:02:03", "-3"),
        ("31-1-2024", "N/A"),
        ("2-1-2024 0:00:00", "0.25"),
        ("2024-01-02", "7"),
        ("", "8"),
        (None, "1"),
    ]
    raw_df = table(spark, "trade_rows", [("T", "1", *pair) for pair in date_pnl_pairs])
    assert collect_sorted_rows(
        cleaning.build_date_format_report(cleaning.to_bronze(raw_df))
    ) == [
        (-1, 2, 0, 0, 9, None, None),
        (0, 1, 0, 0, 7, None, None),
        (1, 2, 1, 1, to_decimal("1.10"), date(2024, 1, 2), date(2024, 3, 3)),
        (2, 1, 0, 0, 2, date(2024, 1, 13), date(2024, 1, 13)),
        (3, 1, 1, 0, -3, date(2024, 5, 4), date(2024, 5, 4)),
        (4, 1, 0, 1, 0, date(2024, 1, 31), date(2024, 1, 31)),
        (5, 1, 1, 0, 0.25, date(2024, 1, 2), date(2024, 1, 2)),
    ]


def test_daily_pnl_overall_and_per_book(spark):
    rows = [("a", 1, day(0), 5), ("a", 1, day(0), -7), ("A", 2, day(0), None)]
    rows.append((None, 1, day(2), 10))
    trades_df = table(spark, CLEAN_TRADE_SCHEMA, [*rows, ("b", 1, None, 100)])
    assert collect_sorted_rows(pnl.compute_daily_pnl(trades_df)) == [
        (None, 1, 1, 100, None),
        (day(0), 3, 2, -2, -2),
        (day(2), 1, 0, 10, 8),
    ]
    assert collect_sorted_rows(
        pnl.compute_daily_book_pnl(table(spark, CLEAN_TRADE_SCHEMA, rows))
    ) == [
        (1, day(0), 2, -2, -7),
        (1, day(2), 1, 10, 10),
        (2, day(0), 1, 0, None),
    ]


def test_var_and_expected_shortfall_per_book(spark):
    rows = [("T", 1, day(i), i - 50) for i in range(100)]
    rows += [
        ("T", 2, day(0), 3),
        ("T", 2, day(0), 4),
        ("T", 2, None, -99),
        ("T", None, day(0), -9),
    ]
    assert collect_sorted_rows(
        risk.compute_portfolio_var(table(spark, CLEAN_TRADE_SCHEMA, rows))
    ) == [
        (1, 100, -50, -45, -49, -47.5, -49.5),
        (2, 1, 7, 7, 7, 7, 7),
    ]


@pytest.mark.usefixtures("many_slices")
def test_headline_var_for_200_books_over_40_days(spark):
    rows = [
        (f"{b}/{d}", b, day(d), 40 * b + d - 4_000)
        for b in range(200)
        for d in range(40)
    ]
    assert dict(
        collect_sorted_rows(risk.headline_var(table(spark, CLEAN_TRADE_SCHEMA, rows)))
    ) == {
        "VaR 95% per trade": -3_600,
        "VaR 97.5% per trade": -3_800,
        "VaR 95% across all trades": 40 * 19_900 + 200 * (2 - 4_000),
        "VaR 99% per book": 780 + 40 * (80 - 4_000),
    }


def test_volatility_by_time_of_day(spark):
    rows = [
        make_stored_bar(
            "A", datetime(2025, 6, 2, 10), 20, 100, open=10, high=20, low=10
        ),
        make_stored_bar(
            "A", datetime(2025, 6, 3, 10, 0, 30), 10, 300, open=20, high=20, low=10
        ),
        make_stored_bar("A", datetime(2025, 6, 3, 11), 10, 7, high=9, low=10),
    ]
    bars_df = stored.clean_bars(table(spark, "stored_bars", rows))
    assert collect_sorted_rows(studies.compute_time_of_day_profile(bars_df)) == [
        ("A", "10:00", 2, pytest.approx(math.sqrt(2) * math.log(2)), 0.75, 200),
        ("A", "11:00", 1, None, pytest.approx(-0.1), 7),
    ]


def test_sessions_split_at_market_open_and_after_market_close(spark):
    bar_specs = [
        (9, 15, 1, 10),
        (9, 30, 5, 20),
        (12, 0, 9, 30),
        (16, 0, 4, 25),
        (16, 15, 2, 15),
    ]
    rows = [
        make_stored_bar("A", datetime(2025, 6, 2, *spec[:2]), *spec[2:])
        for spec in bar_specs
    ]
    result_df = studies.summarise_sessions(
        table(spark, "stored_bars", rows).drop("date", "inserted_at")
    )
    assert collect_sorted_rows(result_df.drop("ticker", "date")) == [
        ("post", 2, 2, 2, 2, 15, 1, 0.15),
        ("pre", 1, 1, 1, 1, 10, 1, 0.1),
        ("regular", 5, 9, 4, 4, 75, 3, 0.75),
    ]


def test_model_features_for_linearly_increasing_price(spark):
    rows = [
        (*row[:-1], 10 * (row[0] + 1))
        for row in make_daily_bars({"A": [*range(10, 31), 30]})
    ]
    features_df = direction_model.build_model_features(
        history.clean_bars(table(spark, "daily_bars", rows))
    )
    first_row, last_row = collect_sorted_rows(features_df.drop("symbol", "label_date"))
    expected_volatility = statistics.stdev(1 / close for close in range(10, 30))
    assert first_row[0] == day(20)
    assert first_row[1:] == pytest.approx((1 / 29, 0.2, 2, expected_volatility, 2, 0))
    assert (last_row[1], last_row[-1]) == (0, None)


def test_dividends_are_aligned_to_next_bar_and_reinvested(spark):
    bar_rows = make_daily_bars({"A": [10, None, None, 8, *[None] * 364, 16]})
    payouts = [(0, 9), (1, 5), (1, 1.5), (3, 0.5), (4, 3), (4, 0), (400, 1)]
    event_rows = [
        (i, "A", day(offset), "dividend", to_decimal(amount))
        for i, (offset, amount) in enumerate(payouts)
    ]
    result_df = dividends.compute_total_returns(
        history.clean_bars(table(spark, "daily_bars", bar_rows)),
        dividends.get_latest_dividends(table(spark, "company_events", event_rows)),
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (0, None, 1, 0),
        (2, 0, pytest.approx(1), 0.25),
        (0, 1, pytest.approx(2), 0),
    ]


def test_price_reconciliation_tolerance_is_ten_basis_points_inclusive(spark):
    last_bar_time = datetime(2024, 1, 1, 15, 45)
    intraday_rows = [
        make_stored_bar("A", last_bar_time, 100.1, 50),
        make_stored_bar("A", last_bar_time.replace(hour=16, minute=0), 1),
        make_stored_bar("B.L", last_bar_time, 100.1001),
        make_stored_bar("C", last_bar_time.replace(minute=44, second=59), 100),
        make_stored_bar("D", last_bar_time, 100),
    ]
    daily_rows = make_daily_bars(
        {"A.US": [100], "B.L": [100], "C.US": [100], "D": [100]}
    )
    result_df = reconcile_days(
        stored.clean_bars(table(spark, "stored_bars", intraday_rows)),
        table(spark, "daily_bars", daily_rows),
    )
    assert collect_sorted_rows(result_df, "symbol", "volume_ratio", "status") == [
        ("A.US", 0.5, "agrees"),
        ("B.L", 1, "differs"),
        ("C.US", 1, "cut_short"),
        ("D.US", None, "no_daily"),
    ]


def test_user_reach_is_zero_for_empty_input(spark):
    result_df = compute_user_reach(table(spark, "bank_transactions", []))
    assert collect_sorted_rows(result_df) == [("all", None, None, 0, 0, 0, None)]
