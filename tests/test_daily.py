"""Tests for indicators, backtests and portfolios computed from daily bars."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tapewright.plans.daily import backtests, history, indicators, portfolios, splits
from tests.support.rows import FIRST_DAY, make_daily_bars, table, collect_sorted_rows


def create_clean_bars_df(spark, **closes):
    closes_by_symbol = {
        symbol.replace("_", "."): series for symbol, series in closes.items()
    }
    return history.clean_bars(
        table(spark, "daily_bars", make_daily_bars(closes_by_symbol))
    )


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def test_deduplication_keeps_latest_load_even_with_null_close(spark):
    rows = [
        *make_daily_bars({"A": [1, 2]}),
        (9, "A", day(1), None, None, None, None, None),
    ]
    bars_df = table(spark, "daily_bars", rows)
    assert collect_sorted_rows(history.clean_bars(bars_df), "close") == [(1,)]
    assert collect_sorted_rows(
        history.get_latest_bars(bars_df), "recency", "close"
    ) == [(1, None), (2, 1)]


def test_weeks_start_on_monday(spark):
    resampled_df = history.resample(create_clean_bars_df(spark, A=range(1, 10)))
    assert collect_sorted_rows(
        resampled_df, "period", "period_start", "open", "close", "bar_count"
    ) == [
        ("m", day(0), 1, 9, 9),
        ("w", day(0), 1, 7, 7),
        ("w", day(7), 8, 9, 2),
    ]


def test_trend_levels_use_only_preceding_bars(spark):
    levels_df = indicators.compute_trend_levels(
        create_clean_bars_df(spark, A=[4, 6, None, 6, 7, 1]), [3], level_bars=2
    )
    assert [row[3:] for row in collect_sorted_rows(levels_df)] == [
        (None, None, None, None),
        (None, None, None, None),
        (16 / 3, 4, 6, "none"),
        (19 / 3, 6, 6, "up"),
        (14 / 3, 6, 7, "down"),
    ]


def test_constant_prices_have_zero_volatility(spark):
    volatility_df = indicators.compute_returns_and_volatility(
        create_clean_bars_df(spark, A=[1, *[3.3] * 22])
    )
    assert [row[-1] for row in collect_sorted_rows(volatility_df)][21:] == [0, 0]


def test_max_drawdown_ties_resolve_to_earliest(spark):
    bars_df = create_clean_bars_df(
        spark, A=[10, 10, 7, 9, 10, 30, 21], B=[1, 2, 2], C=[4, 3]
    )
    assert collect_sorted_rows(indicators.compute_max_drawdown(bars_df)) == [
        ("A", 7 / 10 - 1, day(1), day(2), day(4), 7 / 10 - 1),
        ("B", 0, None, None, None, 0),
        ("C", -0.25, day(0), day(1), None, -0.25),
    ]


def test_macd_matches_pandas_for_histories_of_different_lengths(spark):
    closes = pd.Series(np.random.default_rng(0).uniform(5, 9, 80).round(4))
    expected_macd = (
        closes.ewm(span=12, adjust=False).mean()
        - closes.ewm(span=26, adjust=False).mean()
    )
    *long_history_rows, single_bar_row = collect_sorted_rows(
        indicators.compute_macd(create_clean_bars_df(spark, A=closes, B=[3]))
    )
    assert [row[4] for row in long_history_rows] == pytest.approx(
        expected_macd.tolist()
    )
    assert [row[5] for row in long_history_rows] == pytest.approx(
        expected_macd.ewm(span=9, adjust=False).mean().tolist()
    )
    assert single_bar_row == ("B", day(0), 3, 3, 0, 0)


def test_crossover_position_lags_signal_by_one_bar(spark):
    bars_df = create_clean_bars_df(spark, A=[1, 2, 4, 3, 3, 5, 4, 8], B=[5])
    assert collect_sorted_rows(backtests.run_crossover_sweep(bars_df, [(1, 2)])) == [
        ("A", 1, 2, pytest.approx(4 / 2 * 3 / 4 * 4 / 5), 3, 2, 8),
        ("B", 1, 2, 1, 0, 0, 1),
    ]


def test_walk_forward_parameter_selection_has_no_lookahead_bias(spark):
    rng = np.random.default_rng(3)
    training_closes = rng.uniform(5, 9, 91).tolist()
    closes_by_symbol = {
        symbol: training_closes + rng.uniform(5, 9, 60).tolist() for symbol in "AB"
    }
    param_grid = [(1, 2), (2, 5), (3, 9)]
    row_a, row_b = collect_sorted_rows(
        backtests.run_walk_forward(
            create_clean_bars_df(spark, **closes_by_symbol), param_grid
        )
    )
    assert row_a[1] == date(2024, 4, 1)
    assert row_a[1:5] == row_b[1:5] and row_a[5] != row_b[5]


def test_portfolio_forward_fills_missing_prices(spark):
    bars_df = create_clean_bars_df(spark, A_X=[10, 20, None, 5], B_X=[None, 4, 8])
    assert [
        row[2:]
        for row in collect_sorted_rows(portfolios.compute_buy_and_hold_nav(bars_df))
    ] == [
        (1, 0, 1000, 0),
        (2, 0, 3000, 1000),
        (2, 1, 4000, 1000),
        (2, 1, 2500, -1500),
    ]


def test_mark_to_market_ignores_quotes_older_than_latest_bar(spark):
    schema = """
        code string, close double, datetime timestamp_ntz, timestamp bigint, response_id bigint,
        position int"""
    quotes = [
        ("A", 30.0, datetime(2024, 1, 2), 2, 1, 0),
        ("B", 9.0, datetime(2024, 1, 1), 1, 1, 1),
    ]
    bars_df = create_clean_bars_df(spark, A=[10, 20], B=[4, 8])
    snapshot_df = portfolios.mark_to_market(bars_df, table(spark, schema, quotes))
    assert collect_sorted_rows(snapshot_df, "symbol", "value", "pnl_since_close") == [
        ("A", 3000, 1000),
        ("B", 2000, 0),
    ]


@pytest.mark.usefixtures("many_slices")
def test_momentum_breaks_ties_by_symbol_and_excludes_missing_months(spark):
    def expand_monthly_closes(*closes):
        return [
            close if day_offset == 0 else None
            for close in closes
            for day_offset in range(31)
        ]

    bars_df = create_clean_bars_df(
        spark,
        A=expand_monthly_closes(0.1, None, None, 0.3, 0.6),
        B=expand_monthly_closes(1, 1, 1, 3, 3),
        C=expand_monthly_closes(2, 2, 2, 1, 4),
        D=expand_monthly_closes(1, 1, 1, None, 1),
    )
    quintiles_df = portfolios.compute_momentum_quintiles(bars_df)
    assert collect_sorted_rows(quintiles_df, "quintile", "mean_return") == [
        (1, 3),
        (2, 1),
        (4, 0),
    ]


def test_splits_and_reverse_splits_adjust_earlier_bars(spark):
    adjusted_df = splits.adjust_for_splits(
        create_clean_bars_df(spark, A=[100, 51, 40, 400])
    )
    assert [row[3:5] for row in collect_sorted_rows(adjusted_df)] == [
        (None, 500),
        (2, 510),
        (None, 400),
        (0.1, 400),
    ]
