"""Tests for studies, strategies and models on 15-minute bars."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tapewright.operators.kmeans import fit_kmeans
from tapewright.plans.intraday import (
    queries,
    stored,
    strategies,
    studies,
    volume_models,
)
from tapewright.sources.tables import read_table, table_path
from tests.support.rows import (
    NOON,
    to_decimal,
    get_physical_plan,
    make_stored_bar,
    table,
    collect_sorted_rows,
)


def quarter_hour_start(bar_index: int, day: int = 2) -> datetime:
    return datetime(2025, 6, day, 9, 30) + timedelta(minutes=15 * bar_index)


def create_clean_bars_df(spark, rows):
    return stored.clean_bars(table(spark, "stored_bars", rows))


def make_intraday_bars(*closes, ticker: str = "A", day: int = 2) -> list[tuple]:
    return [
        make_stored_bar(ticker, quarter_hour_start(i, day), close)
        for i, close in enumerate(closes)
    ]


def run_accumulation_distribution(spark, data_dir, rows):
    table(spark, "stored_bars", rows).write.parquet(table_path(data_dir, "stored_bars"))
    return queries.accumulation_distribution(spark, data_dir)


def test_zero_price_correction_removes_bar(spark):
    corrections = [
        make_stored_bar(
            "A", quarter_hour_start(0), 0, inserted_at=NOON + timedelta(days=1)
        ),
        make_stored_bar("A", quarter_hour_start(1), 7),
    ]
    result_df = create_clean_bars_df(spark, make_intraday_bars(5, 6) + corrections)
    assert collect_sorted_rows(result_df, "datetime", "close") == [
        (quarter_hour_start(1), 7)
    ]


def test_hourly_volume_does_not_overflow_int32(spark):
    rows = [
        make_stored_bar("A", quarter_hour_start(i), i + 1, 2**31 - 1) for i in range(3)
    ]
    assert collect_sorted_rows(
        studies.resample(create_clean_bars_df(spark, rows), 60),
        "open",
        "close",
        "volume",
    ) == [
        (1, 2, 2**32 - 2),
        (3, 3, 2**31 - 1),
    ]


def test_vwap_is_null_until_first_volume_and_resets_daily(spark):
    rows = [
        make_stored_bar("A", quarter_hour_start(0), 3, 0),
        make_stored_bar("A", quarter_hour_start(1), 6),
    ]
    result_df = studies.compute_running_vwap_twap(
        create_clean_bars_df(spark, rows + make_intraday_bars(9, day=3))
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (0, None, 3),
        (100, 6, 4.5),
        (100, 9, 9),
    ]


def test_value_area_ends_at_exactly_seventy_percent(spark):
    levels = [("10.24", 70), ("10.25", 15), ("9.99", 15)]
    rows = [
        make_stored_bar("A", quarter_hour_start(i), *level)
        for i, level in enumerate(levels)
    ]
    result_df = studies.compute_volume_profile(create_clean_bars_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "price_level", "is_peak", "in_value_area"
    ) == [
        (9.75, False, False),
        (10, True, True),
        (10.25, False, False),
    ]


def test_on_balance_volume_accumulates_across_days(spark):
    bars_df = create_clean_bars_df(
        spark, make_intraday_bars(5, 6, 6) + make_intraday_bars(4, 3, day=5)
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(studies.compute_volume_indicators(bars_df))
    ] == [0, 100, 100, 0, -100]


def test_volume_indicators_use_single_pass_and_no_join_without_skew(spark, folder):
    plan = get_physical_plan(
        run_accumulation_distribution(spark, folder, make_intraday_bars(5, 6))
    )
    assert "Join" not in plan and plan.count("Exchange") == 2
    assert plan.partition("Exchange")[0].count("Sort [") == 1


def test_volume_indicators_distribute_skewed_ticker_across_partitions(
    spark, folder, many_slices
):
    num_bars = stored.SMALL_WINDOW_ROWS + 1
    rising_bars = [
        make_stored_bar(ticker, quarter_hour_start(i), i + 1)
        for ticker in ("H", None)
        for i in range(num_bars)
    ]
    result_df = run_accumulation_distribution(
        spark, folder, rising_bars + make_intraday_bars(6, 5)
    )
    expected = [("A", -100), ("A", 0), *(("H", 100 * i) for i in range(num_bars))]
    assert collect_sorted_rows(result_df, "ticker", "on_balance_volume") == expected
    partition_sizes = Counter(
        row[-1] for row in result_df.select("*", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < num_bars / 3


def test_volume_indicators_skip_duplicates_and_null_keys(spark, folder):
    bars = [
        make_stored_bar("", quarter_hour_start(0), 6, high=6, low=4),
        make_stored_bar("", quarter_hour_start(0, day=3), 0),
        make_stored_bar("", quarter_hour_start(0, day=4), 7, 10, high=6, low=8),
        make_stored_bar("", quarter_hour_start(1, day=4), 9, None),
        make_stored_bar("", quarter_hour_start(0, day=5), 4, 30, high=6, low=4),
        make_stored_bar(None, quarter_hour_start(0), 5),
        ("", None, None, *[to_decimal(5)] * 4, 100, NOON),
    ]
    assert collect_sorted_rows(
        run_accumulation_distribution(spark, f"{folder}/odd", bars * 2).drop("ticker")
    ) == [
        (quarter_hour_start(0), 100, 100, 0),
        (quarter_hour_start(0, day=4), 0, 100, 10),
        (quarter_hour_start(0, day=5), -30, 70, -20),
    ]
    assert run_accumulation_distribution(spark, f"{folder}/empty", []).isEmpty()


@pytest.mark.parametrize("busy_tickers", [[], ["A"], ["A", "B"]])
def test_skew_handling_does_not_change_volume_indicators(spark, busy_tickers):
    rows = [
        make_stored_bar(
            ticker,
            quarter_hour_start(i, day),
            2 + i * day % 5,
            7**i + day,
            high=8,
            low=1,
        )
        for ticker in ("A", "B", None)
        for day in (2, 3, 6, 9)
        for i in range(day)
    ]
    bars_df = table(spark, "stored_bars", rows)
    result_df = studies.compute_volume_indicators(bars_df, busy_tickers)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        studies.compute_volume_indicators(bars_df)
    )


def test_find_skewed_tickers_applies_absolute_and_relative_thresholds(spark, configure):
    configure("spark.sql.shuffle.partitions", "2")
    df = table(spark, "ticker string", zip("A" * 89 + "B" * 6 + "C" * 5))
    assert sorted(stored.busy_tickers(df, min_rows=0)) == ["A", "B"]
    assert stored.busy_tickers(df, min_rows=6) == ["A"]


def test_breakout_requires_close_strictly_outside_opening_range(spark):
    rows = make_intraday_bars(5, 6, 6, 4, 9) + make_intraday_bars(5, 6, 5, ticker="B")
    result_df = strategies.find_opening_range_breakouts(
        create_clean_bars_df(spark, [*rows, make_stored_bar("C", NOON, 1)])
    )
    assert collect_sorted_rows(
        result_df, "ticker", "direction", "breakout_time", "day_close"
    ) == [
        ("A", "down", quarter_hour_start(3), 9),
        ("B", "none", None, 5),
    ]


@pytest.mark.parametrize("rows_per_batch", ["2", "10000"])
def test_trailing_stop_tracks_highest_close_with_exact_comparison(
    spark, configure, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    rows = make_intraday_bars(
        90, 91, 100, "99.0001", 99, 101, 102
    ) + make_intraday_bars(1, 2, day=3)
    result_df = strategies.backtest_trailing_stop(create_clean_bars_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "entry_time", "exit_time", "pnl", "exit_reason"
    ) == [
        (quarter_hour_start(1), quarter_hour_start(4), 8, "stop"),
        (quarter_hour_start(5), quarter_hour_start(6), 1, "day_end"),
    ]


def test_best_holding_time_is_selected_from_data_before_cutoff(spark):
    closes_by_day = {2: (90, 120, 95, 110, 80), 3: (500, 100, 100, 50, 500)}
    rows = [
        make_stored_bar("A", quarter_hour_start(i, day), close, open=100)
        for day, closes in closes_by_day.items()
        for i, close in enumerate(closes)
    ]
    (actual,) = collect_sorted_rows(
        strategies.find_best_holding_times(
            create_clean_bars_df(spark, rows), date(2025, 6, 3)
        )
    )
    assert actual[1:3] == ("09:45", "10:15")
    assert actual[3:] == pytest.approx((math.log(1.2 * 0.95 * 1.1), math.log(0.5)))


def test_volume_forecast_matches_closed_form_ridge_regression(spark, folder):
    volumes = np.random.default_rng(0).integers(0, 5_000, (9, 10))
    rows = [
        make_stored_bar("A", quarter_hour_start(i, day + 1), to_decimal(1), int(volume))
        for (day, i), volume in np.ndenumerate(volumes)
    ]
    y = np.log1p(volumes)
    expanding_mean = np.cumsum(y, axis=0)[:-1] / np.arange(1, 9)[:, None]
    features = np.stack(
        [np.ones((8, 9)), y[1:, :-1], expanding_mean[:, 1:]], axis=-1
    ).reshape(-1, 3)
    x_train = features[:45]
    targets = y[1:, 1:].ravel()
    weights = np.linalg.solve(
        x_train.T @ x_train + np.diag([0, 1, 1]), x_train.T @ targets[:45]
    )

    bars_df = create_clean_bars_df(spark, rows + make_intraday_bars(1, ticker="B"))
    result_df = volume_models.forecast_volumes(bars_df, folder)
    assert [row[-1] for row in collect_sorted_rows(result_df)] == pytest.approx(
        features[45:] @ weights
    )
    (coefficients,) = collect_sorted_rows(
        spark.read.parquet(f"{folder}/coefficients"), "a", "b", "c"
    )
    (errors,) = collect_sorted_rows(
        spark.read.parquet(f"{folder}/test_errors"), "mean_absolute_error"
    )
    assert coefficients == pytest.approx(weights)
    assert errors[0] == pytest.approx(
        np.abs(features[45:] @ weights - targets[45:]).mean()
    )


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    rng, min_cost = np.random.default_rng(1), math.inf
    for _ in range(200):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(25):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        min_cost = min(min_cost, sq_distances.min(axis=1).sum())
    return min_cost


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, actual_sq_distances, num_clusters: int
) -> None:
    sizes = np.bincount(labels).tolist()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(sizes) == num_clusters and sizes == sorted(sizes, reverse=True)
    assert actual_sq_distances == pytest.approx(
        sq_distances[np.arange(len(labels)), labels]
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert sum(actual_sq_distances) <= 1.05 * best_kmeans_cost(points, num_clusters)


def test_volume_curve_clustering_is_near_optimal(spark, data_dir, folder):
    bars_df = stored.clean_bars(read_table(spark, data_dir, "stored_bars"))
    points = np.array(
        [
            curve
            for _, _, curve in collect_sorted_rows(
                volume_models.compute_volume_curves(bars_df)
            )
        ]
    )
    result_df = volume_models.cluster_volume_curves(bars_df, f"{folder}/means")
    _, _, labels, sq_distances = zip(*collect_sorted_rows(result_df))
    assert points.shape[1] == 27 and points.sum(axis=1) == pytest.approx(1)
    assert_good_clustering(points, np.array(labels), sq_distances, 4)
    assert spark.read.parquet(f"{folder}/means").count() == 4


def test_kmeans_finds_outlier_cluster_regardless_of_partitioning(spark):
    points = np.random.default_rng(2).standard_normal((400, 3))
    points[:3] += 200
    df = table(spark, "id int, point array<double>", enumerate(points.tolist()))
    fits = (
        fit_kmeans(df.repartition(num_partitions), "point", 3)
        for num_partitions in (1, 5)
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(fit.members.drop("point")) for fit in fits
    )
    _, labels, sq_distances = zip(*single_partition_rows)
    assert [row[:2] for row in single_partition_rows] == [
        row[:2] for row in multi_partition_rows
    ]
    assert_good_clustering(points, np.array(labels), sq_distances, 3)


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    df = table(spark, "point array<double>", [([1.0],), ([0.0],), ([1.0],)])
    result_df = fit_kmeans(df, "point", 4).members
    assert collect_sorted_rows(result_df) == [
        ([0.0], 1, 0.0),
        ([1.0], 0, 0.0),
        ([1.0], 0, 0.0),
    ]
