"""Tests for the daily-bar statistical models against NumPy reference implementations."""

from datetime import timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tapewright.operators.correlation import top_correlated
from tapewright.operators.factors import leading_factors
from tapewright.operators.series import pack_series
from tapewright.plans.daily import direction_model, event_study, garch, history
from tapewright.sources.tables import read_table
from tests.support.rows import FIRST_DAY, make_daily_bars, table, collect_sorted_rows


def make_random_returns(num_symbols: int, num_days: int, seed: int = 0) -> pd.DataFrame:
    """Generate returns from a three-factor model, with a row per symbol and a column per date."""
    rng = np.random.default_rng(seed)
    systematic = rng.standard_normal((num_symbols, 3)) @ rng.standard_normal(
        (3, num_days)
    )
    return pd.DataFrame(
        0.005 * (systematic + rng.standard_normal((num_symbols, num_days))),
        index=[f"S{i:02d}" for i in range(num_symbols)],
        columns=[FIRST_DAY + timedelta(days=i) for i in range(num_days)],
    )


def with_edge_case_symbols(returns: pd.DataFrame) -> pd.DataFrame:
    """Inject missing values and duplicate, truncated, constant and initially constant series."""
    returns = returns.mask(np.random.default_rng(1).random(returns.shape) < 0.1)
    returns.iloc[1] = returns.iloc[0]
    returns.iloc[2, 20:] = np.nan
    returns.iloc[3] = 0.01
    returns.iloc[4, :90] = 0.01
    returns.iloc[5, 90:] = np.nan
    return returns


def create_returns_df(spark, returns: pd.DataFrame):
    rows = ((*key, value) for key, value in returns.stack().items())
    return table(spark, "symbol string, date date, simple_return double", rows)


def create_clean_bars_df(spark, returns: pd.DataFrame):
    closes = (50 * (1 + returns).cumprod(axis=1)).T.to_dict("list")
    return history.clean_bars(table(spark, "daily_bars", make_daily_bars(closes)))


@pytest.mark.parametrize("sizes", [(3, 1_024), (1_024, 2), (1_024, 1_024)])
def test_top_correlated_is_exact_for_any_block_size(spark, sizes):
    returns = with_edge_case_symbols(make_random_returns(14, 130))
    pairs = []
    for symbol, peer in permutations(returns.index, 2):
        overlap = returns.loc[[symbol, peer]].dropna(axis=1)
        if overlap.shape[1] >= 60 and (overlap.nunique(axis=1) > 1).all():
            pairs.append(
                (symbol, -round(np.corrcoef(overlap)[0, 1], 9), peer, overlap.shape[1])
            )
    expected = pd.DataFrame(sorted(pairs)).groupby(0).head(5)

    series_df = pack_series(
        create_returns_df(spark, returns), "symbol", "date", "simple_return"
    )
    actual = collect_sorted_rows(top_correlated(series_df, 5, 60, *sizes))
    assert [[row[0], row[2], row[4]] for row in actual] == expected[
        [0, 2, 3]
    ].values.tolist()
    assert [-row[3] for row in actual] == pytest.approx(expected[1].tolist(), abs=1e-9)


def assert_leading_eigenvectors(
    actual: list[tuple], matrix: pd.DataFrame, num_factors: int
) -> None:
    gram = (matrix @ matrix.T).to_numpy()
    assert {row[1] for row in actual} == set(range(1, num_factors + 1))
    vectors = []
    for factor, eigenvalue in enumerate(
        np.linalg.eigvalsh(gram)[::-1][:num_factors], 1
    ):
        symbols, _, loadings, variance_ratios = zip(
            *(row for row in actual if row[1] == factor)
        )
        vector = np.array(loadings)
        assert list(symbols) == list(matrix.index) and vector.sum() >= 0
        assert variance_ratios == pytest.approx(
            [eigenvalue / np.trace(gram)] * len(symbols)
        )
        assert np.linalg.norm(gram @ vector - eigenvalue * vector) <= 1e-4 * eigenvalue
        vectors.append(vector)
    assert np.array(vectors) @ np.array(vectors).T == pytest.approx(
        np.eye(num_factors), abs=1e-6
    )


@pytest.mark.parametrize(("symbols", "factors"), [(2, 2), (30, 3)])
def test_leading_factors_match_eigenvectors_with_small_block_width(
    spark, symbols, factors
):
    returns = make_random_returns(symbols, 50)
    series_df = pack_series(
        create_returns_df(spark, returns), "symbol", "date", "simple_return"
    )
    result_df = leading_factors(series_df, 3, block_width=6)
    assert_leading_eigenvectors(collect_sorted_rows(result_df), returns, factors)


def compute_garch_likelihood_and_volatility(
    returns: np.ndarray, alpha, beta
) -> tuple[np.ndarray, np.ndarray]:
    variance = long_run_variance = np.mean(returns**2)
    log_likelihood = 0
    for value in returns:
        log_likelihood = log_likelihood - (np.log(variance) + value**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def assert_garch_maximizes_likelihood(bars_df) -> list[str]:
    boundary_offsets = np.geomspace(1e-4, 0.05, 25)
    grid_axis = np.concatenate(
        [boundary_offsets, np.linspace(0, 1, 120), 1 - boundary_offsets]
    )
    persistence, alpha_ratio = (
        grid.ravel() for grid in np.meshgrid(0.999 * grid_axis, grid_axis)
    )
    closes = (
        bars_df.selectExpr("symbol", "date", "double(close) close")
        .orderBy("date")
        .toPandas()
    )
    actual = collect_sorted_rows(garch.fit_garch(bars_df))
    for symbol, count, alpha, beta, log_likelihood, volatility in actual:
        returns = np.diff(np.log(closes.close[closes.symbol == symbol]))
        grid_max = compute_garch_likelihood_and_volatility(
            returns, persistence * alpha_ratio, persistence * (1 - alpha_ratio)
        )[0].max()
        assert count == len(returns) and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (log_likelihood, volatility) == pytest.approx(
            compute_garch_likelihood_and_volatility(returns, alpha, beta)
        )
        assert log_likelihood >= grid_max - 0.1, symbol
    return [row[0] for row in actual]


def test_garch_handles_stock_splits_and_trading_suspensions(spark):
    returns = make_random_returns(6, 260)
    returns.iloc[0, 100:140] *= 6
    returns.iloc[1, 70] = -0.5
    returns.iloc[2, 150:] = 0.0
    returns.iloc[3, 30:200] = 0.0
    returns.iloc[4] = 0.0
    bars_df = create_clean_bars_df(spark, returns).where(
        "symbol != 'S05' OR date < '2024-04-10'"
    )
    assert assert_garch_maximizes_likelihood(bars_df) == ["S00", "S01", "S02", "S03"]


def test_garch_maximizes_likelihood_on_sample_data(spark, data_dir):
    assert assert_garch_maximizes_likelihood(
        history.clean_bars(read_table(spark, data_dir, "daily_bars"))
    )


def test_direction_model_matches_l2_logistic_regression(spark, folder):
    returns = make_random_returns(5, 120)
    bars_df = create_clean_bars_df(
        spark, returns + 0.5 * returns.shift(1, axis=1).fillna(0)
    )
    cutoff = FIRST_DAY + timedelta(days=100)
    samples = (
        direction_model.build_model_features(bars_df)
        .orderBy("symbol", "date")
        .toPandas()
    )
    features = samples[list(direction_model.FEATURES)]
    train_mask = samples.date < cutoff - timedelta(days=1)
    scaled = (
        ((features - features[train_mask].mean()) / features[train_mask].std())
        .assign(one=1)
        .to_numpy()
    )
    x = scaled[train_mask]
    y = samples.next_up[train_mask].to_numpy()
    weights = np.zeros(6)
    penalty = np.diag([0.01] * 5 + [0])
    for _ in range(20):
        probability = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (probability * (1 - probability)) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probability - y) / len(x) + penalty @ weights
        )

    predictions_df = direction_model.predict_direction(
        bars_df, cutoff, f"{folder}/model"
    )
    expected = 1 / (1 + np.exp(-scaled[samples.date >= cutoff] @ weights))
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == pytest.approx(
        expected, abs=1e-4
    )
    assert direction_model.evaluate(predictions_df).accuracy > 0.55
    assert LogisticRegressionModel.load(f"{folder}/model").numFeatures == 5


def test_direction_model_skips_training_on_single_class(spark, folder):
    bars_df = create_clean_bars_df(spark, make_random_returns(1, 40).abs() + 0.01)
    predictions_df = direction_model.predict_direction(
        bars_df, FIRST_DAY + timedelta(days=38), folder
    )
    assert collect_sorted_rows(predictions_df, "next_up", "probability_up") == [
        (None, None),
        (1, None),
    ]


def test_event_study_matches_reference_market_model(spark):
    returns = make_random_returns(6, 60)
    returns.iloc[0, 40] = np.nan
    returns.iloc[0, 41] += 0.2
    dates = returns.columns
    events = [("S00", dates[i], "earnings") for i in (40, 40, 10, 59)]
    result_df = event_study.compute_abnormal_returns(
        create_returns_df(spark, returns),
        table(spark, "symbol string, event_date date, event_type string", events),
        reach=2,
        estimation_days=30,
    )
    stock_returns = returns.iloc[0].dropna()
    market_returns = returns.mean()[stock_returns.index]
    coefficients = np.polyfit(market_returns.iloc[8:38], stock_returns.iloc[8:38], 1)
    expected = (stock_returns - np.polyval(coefficients, market_returns)).iloc[38:43]
    event_days, abnormal_returns, cumulative_returns = zip(
        *(row[3:] for row in collect_sorted_rows(result_df))
    )
    assert event_days == (-2, -1, 0, 1, 2) and abnormal_returns[2] > 0.1
    assert abnormal_returns == pytest.approx(expected.tolist())
    assert cumulative_returns == pytest.approx(expected.cumsum().tolist())
    summary = collect_sorted_rows(
        event_study.summarise_events(result_df), "event_day", "mean_abnormal_return"
    )
    assert [mean for _, mean in summary] == pytest.approx(abnormal_returns)
    event_rows = [
        (0, *event[:2], " Earnings", None) for event in [*events, ("S00", None)]
    ]
    study_df = event_study.run_event_study(
        create_returns_df(spark, returns),
        table(spark, "company_events", event_rows),
        ["earnings"],
        2,
        30,
    )
    assert (
        collect_sorted_rows(study_df, "event_count", "left_out_events") == [(1, 3)] * 5
    )
