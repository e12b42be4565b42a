"""Intraday volume forecasting and clustering on the output of `clean_bars`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, expr, lag

from tapewright.functions.times import time_of_day
from tapewright.operators.kmeans import fit_kmeans
from tapewright.operators.latest import top_per_key
from tapewright.plans.intraday.stored import BARS_PER_DAY, is_on_session_grid
from tapewright.scratch import materialise
from tapewright.sources.datasets import write_and_read_back, write_dataset


def build_forecast_examples(bars: DataFrame, test_days: int = 3) -> DataFrame:
    """Build one example per bar with both features, holding out each ticker's last `test_days`.

    The target `y` is ln(1 + volume), `x1` is the previous bar's `y` on the same day, and `x2` is
    the mean `y` at the same time of day on prior days.
    """
    ticker_dates = bars.select("ticker", "date").distinct()
    holdout_dates = top_per_key(
        ticker_dates, ["ticker"], [desc("date")], test_days, "recency"
    )
    day_window = Window.partitionBy("ticker", "date").orderBy("datetime")
    prior_days_window = (
        Window.partitionBy("ticker", time_of_day(col("datetime")))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bars.selectExpr("ticker", "date", "datetime", "volume", "log1p(volume) AS y")
        .withColumn("x2", avg("y").over(prior_days_window))
        .withColumn("x1", lag("y").over(day_window))
        .where("x1 IS NOT NULL AND x2 IS NOT NULL")
        .join(holdout_dates, ["ticker", "date"], "left")
        .selectExpr(
            "ticker",
            "datetime",
            "volume",
            "y",
            "x1",
            "x2",
            "recency IS NOT NULL AS is_test",
        )
    )


def fit_volume_models(
    examples: DataFrame, penalty: float = 1.0, min_examples: int = 30
) -> DataFrame:
    """Fit a ridge regression y = a + b * x1 + c * x2 per ticker from aggregated moments."""
    return (
        examples.where("NOT is_test")
        .groupBy("ticker")
        .agg(
            expr("count(*) AS training_examples"),
            *(avg(name).alias(f"mean_{name}") for name in ("y", "x1", "x2")),
            expr(f"regr_sxx(y, x1) + {penalty} AS s11"),
            expr(f"regr_sxx(y, x2) + {penalty} AS s22"),
            expr("regr_sxy(x1, x2) AS s12"),
            expr("regr_sxy(y, x1) AS s1y"),
            expr("regr_sxy(y, x2) AS s2y"),
        )
        .where(col("training_examples") >= min_examples)
        .withColumns(
            {
                "b": expr("(s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12)"),
                "c": expr("(s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12)"),
            }
        )
        .selectExpr(
            "ticker",
            "training_examples",
            "mean_y - b * mean_x1 - c * mean_x2 AS a",
            "b",
            "c",
        )
    )


def forecast_volumes(bars: DataFrame, model_dir: str) -> DataFrame:
    """Fit each ticker's model and forecast its held-out bars.

    Writes `coefficients` and `test_errors` (mean absolute error per ticker) under `model_dir`.
    """
    examples = materialise(build_forecast_examples(bars))
    models = write_and_read_back(
        fit_volume_models(examples), f"{model_dir}/coefficients"
    )
    forecasts = (
        examples.where("is_test")
        .join(models, "ticker")
        .withColumn("predicted_log_volume", expr("a + b * x1 + c * x2"))
    )
    errors = forecasts.groupBy("ticker").agg(
        expr("count(*) AS test_examples"),
        expr("avg(abs(y - predicted_log_volume)) AS mean_absolute_error"),
    )
    write_dataset(errors, f"{model_dir}/test_errors")
    return forecasts.select("ticker", "datetime", "volume", "predicted_log_volume")


def compute_volume_curves(bars: DataFrame) -> DataFrame:
    """Compute each 15-minute bar's share of daily volume, for complete trading days only."""
    return (
        bars.where(is_on_session_grid(col("datetime")))
        .groupBy("ticker", "date")
        .agg(
            expr(
                "sort_array(collect_list(struct(datetime, volume))).volume AS volumes"
            ),
            expr("sum(volume) AS total"),
        )
        .where(f"size(volumes) = {BARS_PER_DAY} AND total > 0")
        .selectExpr(
            "ticker", "date", "transform(volumes, volume -> volume / total) AS curve"
        )
    )


def cluster_volume_curves(
    bars: DataFrame, centroids_path: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster daily volume curves with k-means, largest cluster first, and write the centroids."""
    clustering = fit_kmeans(compute_volume_curves(bars), "curve", num_clusters)
    write_dataset(clustering.means, centroids_path)
    return clustering.members.drop("curve")
