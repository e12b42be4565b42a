"""Features and a pooled classifier that predicts whether a symbol's next close will be higher."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    expr,
    lag,
    lead,
    lit,
    stddev_samp,
    when,
)

from tapewright.plans.daily.history import BAR_KEYS, symbol_date_window, with_returns
from tapewright.scratch import materialise

logger = logging.getLogger(__name__)

FEATURES = ("return_1", "return_5", "return_20", "volatility_20", "volume_ratio")
_LOOKBACK_BARS = 20


class EvaluationMetrics(NamedTuple):
    """Classification metrics over the scored rows that have a label."""

    labelled_rows: int
    log_loss: float | None
    accuracy: float | None


def build_model_features(bars: DataFrame) -> DataFrame:
    """Build features for every clean bar with at least 20 preceding bars.

    Only the label `next_up` and `label_date`, the date it becomes known, use future data.
    """
    window = symbol_date_window()
    ticks = col("ticks")
    volume = expr("coalesce(volume, 0)")
    trailing_returns = {
        f"return_{length}": ticks / lag(ticks, length).over(window) - 1
        for length in (1, 5, 20)
    }
    volatility = stddev_samp("simple_return").over(
        window.rowsBetween(1 - _LOOKBACK_BARS, 0)
    )
    return (
        with_returns(bars)
        .withColumns(
            {
                **trailing_returns,
                "volatility_20": volatility,
                "usual_volume": avg(volume).over(
                    window.rowsBetween(-_LOOKBACK_BARS, -1)
                ),
                "next_up": (lead(ticks).over(window) > ticks).cast("int"),
                "label_date": lead("date").over(window),
            }
        )
        .where("return_20 IS NOT NULL")
        .withColumn(
            "volume_ratio",
            when(col("usual_volume") > 0, volume / col("usual_volume")).otherwise(1.0),
        )
        .select(*BAR_KEYS, *FEATURES, "next_up", "label_date")
    )


def fit_direction_model(
    features: DataFrame, cutoff: date, l2_penalty: float = 0.005
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the labels known before `cutoff`.

    The objective is mean log loss plus `l2_penalty` times the sum of squared weights of the
    standardised features. Returns None unless both classes are present in the training data.
    """
    train_df = features.where(col("label_date") < cutoff)
    if tuple(train_df.agg(F.min("next_up"), F.max("next_up")).first()) != (0, 1):
        return None
    # MLlib scales the L2 term by 1/2, so double the penalty.
    estimator = LogisticRegression(
        labelCol="next_up", regParam=2 * l2_penalty, tol=1e-9
    )
    return estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*FEATURES)))
    )


def score(features: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Predict `probability_up` for each row, or null if `model` is None."""
    probability = lit(None).cast("double")
    if model is not None:
        terms = (
            col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return features.select(*BAR_KEYS, "next_up", probability.alias("probability_up"))


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    likelihood_sql = (
        "greatest(if(next_up = 1, probability_up, 1 - probability_up), 1e-15)"
    )
    metrics_df = predictions.dropna().selectExpr(
        "count(*)",
        f"-avg(ln({likelihood_sql}))",
        "avg(int((probability_up > 0.5) = (next_up = 1)))",
    )
    return EvaluationMetrics(*metrics_df.first())


def predict_direction(bars: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on data before `cutoff`, save the model, and score rows on or after `cutoff`.

    `model_path` must not exist: a saved model is never overwritten.
    """
    features = materialise(build_model_features(bars))
    model = fit_direction_model(features, cutoff)
    if model is not None:
        model.save(model_path)
    predictions = score(features.where(col("date") >= cutoff), model)
    logger.info("Direction model from %s on: %s", cutoff, evaluate(predictions))
    return predictions
