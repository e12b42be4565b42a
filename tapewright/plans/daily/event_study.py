"""Abnormal returns around corporate events such as earnings and dividends."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    lower,
    row_number,
    struct,
    trim,
)

from tapewright.plans.daily.comovement import with_market_return
from tapewright.plans.daily.history import symbol_date_window
from tapewright.scratch import materialise

logger = logging.getLogger(__name__)

# An event is excluded if its symbol does not trade within this many calendar days after it.
MAX_DAYS_TO_TRADING = 7


def run_event_study(
    returns: DataFrame,
    event_calendar: DataFrame,
    event_types: Sequence[str],
    reach: int = 5,
    estimation_days: int = 60,
) -> DataFrame:
    """Run `summarise_events` for the given `event_types` in `event_calendar`.

    Calendar event types are trimmed and matched case-insensitively, and reloaded events are
    deduplicated. `left_out_events` counts the events of each type excluded for a missing date,
    missing prices or too few surrounding trading days. These counts are also logged.
    """
    events = (
        event_calendar.select(
            "symbol", "event_date", lower(trim("event_type")).alias("event_type")
        )
        .where(col("event_type").isin([name.lower() for name in event_types]))
        .distinct()
    )
    abnormal_returns = compute_abnormal_returns(returns, events, reach, estimation_days)
    summary_df = materialise(summarise_events(abnormal_returns))
    included_counts_df = summary_df.where("event_day = 0").select(
        "event_type", "event_count"
    )
    excluded_counts_df = materialise(
        events.groupBy("event_type")
        .count()
        .join(included_counts_df, "event_type", "left")
        .selectExpr("event_type", "count - coalesce(event_count, 0) AS left_out_events")
    )
    logger.info("Events left out of the study: %s", dict(excluded_counts_df.collect()))
    return summary_df.join(excluded_counts_df, "event_type")


def compute_abnormal_returns(
    returns: DataFrame, events: DataFrame, reach: int = 5, estimation_days: int = 60
) -> DataFrame:
    """Compute abnormal returns for the `reach` trading days on either side of each event.

    `events` has columns (symbol, event_date, event_type). Day 0 is the symbol's first trading day
    on or after the event. Expected returns come from an OLS market model fitted on the
    `estimation_days` immediately before the event window. Events with an incomplete estimation or
    event window are excluded.
    """
    market_model_df = _with_market_model(
        with_market_return(returns), reach, estimation_days
    )
    candidate_dates_sql = f"sequence(event_date, event_date + {MAX_DAYS_TO_TRADING})"
    candidates_df = (
        events.select("symbol", "event_date", "event_type")
        .distinct()
        .selectExpr("*", f"explode({candidate_dates_sql}) AS date")
    )
    running_window = Window.partitionBy(
        "symbol", "date", "event_date", "event_type"
    ).orderBy("event_day")
    return (
        market_model_df.join(candidates_df, ["symbol", "date"])
        .where("date_before < event_date")
        .selectExpr("*", "posexplode(around) AS (place, day)")
        .withColumns(
            {
                "event_day": col("place") - reach,
                "abnormal_return": expr(
                    "day.simple_return - alpha - beta * day.market"
                ),
            }
        )
        .select(
            "symbol",
            "event_date",
            "event_type",
            "event_day",
            "abnormal_return",
            F.sum("abnormal_return")
            .over(running_window)
            .alias("cumulative_abnormal_return"),
        )
    )


def summarise_events(abnormal_returns: DataFrame) -> DataFrame:
    """Average abnormal returns by event type and day, with the cumulative mean's t-statistic."""
    return abnormal_returns.groupBy("event_type", "event_day").agg(
        expr("count(*) AS event_count"),
        expr("avg(abnormal_return) AS mean_abnormal_return"),
        expr("avg(abs(abnormal_return)) AS mean_absolute_return"),
        expr("avg(cumulative_abnormal_return) AS mean_cumulative_return"),
        expr("""try_divide(avg(cumulative_abnormal_return) * sqrt(count(*)),
                          stddev_samp(cumulative_abnormal_return)) AS t_statistic"""),
    )


def _with_market_model(
    returns: DataFrame, reach: int, estimation_days: int
) -> DataFrame:
    """Return each candidate day 0 with its `alpha`, `beta` and event-window returns (`around`)."""
    window = symbol_date_window()
    moments = {
        "x": "market",
        "y": "simple_return",
        "xx": "market * market",
        "xy": "market * simple_return",
    }
    running_sums = {
        name: expr(f"sum({moment})").over(window) for name, moment in moments.items()
    }
    means = {
        name: (
            lag(name, reach + 1).over(window)
            - lag(name, reach + 1 + estimation_days, 0.0).over(window)
        )
        / estimation_days
        for name in moments
    }
    event_returns = collect_list(struct("simple_return", "market"))
    return (
        returns.withColumns(
            {
                **running_sums,
                "day_number": row_number().over(window),
                "date_before": lag("date").over(window),
            }
        )
        .withColumns(
            {**means, "around": event_returns.over(window.rowsBetween(-reach, reach))}
        )
        .where(
            f"day_number > {reach + estimation_days} AND size(around) = {2 * reach + 1}"
        )
        .withColumn(
            "beta", expr("if(xx - x * x > 1e-14, (xy - x * y) / (xx - x * x), 0)")
        )
        .selectExpr(
            "symbol", "date", "date_before", "around", "beta", "y - beta * x AS alpha"
        )
    )
