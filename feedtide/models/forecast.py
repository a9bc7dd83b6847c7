"""Forecast next-period usage of each sufficiently frequent hashtag from its own recent history."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.time import MINUTE, period_index, period_start
from feedtide.operators.trends import non_null_hashtag_uses
from feedtide.operators.windows import latest_time
from feedtide.storage.scratch import materialize

# Each feature is the mean count over an inclusive (min_lag, max_lag) range of earlier periods.
_FEATURE_LAG_RANGES = ((1, 1), (2, 3), (4, 6), (7, 12))
_LOOKBACK = _FEATURE_LAG_RANGES[-1][1]
# Regularizes towards the naive forecast with about one example's weight, so the fit is solvable at any sample size.
_RIDGE_PENALTY = 1.0
_IRLS_ITERATIONS = 4
# Counts are integers, so residuals below this floor do not increase an example's weight.
_MIN_RESIDUAL = 0.5


def backtest(
    posts: DataFrame,
    period: int = 10 * MINUTE,
    test_periods: int = 6,
    min_uses: int = 10,
) -> DataFrame:
    """Forecast the last ``test_periods`` one step ahead, using a model trained on all earlier periods.

    Returns one row per test period and hashtag with at least ``min_uses`` before the first test period,
    containing the ``actual``, ``previous`` period and ``predicted`` usage counts.
    """
    last_period = (latest_time(posts) or 0) // period
    first_test_period = last_period - test_periods + 1
    is_training = F.col("period") < first_test_period
    examples = materialize(
        _build_examples(posts, period, first_test_period, last_period, min_uses)
    )
    predicted = _fit_lad_regression(examples.filter(is_training))
    return examples.filter(~is_training).select(
        "hashtag",
        period_start(F.col("period"), period).alias("period_start"),
        "actual",
        F.col("features")[0].cast("long").alias("previous"),
        predicted.alias("predicted"),
    )


def error_metrics() -> dict[str, Column]:
    """Return aggregates for the total absolute backtest error of the model and the previous-period baseline."""
    prediction_columns = {"model_error": "predicted", "repeat_error": "previous"}
    return {
        name: F.sum(F.abs(F.col(column) - F.col("actual")))
        for name, column in prediction_columns.items()
    }


def _build_examples(
    posts: DataFrame,
    period: int,
    first_test_period: int,
    last_period: int,
    min_uses: int,
) -> DataFrame:
    """Build examples per eligible hashtag: all test periods, plus earlier ones with uses in the period or lookback."""
    training_uses = F.sum(
        F.when(F.col("used_in") < first_test_period, F.col("count"))
    ).over(Window.partitionBy("hashtag"))
    # Fan out each count to the periods whose features depend on it, and to all test periods.
    target_periods = F.array_union(
        F.sequence(
            "used_in", F.least(F.col("used_in") + _LOOKBACK, F.lit(last_period))
        ),
        F.sequence(F.lit(first_test_period), F.lit(last_period)),
    )

    def sum_uses(min_lag: int, max_lag: int) -> Column:
        lag = F.col("period") - F.col("used_in")
        return F.sum(F.when(lag.between(min_lag, max_lag), F.col("count")).otherwise(0))

    features = F.array(
        *(
            sum_uses(min_lag, max_lag) / (max_lag - min_lag + 1)
            for min_lag, max_lag in _FEATURE_LAG_RANGES
        )
    )
    return (
        non_null_hashtag_uses(posts)
        .groupBy("hashtag", period_index("event_time", period).alias("used_in"))
        .count()
        .withColumn("earlier_uses", training_uses)
        .filter(F.col("earlier_uses") >= min_uses)
        .withColumn("period", F.explode(target_periods))
        .groupBy("hashtag", "period")
        .agg(sum_uses(0, 0).alias("actual"), features.alias("features"))
    )


def _fit_lad_regression(training_df: DataFrame) -> Column:
    """Fit one least absolute deviations linear model across all hashtags and return its prediction column.

    Ordinary least squares would let a single spike dominate the fit. This uses iteratively reweighted least
    squares: each example is weighted by its inverse previous residual, starting from the naive last-period forecast.
    """
    features = [F.col("features")[index] for index in range(len(_FEATURE_LAG_RANGES))]
    ridge_matrix = _RIDGE_PENALTY * np.eye(len(features))
    predicted = features[0]
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / F.greatest(
            F.abs(F.col("actual") - predicted), F.lit(_MIN_RESIDUAL)
        )
        products = (
            F.col("weight") * left * right
            for left in features
            for right in (*features, F.col("actual"))
        )
        sums = training_df.withColumn("weight", weight).agg(
            *(F.zeroifnull(F.sum(product)) for product in products)
        )
        normal_equations = np.reshape(tuple(sums.first()), (len(features), -1))
        coefficients = np.linalg.solve(
            normal_equations[:, :-1] + ridge_matrix,
            normal_equations[:, -1] + ridge_matrix[0],
        )
        predicted = sum(
            feature * float(coefficient)
            for feature, coefficient in zip(features, coefficients)
        )
    return F.greatest(predicted, F.lit(0.0))
