"""Logistic regression model of the probability that a user returns.

The only feature is the log of a user's absence: the days since their last activity, plus a fraction
below one that is larger for users who were less active in recent weeks. Frequency therefore breaks
ties between users with the same last active day, but never outweighs recency. A short or atypical
activity log can distort the fitted slope, but not the ranking of users.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.reuse import checkpoint
from tallyloom.plans.activity import build_user_calendars, parse_user_days
from tallyloom.sources.local_lists import from_rows

_ACTIVITY_LOOKBACK_DAYS = 28
# Upper bound on the coefficient, so the probability decreases with absence for any training data.
_MAX_SLOPE = -0.05
# One active user who returns and one long-inactive user who does not. This weak prior keeps the
# fit well-defined when the log is too short to contain both classes.
_PRIOR_EXAMPLES = [(0.0, True, 1), (365.0, False, 1)]


def predict_return_probability(
    lines_df: DataFrame, horizon_days: int, num_snapshots: int = 3
) -> DataFrame:
    """Predict each user's probability of being active in the last ``horizon_days`` of the log.

    The cutoff is ``horizon_days`` before the latest ``landed_at``. The result has one row per user
    seen by then, with their ``returned`` label and ``score``. The model is trained on snapshots of
    all users taken 1 to ``num_snapshots`` horizons before the cutoff. Training uses nothing dated
    after the cutoff, so ``returned`` is a held-out label.
    """
    last_landed_day = lines_df.agg(
        F.max(F.unix_date(F.col("landed_at").cast("date")))
    ).first()[0]
    cutoff = (last_landed_day or 0) - horizon_days
    # Days are relative to the cutoff, which is day 0.
    relative_days = F.transform("days", lambda day: F.unix_date(day) - cutoff)
    users_df = checkpoint(
        build_user_calendars(parse_user_days(lines_df))
        .filter(F.unix_date(F.get("days", 0)) <= cutoff)
        .select(
            "user_id",
            F.filter(relative_days, lambda day: day <= 0).alias("past"),
            F.exists(relative_days, lambda day: day.between(1, horizon_days)).alias(
                "returned"
            ),
        )
    )
    slope, intercept = _fit_model(
        _build_training_examples(users_df, horizon_days, num_snapshots)
    )
    logit = intercept + slope * F.log1p(_compute_absence("past"))
    return users_df.select(
        "user_id", "returned", (1 / (1 + F.exp(-logit))).alias("score")
    )


def _compute_absence(history_col: str) -> Column:
    """Compute a user's absence as of day 0 from their active days up to that day."""
    recent_day_count = F.size(
        F.filter(history_col, lambda day: day > -_ACTIVITY_LOOKBACK_DAYS)
    )
    return -F.array_max(history_col) + 1 / (recent_day_count + 2)


def _build_training_examples(
    users_df: DataFrame, horizon_days: int, num_snapshots: int
) -> DataFrame:
    """Count examples by absence and outcome, so the training set does not grow with user count."""
    snapshot_offsets = F.lit([horizon_days * (n + 1) for n in range(num_snapshots)])
    shifted_days = F.transform("past", lambda day: day + F.col("shift"))
    return (
        users_df.withColumn("shift", F.explode(snapshot_offsets))
        .filter(F.get("past", 0) + F.col("shift") <= 0)
        .select(
            F.filter(shifted_days, lambda day: day <= 0).alias("then"),
            F.exists(shifted_days, lambda day: day.between(1, horizon_days)).alias(
                "outcome"
            ),
        )
        .select(_compute_absence("then").alias("absence"), "outcome")
        .groupBy("absence", "outcome")
        .count()
    )


def _fit_model(examples_df: DataFrame) -> tuple[float, float]:
    prior_df = from_rows(
        examples_df.sparkSession, _PRIOR_EXAMPLES, examples_df.schema.toDDL()
    )
    training_df = checkpoint(examples_df.union(prior_df)).select(
        array_to_vector(F.array(F.log1p("absence"))).alias("features"),
        F.col("outcome").cast("double").alias("label"),
        "count",
    )
    upper_bounds = Matrices.dense(1, 1, [_MAX_SLOPE])
    model = LogisticRegression(
        weightCol="count",
        regParam=0.001,
        tol=1e-5,
        upperBoundsOnCoefficients=upper_bounds,
    ).fit(training_df)
    # Round for reproducibility: the last digits depend on task completion order.
    return round(float(model.coefficients[0]), 6), round(model.intercept, 6)
