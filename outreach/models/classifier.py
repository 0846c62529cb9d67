"""Shared helpers for the two binary classifiers: member features, training, scoring and metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.identifiers import with_numeric_id
from outreach.models import ConvergenceError
from outreach.operators.frames import build_dimension_grid
from outreach.operators.ordered import cumulative_window
from outreach.settings import PROVINCES

MAX_STEPS = 1000

_TOLERANCE = 1e-6
_TYPICAL_AGE = 60
_OLDEST_AGE = 120
_SCORE_DECIMALS = 4


def member_demographics(members: DataFrame) -> DataFrame:
    """Return the first non-null `birth_ymd` and `province` for each numeric member_id."""
    first_values = (
        F.min_by(name, F.when(F.isnotnull(name), F.col("row_seq"))).alias(name)
        for name in ("birth_ymd", "province")
    )
    return with_numeric_id(members, "member_id").groupBy("member_id").agg(*first_values)


def demographic_features(as_of: Column | date) -> list[Column]:
    """Return centred age in decades at `as_of`, a missing-age indicator and one-hot province."""
    age = F.year(F.lit(as_of)) - F.floor(F.col("birth_ymd") / 10000)
    scaled_age = F.when(age.between(0, _OLDEST_AGE), (age - _TYPICAL_AGE) / 10)
    return [
        scaled_age,
        scaled_age.isNull(),
        *(F.col("province") == code for code in PROVINCES),
    ]


def log_odds(successes_col: str, total_col: str) -> Column:
    """Return the Laplace-smoothed log-odds of a proportion, shrunk towards 0 for small counts."""
    return F.log(
        (F.col(successes_col) + 1) / (F.col(total_col) - F.col(successes_col) + 1)
    )


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble the `features` array column, filling nulls with zero."""
    return F.array(*(F.zeroifnull(col.cast("double")) for col in features)).alias(
        "features"
    )


def fit(
    examples: DataFrame, width: int, max_steps: int = MAX_STEPS
) -> LogisticRegressionModel:
    """Fit a logistic regression of `label` on `features`, an array of length `width`.

    One all-zero example per class acts as an even-odds prior, which keeps the model defined for
    single-class or empty input. Raises ConvergenceError if it does not converge in `max_steps`.
    """
    zeros = [0.0] * width
    prior = build_dimension_grid(
        examples.sparkSession, "label int, features array<double>", (0, 1), [zeros]
    )
    train_df = examples.select("label", "features").unionByName(prior)
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, tol=_TOLERANCE, maxIter=max_steps
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    if model.summary.totalIterations >= max_steps:
        raise ConvergenceError(
            f"the logistic regression did not settle within {max_steps} steps"
        )
    return model


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace `features` with `score`, the predicted probability of label 1.

    Uses a column expression, which unlike `model.transform` is code-generated with the scan.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (F.get("features", index) * weight for index, weight in enumerate(weights))
    margin = sum(terms, F.lit(model.intercept))
    return examples.withColumn("score", 1 / (1 + F.exp(-margin))).drop("features")


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for `score` against `label`: calibration, Brier score and ROC AUC.

    The AUC uses scores rounded to four decimals, so at most 10,001 rows are ranked.
    """
    label, predicted = F.col("label"), F.col("score")
    score_bins = scored.groupBy(F.round(predicted, _SCORE_DECIMALS).alias("level")).agg(
        F.sum(label).alias("yes"),
        F.sum(1 - label).alias("no"),
        F.sum(predicted).alias("expected"),
        F.sum((predicted - label) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum("no").over(cumulative_window([], "level")) - F.col("no") / 2
    n_examples = F.sum("yes") + F.sum("no")
    n_pairs = F.sum("yes").cast("double") * F.sum("no")
    return score_bins.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(n_examples).alias("examples"),
        (F.sum("yes") / n_examples).alias("mean_label"),
        (F.sum("expected") / n_examples).alias("mean_score"),
        (F.sum("squared_error") / n_examples).alias("brier_score"),
        F.try_divide(F.sum(F.col("yes") * F.col("outranked")), n_pairs).alias(
            "roc_area"
        ),
    )
