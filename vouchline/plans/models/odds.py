"""Logistic regression on categorical features, trained on aggregated counts rather than individual rows."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions.clock import resolve_timezone, to_local_time
from vouchline.operators.frames import create_literal_df, union_all
from vouchline.plans.validation.rules import DEFAULT_POLICY
from vouchline.sources.scratch import materialize

# Variance of the Gaussian prior on the log-odds coefficients (L2 regularization).
PRIOR_VARIANCE = 0.1
CLOCK_FEATURES = ("part_of_day", "is_weekend", "is_month_end")

# Feature hashing needs no vocabulary, and categories unseen in training have no effect.
_NUM_HASHED_FEATURES = 1 << 12
_PART_OF_DAY = """
    CASE
        WHEN hour(local_at) BETWEEN 5 AND 11 THEN 'morning'
        WHEN hour(local_at) BETWEEN 12 AND 16 THEN 'afternoon'
        WHEN hour(local_at) BETWEEN 17 AND 21 THEN 'evening'
        ELSE 'night'
    END"""


def with_clock_features(df: DataFrame, time_column: str, zone_column: str) -> DataFrame:
    """Add the ``CLOCK_FEATURES`` of a timestamp in the row's time zone, falling back to the default zone."""
    zone = F.coalesce(resolve_timezone(zone_column), F.lit(DEFAULT_POLICY.default_zone))
    feature_exprs = (
        _PART_OF_DAY,
        "weekday(local_at) >= 5",
        "date(local_at) = last_day(local_at)",
    )
    return (
        df.withColumn("local_at", to_local_time(F.col(time_column), zone))
        .withColumns(dict(zip(CLOCK_FEATURES, map(F.expr, feature_exprs))))
        .drop("local_at")
    )


def with_log_odds(
    df: DataFrame, train_df: DataFrame, features: Sequence[str], label_column: str
) -> DataFrame:
    """Fit a model for the boolean ``label_column`` on ``train_df``, and add the predicted ``log_odds`` to ``df``.

    Training rows with identical features and label are aggregated into one weighted row, so the
    optimizer iterates over a table whose size is bounded by feature cardinality, not row count.
    """
    counts = train_df.groupBy(*features, label_column).agg(F.count("*").alias("weight"))
    # One pseudo-observation per class keeps the model defined when there is little or no training data.
    pseudo_counts = create_literal_df(
        df.sparkSession,
        [{label_column: label, "weight": 1} for label in (False, True)],
        f"{label_column} boolean, weight bigint",
    )
    weighted_df = materialize(
        union_all([counts, pseudo_counts]).withColumn(
            "label", F.col(label_column).cast("double")
        )
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (PRIOR_VARIANCE * weighted_df.agg(F.sum("weight")).first()[0]),
        standardization=False,
        tol=1e-4,
    ).fit(hasher.transform(weighted_df))
    return hasher.transform(df).select(*df.columns, _log_odds(model).alias("log_odds"))


def _log_odds(model: LogisticRegressionModel) -> Column:
    """Build the log-odds as a column expression, so tasks receive the coefficients but not the training summary."""
    coefficients = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    sparse_vector = F.unwrap_udt("features")
    terms = F.zip_with(
        sparse_vector["indices"],
        sparse_vector["values"],
        lambda idx, value: coefficients[idx] * value,
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability, rounded to remove floating-point noise from summation order."""
    return F.round(1 / (1 + F.exp(-log_odds)), 6)
