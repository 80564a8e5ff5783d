"""Shared training utilities for the classifiers."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.dates import shard_suffix

# Free text is hashed into this many features, which avoids building a vocabulary.
NUM_FEATURES = 4096


def seen_before(cutoff: date) -> Column:
    """Return an aggregate expression that is true if any of a user's events is dated before `cutoff`."""
    return F.max(F.col("event_date") < shard_suffix(cutoff))


def fit_classifier(
    train_data: DataFrame, train_count: int, prior_variance: float
) -> LogisticRegressionModel:
    """Fit a logistic regression of `label` on `features`.

    The L2 penalty is a Gaussian prior on each weight, so it shrinks the weights of rare features and
    weakens as the training set grows.
    """
    reg_param = 1 / (prior_variance * train_count)
    return LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    ).fit(train_data)
