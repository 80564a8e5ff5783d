"""Estimate users' age groups from the plans and pages they view."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import USER_KEYS, has_user, viewed_path
from staylens.functions.params import greatest_param, param
from staylens.models.training import seen_before
from staylens.operators.skew import HotKeys
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import stored

# Pseudo-count that smooths each feature's age distribution towards the overall distribution.
SMOOTHING_USERS = 30
# Log-probabilities are summed as integer multiples of this step, so ties do not depend on summation order.
SCORE_STEP = 1e-9
# Features are hashed into this many buckets, which bounds the feature set per user, even for crawlers.
NUM_HASH_BUCKETS = 65_536


def _user_features(events: DataFrame, learn_before: date, rules: Rules) -> DataFrame:
    features = {
        "plan": param("item_id"),
        "page": viewed_path(rules),
        "device": F.col("device.category"),
    }
    hashes = (
        F.when(
            value.isNotNull(),
            F.pmod(F.hash(F.lit(name), value), F.lit(NUM_HASH_BUCKETS)),
        ).alias(name)
        for name, value in features.items()
    )
    hashed_events = events.filter(has_user()).select(
        *USER_KEYS, "event_date", greatest_param("age").alias("age"), *hashes
    )
    return hashed_events.groupBy(*USER_KEYS).agg(
        F.max("age").alias("stated_age"),
        (F.max("age").isNotNull() & seen_before(learn_before)).alias("is_example"),
        F.concat(*(F.collect_set(name) for name in features)).alias("traits"),
    )


def _score(ratio: Column) -> Column:
    return F.round(F.log(ratio) / SCORE_STEP).cast("long")


def estimate_missing_age(
    events: DataFrame, learn_before: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict an age group for every user outside the training set.

    The training set is the users seen before `learn_before` who stated their age. The model is naive Bayes
    over a table of (feature, age) counts, so it supports any number of age groups. An age group that shares
    no feature with a user cannot outscore the majority class and is not scored.
    Later users who stated an age keep it in `stated_age`, which can be used to measure accuracy.
    """
    users = stored(_user_features(events, learn_before, rules), "user-traits")
    train_users = users.filter("is_example").selectExpr("stated_age AS age", "traits")
    users_to_score = users.filter("NOT is_example")
    age_counts = stored(
        train_users.groupBy("age").agg(F.count("*").alias("age_users")), "ages"
    )
    majority_class = F.min_by(
        F.struct("age", "age_users"), F.struct(-F.col("age_users"), "age")
    )
    train_count, default = age_counts.agg(F.sum("age_users"), majority_class).first()
    default_age, default_count = default or (None, 1)

    counts = (
        train_users.selectExpr("age", "explode(array_distinct(traits)) AS trait")
        .groupBy("trait", "age")
        .count()
    )
    lift = _score(
        1 + F.col("count") / F.col("age_users") * F.lit(train_count) / SMOOTHING_USERS
    )
    weights = stored(
        counts.join(age_counts, "age").select(
            "trait", "age", "age_users", lift.alias("lift")
        ),
        "age-evidence",
    )

    features = users_to_score.selectExpr(
        *USER_KEYS, "stated_age", "explode(array_distinct(traits)) AS trait"
    )
    scores = (
        HotKeys.of(features, ["trait"])
        .join(features, weights)
        .select(*USER_KEYS, "stated_age", "age", "age_users", "lift")
    )
    fallback = users_to_score.select(
        *USER_KEYS, "stated_age", F.lit(default_age), F.lit(default_count), F.lit(0)
    )
    candidates = (
        scores.union(fallback)
        .groupBy(*USER_KEYS, "stated_age", "age", "age_users")
        .agg(F.sum("lift").alias("lift"))
    )
    predicted_age = F.min_by(
        "age", F.struct(-(F.col("lift") + _score(F.col("age_users"))), "age")
    )
    return candidates.groupBy("dataset", "user_pseudo_id", "stated_age").agg(
        predicted_age.alias("predicted_age")
    )
