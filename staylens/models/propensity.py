"""Predict purchase propensity from the first minutes of a user's first visit."""

from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import (
    USER_KEYS,
    has_user,
    in_stage,
    is_page_view,
    is_purchase,
)
from staylens.functions.params import param
from staylens.functions.periods import follows_within, time_bucket
from staylens.models.training import NUM_FEATURES, fit_classifier, seen_before
from staylens.rules import DEFAULT_RULES, Rules, Stage
from staylens.runtime import checkpointed

EARLY_ACTIVITY_WINDOW = timedelta(minutes=10)
FEATURES = ["dataset", "medium", "device", "is_member", "chose_plan", "log_page_views"]


def _early_activity_features(
    events: DataFrame, users: DataFrame, feature_window: timedelta, rules: Rules
) -> DataFrame:
    """Build per-user features from early browsing. Booking form events are excluded to avoid target leakage."""
    is_browsing = is_page_view(rules) | in_stage(
        rules, Stage.FIRST_VISIT, Stage.PLAN_SELECTION
    )
    browsing_events = events.filter(has_user() & is_browsing).select(
        *USER_KEYS,
        time_bucket(F.col("event_timestamp"), feature_window).alias("slot"),
        "event_timestamp",
        F.coalesce(param("medium"), "traffic_source.medium").alias("medium"),
        F.col("device.category").alias("device"),
        F.col("user_id").isNotNull().alias("is_member"),
        in_stage(rules, Stage.PLAN_SELECTION).alias("chose_plan"),
        is_page_view(rules).alias("is_view"),
    )
    # The window spans at most two time buckets. Adding the bucket to the join key reduces skew from crawlers.
    first_bucket = time_bucket(F.col("arrived_at"), feature_window)
    user_buckets = users.select(
        *USER_KEYS,
        "arrived_at",
        F.explode(F.array(first_bucket, first_bucket + 1)).alias("slot"),
    )
    return (
        browsing_events.join(user_buckets, [*USER_KEYS, "slot"])
        .filter(
            follows_within(
                F.col("event_timestamp"), F.col("arrived_at"), feature_window
            )
        )
        .groupBy(*USER_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("medium", "device", "is_member", "chose_plan")
            ),
            F.log1p(F.count_if("is_view")).alias("log_page_views"),
        )
    )


def purchase_propensity(
    events: DataFrame,
    learn_before: date,
    feature_window: timedelta = EARLY_ACTIVITY_WINDOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score users first seen on or after `learn_before` with a model trained on earlier users.

    `score` is the probability of a purchase within the conversion window of the user's first event, and
    `purchased` is the outcome observed so far.
    """
    first_event_ts = F.min("event_timestamp")
    first_purchase_ts = F.min(F.when(is_purchase(rules), F.col("event_timestamp")))
    users = checkpointed(
        events.filter(has_user())
        .groupBy(*USER_KEYS)
        .agg(
            first_event_ts.alias("arrived_at"),
            F.coalesce(
                follows_within(
                    first_purchase_ts, first_event_ts, rules.conversion_window
                ),
                F.lit(False),
            ).alias("purchased"),
            seen_before(learn_before).alias("is_example"),
        )
    )
    features = checkpointed(
        users.join(
            _early_activity_features(events, users, feature_window, rules),
            list(USER_KEYS),
            "left",
        )
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_FEATURES
    )
    train_users = features.filter("is_example").withColumn(
        "label", F.col("purchased").cast("double")
    )
    users_to_score = features.filter("NOT is_example")
    train_count, purchaser_count = train_users.agg(
        F.count("*"), F.count_if("purchased")
    ).first()
    if 0 < purchaser_count < train_count:
        model = fit_classifier(
            hasher.transform(train_users), train_count, prior_variance=0.5
        )
        scored = model.transform(hasher.transform(users_to_score)).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = users_to_score.withColumn(
            "score", F.lit((purchaser_count + 1) / (train_count + 2))
        )
    return scored.select("dataset", "user_pseudo_id", "purchased", "score")
