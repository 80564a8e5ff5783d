"""Rule-based attribution of purchases to channels and plans.

A touch is an event whose own parameters specify a non-direct source. Purchasers without a touch
are attributed to the direct channel, and events without a user id are ignored.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import to_micros
from staylens.functions.events import (
    DIRECT_CHANNEL,
    USER_KEYS,
    has_user,
    in_stage,
    is_purchase,
    is_touch,
    touch_channel,
)
from staylens.functions.params import param
from staylens.functions.periods import follows_within
from staylens.operators.conversion import count_conversions
from staylens.operators.ordering import with_preceding
from staylens.operators.skew import HotKeys, with_totals
from staylens.rules import DEFAULT_RULES, Rules, Stage
from staylens.runtime import checkpointed

CREDIT_HALF_LIFE = timedelta(days=7)


def _classify_events(events: DataFrame, rules: Rules) -> DataFrame:
    """Return each user event with its channel (null unless it is a touch) and a purchase flag."""
    return events.filter(has_user()).select(
        *USER_KEYS,
        "event_timestamp",
        F.when(is_touch(), touch_channel()).alias("source_medium"),
        is_purchase(rules).alias("purchased"),
    )


def _touches_and_purchases(events: DataFrame, rules: Rules) -> DataFrame:
    return _classify_events(events.filter(is_touch() | is_purchase(rules)), rules)


def first_purchases(user_events: DataFrame) -> DataFrame:
    """Return the timestamp of each user's earliest `purchased` row as `bought_at`."""
    return (
        user_events.filter("purchased")
        .groupBy(*USER_KEYS)
        .agg(F.min("event_timestamp").alias("bought_at"))
    )


def _attribute_to_latest_label(
    user_events: DataFrame, label_col: str, rules: Rules
) -> DataFrame:
    """Return one row per user and purchase timestamp, with the latest label in the conversion window as `credited`.

    If several labels share a timestamp, the minimum is used.
    """
    deduplicated = user_events.groupBy(*USER_KEYS, "event_timestamp").agg(
        F.min(label_col).alias(label_col), F.max("purchased").alias("purchased")
    )
    current_label = F.when(
        F.col(label_col).isNotNull(), F.struct("event_timestamp", label_col)
    )
    purchases = with_preceding(
        deduplicated, USER_KEYS, ["event_timestamp"], current_label, "earlier"
    ).filter("purchased")
    latest_label = F.coalesce(current_label, "earlier")
    is_in_window = follows_within(
        F.col("event_timestamp"),
        latest_label["event_timestamp"],
        rules.conversion_window,
    )
    return purchases.withColumn("credited", F.when(is_in_window, latest_label))


def last_touch_attribution(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute purchases, deduplicated by user and timestamp, to the latest touch within the conversion window."""
    return _attribute_to_latest_label(
        _touches_and_purchases(events, rules), "source_medium", rules
    ).select(
        "dataset",
        "user_pseudo_id",
        F.col("event_timestamp").alias("purchase_timestamp"),
        F.coalesce("credited.source_medium", F.lit(DIRECT_CHANNEL)).alias(
            "source_medium"
        ),
        F.col("credited.event_timestamp").alias("touch_timestamp"),
    )


def plan_performance(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the users who selected each stay plan and those who then purchased.

    Purchase events do not identify a plan, so each is attributed to the user's most recently selected plan.
    """
    is_plan_selection = in_stage(rules, Stage.PLAN_SELECTION)
    fact_cols = (
        F.when(is_plan_selection, param("item_id")).alias("item_id"),
        is_purchase(rules).alias("purchased"),
    )
    plan_events = checkpointed(
        events.filter(has_user() & (is_plan_selection | is_purchase(rules))).select(
            *USER_KEYS, "event_timestamp", *fact_cols
        )
    )
    purchases = _attribute_to_latest_label(plan_events, "item_id", rules)
    user_plans = (
        plan_events.selectExpr(*USER_KEYS, "item_id", "false AS purchased")
        .union(purchases.select(*USER_KEYS, "credited.item_id", "purchased"))
        .filter("item_id IS NOT NULL")
        .groupBy(*USER_KEYS, "item_id")
        .agg(F.max("purchased").alias("purchased"))
    )
    return count_conversions(user_plans, "dataset", "item_id").withColumnRenamed(
        "active_users", "total_users"
    )


def multi_touch_attribution(
    events: DataFrame,
    half_life: timedelta = CREDIT_HALF_LIFE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split the credit for each user's first purchase across their distinct touches in the conversion window.

    `linear_credit` weights touches equally. `decay_credit` halves a touch's weight for every
    `half_life` by which it precedes the purchase. Each sums to the dataset's purchaser count.
    """
    user_events = checkpointed(
        _touches_and_purchases(events, rules)
        .groupBy(*USER_KEYS, "event_timestamp", "source_medium")
        .agg(F.max("purchased").alias("purchased"))
    )
    # The purchase itself is always in its window, which keeps purchasers without touches in the result.
    events_in_window = (
        HotKeys.of(user_events, USER_KEYS)
        .join(user_events, first_purchases(user_events))
        .filter(
            follows_within(
                F.col("bought_at"), F.col("event_timestamp"), rules.conversion_window
            )
        )
    )
    half_lives = (F.col("bought_at") - F.col("event_timestamp")) / to_micros(half_life)
    weight = F.when(
        F.col("source_medium").isNotNull(), F.pow(0.5, half_lives)
    ).otherwise(0.0)
    user_channels = events_in_window.groupBy(*USER_KEYS, "source_medium").agg(
        F.count("source_medium").alias("touches"), F.sum(weight).alias("weight")
    )
    credits = with_totals(user_channels, USER_KEYS, "touches", "weight").select(
        "dataset",
        F.coalesce("source_medium", F.lit(DIRECT_CHANNEL)).alias("source_medium"),
        F.coalesce(F.try_divide("touches", "total_touches"), F.lit(1.0)).alias(
            "linear"
        ),
        F.coalesce(F.try_divide("weight", "total_weight"), F.lit(1.0)).alias("decay"),
    )
    return (
        credits.filter("linear > 0")
        .groupBy("dataset", "source_medium")
        .agg(
            F.count("*").alias("assisted_users"),
            F.sum("linear").alias("linear_credit"),
            F.sum("decay").alias("decay_credit"),
        )
    )


def conversion_paths(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute users and CVR for each channel path, ordered by first touch and ending at the first purchase.

    Events are first aggregated to one row per user and channel, and only the channels in a path are collected.
    """
    user_channels = checkpointed(
        _classify_events(events, rules)
        .groupBy(*USER_KEYS, "source_medium")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.min(F.when(F.col("purchased"), F.col("event_timestamp"))).alias(
                "bought_at"
            ),
        )
    )
    purchases = (
        user_channels.filter("bought_at IS NOT NULL")
        .groupBy(*USER_KEYS)
        .agg(F.min("bought_at").alias("bought_at"))
    )
    # The row containing a user's first purchase always passes this filter, so no user is dropped.
    path_channels = (
        HotKeys.of(user_channels, USER_KEYS)
        .join(user_channels.drop("bought_at"), purchases, "left")
        .filter("bought_at IS NULL OR first_seen <= bought_at")
    )
    touch = F.when(
        F.col("source_medium").isNotNull(), F.struct("first_seen", "source_medium")
    )
    path = F.nullif(
        F.array_join(F.sort_array(F.collect_list(touch))["source_medium"], " > "),
        F.lit(""),
    )
    user_paths = path_channels.groupBy(*USER_KEYS).agg(
        F.coalesce(path, F.lit(DIRECT_CHANNEL)).alias("channel_path"),
        F.max("bought_at").isNotNull().alias("purchased"),
    )
    return count_conversions(user_paths, "dataset", "channel_path").withColumnRenamed(
        "active_users", "total_users"
    )
