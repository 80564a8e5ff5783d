"""First-touch attribution: each user's acquisition channel and per-channel metrics.

First touch is computed from the input events only, so changing the start of the date range can change
a user's channel. Timestamp ties are broken by source and medium, nulls first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import Grain, to_micros
from staylens.functions.events import (
    DIRECT_CHANNEL,
    USER_KEYS,
    acquisition,
    first_touch_channel,
    has_user,
    in_stage,
    is_ad_medium,
    is_purchase,
    origin,
)
from staylens.functions.params import numeric_param, param
from staylens.functions.periods import period_of
from staylens.operators.activity import user_activity, with_channel
from staylens.operators.conversion import (
    CONVERSION_METRICS,
    count_conversions,
    sum_conversions,
)
from staylens.operators.ordering import exact_quantiles
from staylens.operators.skew import HotKeys, with_share_low_cardinality
from staylens.rules import DEFAULT_RULES, Rules, Stage
from staylens.runtime import checkpointed, stored


def _min_values_per_user(events: DataFrame, **columns: Column) -> DataFrame:
    """Return the per-user minimum of each given column, plus the event count as `events`."""
    # Project first to keep the event parameter arrays out of the sort that min() over structs requires.
    projected = events.filter(has_user()).select(
        *USER_KEYS, *(column.alias(name) for name, column in columns.items())
    )
    return projected.groupBy(*USER_KEYS).agg(
        *(F.min(name).alias(name) for name in columns), F.count("*").alias("events")
    )


def first_medium(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the medium and ad flag of the earliest first-visit event for each user who has one."""
    users = _min_values_per_user(
        events.filter(in_stage(rules, Stage.FIRST_VISIT)),
        acquisition=acquisition(rules),
    )
    return users.select(
        "dataset",
        "user_pseudo_id",
        F.col("acquisition.timestamp").alias("acquired_timestamp"),
        F.col("acquisition.medium").alias("first_medium"),
        is_ad_medium(F.col("acquisition.medium"), rules).alias("is_ad_user"),
    )


def first_touch(events: DataFrame) -> DataFrame:
    """Return the source, medium and channel of each user's earliest event of any type."""
    return _min_values_per_user(events, first_touch=origin()).select(
        "dataset",
        "user_pseudo_id",
        *(
            F.col(f"first_touch.{field}").alias(f"first_{field}")
            for field in ("timestamp", "source", "medium")
        ),
        first_touch_channel().alias("source_medium"),
    )


def attach_first_touch(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the user's `source_medium` and `is_ad_user` to each event. Null user ids default to direct, non-ad.

    The labels table has one row per user, and its event counts identify the hot keys that need a salted
    join. Events with a null user id match no label, so their join key is salted by timestamp to avoid skew.
    """
    users = _min_values_per_user(
        events, first_touch=origin(), acquisition=acquisition(rules)
    )
    is_ad_user = is_ad_medium(F.col("acquisition.medium"), rules).alias("is_ad_user")
    labels = checkpointed(
        users.select(
            *USER_KEYS,
            first_touch_channel().alias("source_medium"),
            is_ad_user,
            "events",
        )
    )
    labels = labels.withColumn("scatter", F.lit(0).cast("long"))
    salted_events = events.withColumn(
        "scatter", F.when(has_user(), 0).otherwise(F.col("event_timestamp"))
    )
    hot_users = HotKeys.counted_in(labels, [*USER_KEYS, "scatter"], "events")
    return hot_users.join(
        salted_events, labels.drop("events"), "left", spread_by=["event_timestamp"]
    ).select(
        *events.columns,
        F.coalesce("source_medium", F.lit(DIRECT_CHANNEL)).alias("source_medium"),
        F.coalesce("is_ad_user", F.lit(False)).alias("is_ad_user"),
    )


def get_ad_users(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the users acquired through display ads. Reads only first-visit events."""
    return first_medium(events, rules).filter("is_ad_user").select(*USER_KEYS)


def exclude_ad_users(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter out events from the users in `get_ad_users`, preserving the schema for downstream analyses.

    Ad users are materialized first so Spark knows their size and shuffles the events only if it cannot broadcast.
    """
    return events.join(
        stored(get_ad_users(events, rules), "ad-users"), list(USER_KEYS), "left_anti"
    ).select(*events.columns)


def compute_conversion_without_ad_users(
    events: DataFrame, grain: Grain = Grain.MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like `conversion_rate_no_ads`, but from raw events. Sorts and reads parameters of first visits only."""
    non_ad_activity = user_activity(events, grain, rules).join(
        get_ad_users(events, rules), list(USER_KEYS), "left_anti"
    )
    counts = count_conversions(non_ad_activity, "dataset", "period")
    return counts.withColumnsRenamed(
        {name: f"{name}_no_ads" for name in CONVERSION_METRICS}
    )


def channel_counts(census: DataFrame) -> DataFrame:
    """Aggregate users, purchasers and CVR by dataset, period and first-touch channel."""
    counts = sum_conversions(census, "dataset", "period", "source_medium")
    return counts.withColumnsRenamed(
        {"active_users": "total_users", "cvr": "cvr_by_source"}
    )


def traffic_sources(census: DataFrame, is_short: bool = False) -> DataFrame:
    """Return `channel_counts` with each channel's share of the period's users."""
    return with_share_low_cardinality(
        channel_counts(census),
        ["dataset", "period"],
        "total_users",
        "user_percentage",
        is_short,
    )


def decompose_cvr_change_by_channel(traffic: DataFrame) -> DataFrame:
    """Decompose the period-over-period CVR change by channel, given the output of `traffic_sources`.

    `mix_effect` is a channel's change in share times its previous rate; `rate_effect` is its change in
    rate times its current share. Summed over all channels, they equal the total change in CVR.
    """
    channels = traffic.filter("total_users > 0")
    previous_period = F.lag("period").over(
        Window.partitionBy("dataset").orderBy("period")
    )
    period_pairs = (
        channels.select("dataset", "period")
        .distinct()
        .withColumn("previous_period", previous_period)
        .dropna()
    )
    current = channels.selectExpr(
        "dataset",
        "period",
        "source_medium",
        "user_percentage AS share",
        "cvr_by_source AS rate",
    )
    previous = current.toDF(
        "dataset", "previous_period", "source_medium", "previous_share", "previous_rate"
    )
    join_keys = ["dataset", "period", "source_medium", "previous_period"]
    current = current.join(period_pairs, ["dataset", "period"])
    previous = previous.join(period_pairs, ["dataset", "previous_period"])
    joined = current.join(previous, join_keys, "full").fillna(0.0)
    return joined.selectExpr(
        *join_keys,
        "(share - previous_share) * previous_rate AS mix_effect",
        "share * (rate - previous_rate) AS rate_effect",
    )


def compute_time_to_purchase(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean, median and 90th percentile of hours from first event to first purchase, by channel."""
    users = _min_values_per_user(
        events,
        first_touch=origin(),
        bought_at=F.when(is_purchase(rules), F.col("event_timestamp")),
    )
    duration = F.col("bought_at").cast("decimal(20,0)") - F.col("first_touch.timestamp")
    duration_counts = checkpointed(
        users.filter("bought_at IS NOT NULL")
        .groupBy(
            "dataset",
            first_touch_channel().alias("source_medium"),
            duration.cast("double").alias("value"),
        )
        .count()
    )
    channel_keys = ["dataset", "source_medium"]
    means = duration_counts.groupBy(*channel_keys).agg(
        F.sum("count").alias("purchase_users"),
        F.expr("sum(value * count) / sum(count) AS mean"),
    )
    summary = means.join(
        exact_quantiles(duration_counts, channel_keys, {"median": 0.5, "p90": 0.9}),
        channel_keys,
    )
    hour_columns = (
        (F.col(name) / to_micros(timedelta(hours=1))).alias(f"{name}_hours")
        for name in ("mean", "median", "p90")
    )
    return summary.select(*channel_keys, "purchase_users", *hour_columns)


def compute_revenue_by_channel(
    events: DataFrame, grain: Grain = Grain.MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute booking counts and revenue by first-touch channel.

    Purchases are deduplicated by user and `transaction_id`, so confirmation page reloads are not double
    counted. Each booking takes the maximum amount and is assigned to the period of its earliest date.
    """
    projected = events.filter(has_user()).select(
        *USER_KEYS,
        F.when(is_purchase(rules), param("transaction_id")).alias("transaction_id"),
        F.when(is_purchase(rules), numeric_param("value")).alias("amount"),
        origin().alias("first_touch"),
        "event_date",
    )
    # Non-booking events group under a null transaction id. Keep that group, as it may contain the first touch.
    bookings = projected.groupBy(*USER_KEYS, "transaction_id").agg(
        F.max("amount").alias("amount"),
        F.min("event_date").alias("event_date"),
        F.min("first_touch").alias("first_touch"),
    )
    user_periods = bookings.groupBy(*USER_KEYS, period_of(grain).alias("period")).agg(
        F.count("transaction_id").alias("bookings"),
        F.expr("sum(if(transaction_id IS NULL, 0, zeroifnull(amount))) AS revenue"),
        F.min("first_touch").alias("first_touch"),
    )
    return (
        with_channel(user_periods)
        .filter("bookings > 0")
        .groupBy("dataset", "period", "source_medium")
        .agg(
            F.sum("bookings").alias("booking_count"), F.sum("revenue").alias("revenue")
        )
        .withColumn("average_value", F.col("revenue") / F.col("booking_count"))
    )
