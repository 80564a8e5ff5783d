"""Build the activity table, which aggregates events to one row per user and period.

Every fact is a min or max aggregate. Partial aggregation therefore reduces each scan task's events to
one row per user and period before the shuffle, even for crawlers, and merging tables built from
separate batches gives the same result as a single pass. Spark prunes the fact columns that an
analysis does not use.

Events without a user id are grouped into one row per dataset and period, with a null id.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.events import (
    USER_KEYS,
    acquisition,
    first_touch_channel,
    has_user,
    in_stage,
    is_ad_medium,
    is_purchase,
    origin,
)
from staylens.functions.params import greatest_param, param_count
from staylens.functions.periods import month_key, period_key, period_of_key
from staylens.operators.skew import repartition_if_oversized
from staylens.rules import DEFAULT_RULES, Rules, Stage

ACTIVITY_KEY = (*USER_KEYS, "period")
EARLIEST_FACTS = ("acquisition", "first_touch")


@cache
def _fact_columns(rules: Rules) -> tuple[Column, ...]:
    # Only events with parameters contribute to a user's profile.
    has_params = param_count() > 0
    return (
        is_purchase(rules).alias("purchased"),
        *(
            in_stage(rules, stage).cast("int").alias(stage.flag_column)
            for stage in Stage
        ),
        acquisition(rules).alias("acquisition"),
        origin().alias("first_touch"),
        greatest_param("age").alias("age_group"),
        greatest_param("gender").alias("gender"),
        F.when(has_params, F.col("geo.city")).alias("city"),
        F.when(has_params, F.col("device.category")).alias("device_category"),
        F.when(has_params, is_purchase(rules).cast("int")).alias("profile_purchased"),
    )


@cache
def _aggregate_fact(fact: str) -> Column:
    return (F.min if fact in EARLIEST_FACTS else F.max)(fact).alias(fact)


def merge_activity(activity: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge activity rows for the same user and period. The merge is idempotent, so duplicates have no effect."""
    group_keys = (*ACTIVITY_KEY, *extra_keys)
    return activity.groupBy(*group_keys).agg(
        *(_aggregate_fact(name) for name in activity.columns if name not in group_keys)
    )


def event_facts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Project each event to an activity row, keeping `table_suffix` and using `month_key` as the `period`."""
    return events.select(
        *USER_KEYS, month_key().alias("period"), "table_suffix", *_fact_columns(rules)
    )


def rolled_up(facts: DataFrame, grain: Grain) -> DataFrame:
    """Roll up `event_facts` rows, which may be partially aggregated, to an activity table at the given grain."""
    by_period = facts.drop("table_suffix").withColumn(
        "period", period_key(F.col("period"), grain)
    )
    return merge_activity(by_period).withColumn("period", period_of_key(grain))


def user_activity(
    events: DataFrame,
    grain: Grain = Grain.MONTH,
    rules: Rules = DEFAULT_RULES,
    even_out: bool = False,
) -> DataFrame:
    """Summarise events into one row per user and period of `event_date`.

    Args:
        even_out: Count each task's events first, and deal out their facts if one has too many. This pays
            where most facts are used, because a task sorts all its rows to find the least and greatest texts.
    """
    facts = event_facts(events, rules)
    return rolled_up(
        (
            repartition_if_oversized(facts, USER_KEYS, "first_touch.timestamp")
            if even_out
            else facts
        ),
        grain,
    )


@cache
def _earliest_per_user(fact: str) -> Column:
    """Return the user's earliest `fact`, or null for rows without a user id, which may mix several users."""
    return F.when(has_user(), F.min(fact).over(Window.partitionBy(*USER_KEYS)))


def with_channel(summaries: DataFrame) -> DataFrame:
    """Add `source_medium`, the channel of the user's earliest `first_touch`. Expects few summary rows per user."""
    with_first_touch = summaries.withColumn(
        "first_touch", _earliest_per_user("first_touch")
    )
    return with_first_touch.withColumn("source_medium", first_touch_channel())


def with_ad_status(summaries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `is_ad_user`, which is true if the user's earliest `acquisition` came from a display ad."""
    return summaries.withColumn(
        "is_ad_user", is_ad_medium(_earliest_per_user("acquisition")["medium"], rules)
    )
