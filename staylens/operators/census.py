"""Build the user summary, which counts users by dimension for each dataset and period.

Each row holds a combination of dimension values (purchase, funnel stages, ad status, channel and profile)
and its user count. Each user is in exactly one row per period, so unlike distinct counts these counts are
additive. The core analyses are therefore simple sums over the summary, one compacted summary serves
every report in a run, and late-arriving events are applied by subtracting old counts and adding new ones.

`users` counts users with an id. `visitors` also counts all events without a user id as a single visitor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.events import has_user
from staylens.operators.activity import (
    EARLIEST_FACTS,
    user_activity,
    with_ad_status,
    with_channel,
)
from staylens.rules import DEFAULT_RULES, Rules

USER_COUNT_COLUMNS = ("users", "visitors")


def summarize_user_activity(
    activity: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a user summary with one row per user and period. Spark prunes dimensions not used downstream."""
    enriched = with_channel(with_ad_status(activity, rules))
    with_counts = enriched.withColumns(
        {"users": has_user().cast("long"), "visitors": F.lit(1).cast("long")}
    )
    return with_counts.drop("user_pseudo_id", *EARLIEST_FACTS)


def build_user_summary(
    events: DataFrame,
    grain: Grain = Grain.MONTH,
    rules: Rules = DEFAULT_RULES,
    even_out: bool = False,
) -> DataFrame:
    """Build the user summary from events, by period of `event_date`. See `user_activity` for `even_out`."""
    return summarize_user_activity(user_activity(events, grain, rules, even_out), rules)


def compact_user_summary(user_summary: DataFrame) -> DataFrame:
    """Aggregate to one row per combination of dimension values. Drop unused dimensions first for a smaller result."""
    group_keys = [
        name for name in user_summary.columns if name not in USER_COUNT_COLUMNS
    ]
    return (
        user_summary.groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in USER_COUNT_COLUMNS))
        .filter("visitors > 0")
    )


def apply_user_summary_updates(
    user_summary: DataFrame, outdated: DataFrame, updated: DataFrame
) -> DataFrame:
    """Update the summary incrementally by subtracting the `outdated` counts and adding the `updated` counts."""
    retractions = outdated.withColumns(
        {name: -F.col(name) for name in USER_COUNT_COLUMNS}
    )
    return compact_user_summary(
        user_summary.unionByName(
            retractions.unionByName(updated).select(*user_summary.columns)
        )
    )


def without_ad_users(user_summary: DataFrame) -> DataFrame:
    """Exclude users acquired through display ads, so that any analysis can run on the remaining users."""
    return user_summary.filter("NOT is_ad_user")
