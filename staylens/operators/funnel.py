"""Booking funnel analysis: users per stage, drop-off and abandoned bookings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.events import USER_KEYS, has_user, in_stage, stage_number
from staylens.functions.params import param
from staylens.functions.periods import (
    follows_within,
    month_key,
    period_key,
    period_of_key,
)
from staylens.operators.ordering import with_preceding
from staylens.operators.skew import HotKeys
from staylens.rules import DEFAULT_RULES, Rules, Stage
from staylens.runtime import checkpointed

STAGE_FLAGS = tuple(stage.flag_column for stage in Stage)
STAGE_COUNTS = tuple(stage.count_column for stage in Stage)

# Each step rate is a stage's user count divided by that of the previous stage.
STEP_RATES = {
    "hp_to_plan_rate": Stage.PLAN_SELECTION,
    "plan_to_booking_rate": Stage.BOOKING_INPUT,
    "booking_to_personal_rate": Stage.PERSONAL_INFO,
    "personal_to_completion_rate": Stage.COMPLETION,
}
OVERALL_RATE = "overall_conversion_rate"


def stage_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to funnel events. When applied before the census aggregation, the predicate is pushed down to the scan."""
    return events.filter(in_stage(rules, *Stage))


def reached_any_stage() -> Column:
    return F.greatest(*STAGE_FLAGS) == 1


def _count_stages(
    census: DataFrame, *keys: str, headcount: str = "visitors"
) -> DataFrame:
    counts = (
        F.sum(F.col(stage.flag_column) * F.col(headcount)).alias(stage.count_column)
        for stage in Stage
    )
    return census.filter(reached_any_stage()).groupBy(*keys).agg(*counts)


def _overall_rate() -> Column:
    return F.try_divide(Stage.COMPLETION.count_column, Stage.FIRST_VISIT.count_column)


def get_user_stage_flags(activity: DataFrame) -> DataFrame:
    """Return a 0/1 flag per stage for each user and period with a funnel event."""
    return activity.filter(reached_any_stage()).select(
        "dataset", "period", "user_pseudo_id", *STAGE_FLAGS
    )


def booking_funnel(census: DataFrame) -> DataFrame:
    """Compute users per stage, step rates and the overall conversion rate for each dataset and period.

    This is an open funnel: users count towards a stage even if they skipped earlier ones, so a
    rate can exceed 1. All events with a null user id count as a single user.
    """
    step_rates = {
        name: F.try_divide(stage.count_column, stage.previous.count_column)
        for name, stage in STEP_RATES.items()
    }
    return _count_stages(census, "dataset", "period").withColumns(
        {**step_rates, OVERALL_RATE: _overall_rate()}
    )


def compute_funnel_by_channel(census: DataFrame) -> DataFrame:
    """Compute users per stage and the overall rate by first-touch channel, ignoring events with a null user id."""
    counts = _count_stages(
        census.filter("users > 0"),
        "dataset",
        "period",
        "source_medium",
        headcount="users",
    )
    return counts.withColumn(OVERALL_RATE, _overall_rate())


def _next_reached_at(stage: Stage, rules: Rules) -> Column:
    """Return the stage's earliest timestamp at or after `reached_at`, within the conversion window from `entered_at`."""
    timestamp = F.col("event_timestamp")
    in_window = (timestamp >= F.col("reached_at")) & follows_within(
        timestamp, F.col("entered_at"), rules.conversion_window
    )
    return F.min(F.when((F.col("stage") == stage.value) & in_window, timestamp))


def _compute_regular_user_progress(steps: DataFrame, rules: Rules) -> DataFrame:
    """Compute the entry period and stages `passed` per user entering the funnel. All windows share one shuffle and sort."""
    user_window = Window.partitionBy(*USER_KEYS)
    sort_keys = ("stage", "event_timestamp", F.asc_nulls_last("period"))
    running_window = user_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_entry = (F.row_number().over(running_window) == 1) & (
        F.col("stage") == Stage.FIRST_VISIT.value
    )
    steps_with_entry = steps.withColumns(
        {
            "is_entry": is_entry,
            "entered_at": F.first("event_timestamp").over(running_window),
        }
    )
    progress = steps_with_entry.withColumns(
        {"reached_at": F.col("entered_at"), "passed": F.lit(Stage.FIRST_VISIT.value)}
    )
    for stage in STEP_RATES.values():
        progress = (
            progress.withColumn(
                "reached_at", _next_reached_at(stage, rules).over(user_window)
            )
            .withColumn(
                "passed", F.col("passed") + F.col("reached_at").isNotNull().cast("int")
            )
            .filter(F.col("is_entry") | (F.col("stage") > stage.value))
        )
    return progress.filter("is_entry").select(
        "dataset", F.col("period").alias("entry_period"), "passed"
    )


def _compute_hot_user_progress(
    steps: DataFrame, hot_users: HotKeys, rules: Rules
) -> DataFrame:
    """Compute funnel progress for users with too many steps for a single task, using one join per stage."""
    steps = checkpointed(
        steps.groupBy(*USER_KEYS, "stage", "event_timestamp").agg(
            F.min("period").alias("period")
        )
    )
    entry = F.min(F.struct("event_timestamp", "period"))
    progress = (
        steps.filter(F.col("stage") == Stage.FIRST_VISIT.value)
        .groupBy(*USER_KEYS)
        .agg(
            entry["period"].alias("entry_period"),
            entry["event_timestamp"].alias("entered_at"),
        )
        .withColumns(
            {
                "reached_at": F.col("entered_at"),
                "passed": F.lit(Stage.FIRST_VISIT.value),
            }
        )
    )
    # There are at most `MAX_HOT_KEYS` hot users. Broadcasting their progress keeps steps distributed without salting.
    hot_users = replace(hot_users, salts=1)
    for stage in STEP_RATES.values():
        reached_at = _next_reached_at(stage, rules)
        # Include first visits to retain users who drop off. Their null `reached_at` prevents later stages from matching.
        candidates = steps.filter(
            F.col("stage").isin(Stage.FIRST_VISIT.value, stage.value)
        )
        progress = (
            hot_users.join(candidates, F.broadcast(progress))
            .groupBy(*USER_KEYS, "entry_period", "entered_at")
            .agg(
                reached_at.alias("reached_at"),
                (F.max("passed") + reached_at.isNotNull().cast("int")).alias("passed"),
            )
        )
    return progress.select("dataset", "entry_period", "passed")


def ordered_funnel(
    events: DataFrame, grain: Grain = Grain.MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the closed funnel: users who complete the stages in order within the conversion window.

    Users enter at their earliest first visit and are counted in that period. Events with equal timestamps
    are treated as in order, and skipping a stage counts as a drop-off.
    """
    steps = checkpointed(
        stage_events(events.filter(has_user()), rules)
        .filter(F.col("dataset").isNotNull())
        .withColumns(
            {"stage": stage_number(rules), "period": period_key(month_key(), grain)}
        )
        .select(*USER_KEYS, "stage", "event_timestamp", "period")
    )
    hot_users = HotKeys.of(steps, USER_KEYS)
    regular_progress = _compute_regular_user_progress(
        steps.filter(~hot_users.is_hot()), rules
    )
    progress = regular_progress.unionByName(
        _compute_hot_user_progress(steps.filter(hot_users.is_hot()), hot_users, rules)
    )
    counts = progress.groupBy(
        "dataset", period_of_key(grain, "entry_period").alias("period")
    ).agg(
        *(
            F.count_if(F.col("passed") >= stage.value).alias(stage.count_column)
            for stage in Stage
        )
    )
    return counts.withColumn("completion_rate", _overall_rate())


def find_abandoned_bookings(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find users whose latest booking form event has no subsequent completion, with the last plan selected before it."""
    form_stages = (Stage.BOOKING_INPUT, Stage.PERSONAL_INFO)
    timestamp = F.col("event_timestamp")
    stage = F.col("stage")
    plan_id = F.when(in_stage(rules, Stage.PLAN_SELECTION), param("item_id"))
    steps = (
        events.filter(
            has_user()
            & in_stage(rules, Stage.PLAN_SELECTION, *form_stages, Stage.COMPLETION)
        )
        .select(
            *USER_KEYS,
            timestamp,
            stage_number(rules).alias("stage"),
            plan_id.alias("item_id")
        )
        .groupBy(*USER_KEYS, timestamp, stage)
        .agg(F.min("item_id").alias("item_id"))
    )
    users = (
        with_preceding(
            steps, USER_KEYS, ["event_timestamp", "stage"], F.col("item_id"), "plan"
        )
        .filter(stage != Stage.PLAN_SELECTION.value)
        .groupBy(*USER_KEYS)
        .agg(
            F.max(
                F.when(
                    stage != Stage.COMPLETION.value, F.struct(timestamp, stage, "plan")
                )
            ).alias("form"),
            F.max(F.when(stage == Stage.COMPLETION.value, timestamp)).alias(
                "completed_at"
            ),
        )
    )
    return users.filter(
        "form IS NOT NULL AND (completed_at IS NULL OR completed_at < form.event_timestamp)"
    ).selectExpr(
        "dataset",
        "user_pseudo_id",
        "form.event_timestamp AS last_step_timestamp",
        "form.stage AS last_stage",
        "form.plan AS item_id",
        "completed_at IS NOT NULL AS booked_before",
    )
