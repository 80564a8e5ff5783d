"""Booking funnel queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain
from staylens.operators import funnel
from staylens.operators.activity import user_activity
from staylens.operators.census import build_user_summary, without_ad_users
from staylens.queries.inputs import LAST_YEAR, read_user_summary, read_reporting_events
from staylens.queries.shared_sql import (
    BY_USER,
    MICROS_PER_HOUR,
    SCOPED,
    USERS,
    param_sql,
)

STAGE_SUMS = """
    sum(stage_1_first_visit)::BIGINT AS first_visit_users,
    sum(stage_2_plan_selection)::BIGINT AS plan_selection_users,
    sum(stage_3_booking_input)::BIGINT AS booking_input_users,
    sum(stage_4_personal_info)::BIGINT AS personal_info_users,
    sum(stage_5_completion)::BIGINT AS completion_users"""

STAGE_RATES = """
    plan_selection_users / nullif(first_visit_users, 0) AS hp_to_plan_rate,
    booking_input_users / nullif(plan_selection_users, 0) AS plan_to_booking_rate,
    personal_info_users / nullif(booking_input_users, 0) AS booking_to_personal_rate,
    completion_users / nullif(personal_info_users, 0) AS personal_to_completion_rate,
    completion_users / nullif(first_visit_users, 0) AS overall_conversion_rate"""

FUNNEL = f"""
user_stages AS (
    SELECT dataset, period, user_pseudo_id,
        max((stage = 1)::INT) AS stage_1_first_visit, max((stage = 2)::INT) AS stage_2_plan_selection,
        max((stage = 3)::INT) AS stage_3_booking_input, max((stage = 4)::INT) AS stage_4_personal_info,
        max((stage = 5)::INT) AS stage_5_completion
    FROM scoped WHERE stage IS NOT NULL GROUP BY ALL
),
funnel AS (
    SELECT *, {STAGE_RATES} FROM (SELECT dataset, period, {STAGE_SUMS} FROM user_stages GROUP BY ALL)
)"""


def funnel_user_stages(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return flags for the booking stages each user reached in each month."""
    return funnel.get_user_stage_flags(
        user_activity(funnel.stage_events(read_reporting_events(spark, folder, dates)))
    )


FUNNEL_USER_STAGES_SQL = f"WITH {SCOPED}, {FUNNEL} SELECT * FROM user_stages"


def booking_funnel(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    grain: Grain = Grain.MONTH,
) -> DataFrame:
    """Return user counts and step conversion rates for the five booking stages, per property and period."""
    return funnel.booking_funnel(
        build_user_summary(
            funnel.stage_events(read_reporting_events(spark, folder, dates)),
            Grain(grain),
        )
    )


BOOKING_FUNNEL_SQL = f"WITH {SCOPED}, {FUNNEL} SELECT * FROM funnel"


def booking_funnel_no_ads(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return the monthly funnel, excluding users acquired through display ads."""
    return funnel.booking_funnel(
        without_ad_users(
            build_user_summary(
                funnel.stage_events(read_reporting_events(spark, folder, dates))
            )
        )
    )


BOOKING_FUNNEL_NO_ADS_SQL = f"""
WITH {SCOPED}, {FUNNEL}
SELECT *, {STAGE_RATES} FROM (
    SELECT dataset, period, {STAGE_SUMS}
    FROM user_stages LEFT JOIN acquisitions USING (dataset, user_pseudo_id) WHERE is_ad_user IS NOT TRUE GROUP BY ALL
)
"""


def funnel_by_channel(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return the monthly funnel for each first-touch channel."""
    return funnel.compute_funnel_by_channel(read_user_summary(spark, folder, dates))


FUNNEL_BY_CHANNEL_SQL = f"""
WITH {SCOPED}, {FUNNEL}
SELECT dataset, period, source_medium, {STAGE_SUMS},
    completion_users / nullif(first_visit_users, 0) AS overall_conversion_rate
FROM user_stages JOIN first_touches USING (dataset, user_pseudo_id) GROUP BY dataset, period, source_medium
"""


def ordered_funnel(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Count the new visitors in each monthly cohort who reach each stage in order within 30 days."""
    return funnel.ordered_funnel(read_reporting_events(spark, folder, dates))


ORDERED_FUNNEL_SQL = f"""
WITH RECURSIVE {SCOPED},
entrants AS (
    SELECT dataset, user_pseudo_id, period, stage, event_timestamp AS entered_at, event_timestamp AS reached_at
    FROM known WHERE stage = 1 QUALIFY row_number() OVER ({BY_USER} ORDER BY event_timestamp, event_date) = 1
),
reached AS (
    SELECT * FROM entrants
    UNION
    SELECT dataset, user_pseudo_id, reached.period, known.stage, entered_at, event_timestamp
    FROM reached JOIN known USING (dataset, user_pseudo_id)
    WHERE known.stage = reached.stage + 1 AND event_timestamp BETWEEN reached_at AND entered_at + 720 * {MICROS_PER_HOUR}
)
SELECT dataset, period, {USERS} FILTER (stage = 1) AS first_visit_users,
    {USERS} FILTER (stage = 2) AS plan_selection_users, {USERS} FILTER (stage = 3) AS booking_input_users,
    {USERS} FILTER (stage = 4) AS personal_info_users, {USERS} FILTER (stage = 5) AS completion_users,
    completion_users / first_visit_users AS completion_rate
FROM reached GROUP BY dataset, period
"""


def abandoned_bookings(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return users who abandoned a booking and the plan they had selected, for follow-up."""
    return funnel.find_abandoned_bookings(read_reporting_events(spark, folder, dates))


ABANDONED_BOOKINGS_SQL = f"""
WITH {SCOPED},
last_steps AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS last_step_timestamp, stage AS last_stage
    FROM known WHERE stage IN (3, 4) QUALIFY row_number() OVER ({BY_USER} ORDER BY event_timestamp DESC, stage DESC) = 1
)
SELECT dataset, user_pseudo_id, last_step_timestamp, last_stage,
    first(item ORDER BY event_timestamp DESC, item)
        FILTER (stage = 2 AND item IS NOT NULL AND event_timestamp <= last_step_timestamp) AS item_id,
    count(*) FILTER (stage = 5) > 0 AS booked_before
FROM last_steps JOIN (SELECT *, {param_sql("item_id")} AS item FROM known) USING (dataset, user_pseudo_id)
GROUP BY ALL HAVING count(*) FILTER (stage = 5 AND event_timestamp >= last_step_timestamp) = 0
"""
