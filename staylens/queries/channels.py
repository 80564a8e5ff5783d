"""Queries for first-touch channels and their performance."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain
from staylens.operators import channels
from staylens.queries.inputs import LAST_YEAR, read_user_summary, read_reporting_events
from staylens.queries.shared_sql import (
    MICROS_PER_HOUR,
    PURCHASERS,
    SCOPED,
    USERS,
    param_sql,
)

EVENT_COLUMNS = (
    "dataset",
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
)

TRAFFIC = f"""
traffic AS (
    SELECT *, purchase_users / nullif(total_users, 0) AS cvr_by_source,
        total_users / nullif(sum(total_users) OVER (PARTITION BY dataset, period), 0) AS user_percentage
    FROM (
        SELECT dataset, period, coalesce(source_medium, '(direct) / (none)') AS source_medium,
            {USERS} AS total_users, {PURCHASERS} AS purchase_users
        FROM scoped LEFT JOIN first_touches USING (dataset, user_pseudo_id) GROUP BY ALL
    )
)"""


def first_medium(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return each user's acquisition medium and whether it was a display ad."""
    return channels.first_medium(read_reporting_events(spark, folder, dates))


FIRST_MEDIUM_SQL = f"WITH {SCOPED} SELECT * FROM acquisitions"


def first_touch(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return the source, medium and channel of each user's earliest event in the date range."""
    return channels.first_touch(read_reporting_events(spark, folder, dates))


FIRST_TOUCH_SQL = f"WITH {SCOPED} SELECT * FROM first_touches"


def attach_first_touch(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Enrich each event with its user's first-touch channel and ad-user flag."""
    enriched_events = channels.attach_first_touch(
        read_reporting_events(spark, folder, dates)
    )
    return enriched_events.select(*EVENT_COLUMNS, "source_medium", "is_ad_user")


ATTACH_FIRST_TOUCH_SQL = f"""
WITH {SCOPED}
SELECT dataset, event_date, event_timestamp, event_name, user_pseudo_id,
    coalesce(source_medium, '(direct) / (none)') AS source_medium, is_ad_user IS TRUE AS is_ad_user
FROM scoped
LEFT JOIN first_touches USING (dataset, user_pseudo_id) LEFT JOIN acquisitions USING (dataset, user_pseudo_id)
"""


def exclude_ad_users(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Filter out events from users acquired through display ads."""
    return channels.exclude_ad_users(
        read_reporting_events(spark, folder, dates)
    ).select(*EVENT_COLUMNS)


EXCLUDE_AD_USERS_SQL = f"""
WITH {SCOPED}
SELECT dataset, event_date, event_timestamp, event_name, user_pseudo_id
FROM scoped LEFT JOIN acquisitions USING (dataset, user_pseudo_id) WHERE is_ad_user IS NOT TRUE
"""


def traffic_sources(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    grain: Grain = Grain.MONTH,
) -> DataFrame:
    """Compute users, purchasers, conversion rate and user share by first-touch channel, per month or quarter."""
    return channels.traffic_sources(read_user_summary(spark, folder, dates, grain))


TRAFFIC_SOURCES_SQL = f"WITH {SCOPED}, {TRAFFIC} SELECT * FROM traffic"


def cvr_change_by_channel(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Decompose each month's conversion rate change into mix and rate effects by channel."""
    return channels.decompose_cvr_change_by_channel(
        traffic_sources(spark, folder, dates)
    )


CVR_CHANGE_BY_CHANNEL_SQL = f"""
WITH {SCOPED}, {TRAFFIC},
used AS (SELECT * FROM traffic WHERE total_users > 0),
pairs AS (
    SELECT dataset, period, lag(period) OVER (PARTITION BY dataset ORDER BY period) AS previous_period
    FROM (SELECT DISTINCT dataset, period FROM used) QUALIFY previous_period IS NOT NULL
),
compared AS (
    SELECT dataset, pairs.period, source_medium, previous_period,
        max(if(used.period = pairs.period, user_percentage, 0)) AS share_now,
        max(if(used.period = pairs.period, cvr_by_source, 0)) AS rate_now,
        max(if(used.period = previous_period, user_percentage, 0)) AS share_before,
        max(if(used.period = previous_period, cvr_by_source, 0)) AS rate_before
    FROM pairs JOIN used USING (dataset) WHERE used.period IN (pairs.period, previous_period) GROUP BY ALL
)
SELECT dataset, period, source_medium, previous_period,
    (share_now - share_before) * rate_before AS mix_effect, share_now * (rate_now - rate_before) AS rate_effect
FROM compared
"""


def time_to_purchase(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute the time from first event to first purchase for each channel's purchasers."""
    return channels.compute_time_to_purchase(
        read_reporting_events(spark, folder, dates)
    )


TIME_TO_PURCHASE_SQL = f"""
WITH {SCOPED}
SELECT dataset, source_medium, count(*) AS purchase_users, avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT *, (bought_at - first_timestamp) / {MICROS_PER_HOUR} AS hours
    FROM first_touches JOIN first_purchases USING (dataset, user_pseudo_id)
)
GROUP BY ALL
"""


def revenue_by_channel(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute monthly bookings and revenue by first-touch channel."""
    return channels.compute_revenue_by_channel(
        read_reporting_events(spark, folder, dates)
    )


REVENUE_BY_CHANNEL_SQL = f"""
WITH {SCOPED},
bookings AS (
    SELECT dataset, user_pseudo_id, {param_sql("transaction_id")} AS transaction_id, min(period) AS period,
        coalesce(max(coalesce({param_sql("value", "int_value")}, {param_sql("value", "double_value")})), 0) AS amount
    FROM known WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY ALL
)
SELECT dataset, period, source_medium, count(*) AS booking_count, sum(amount) AS revenue, avg(amount) AS average_value
FROM bookings JOIN first_touches USING (dataset, user_pseudo_id) GROUP BY ALL
"""
