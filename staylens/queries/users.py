"""User counts over time."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange
from staylens.operators import users
from staylens.queries.inputs import LAST_YEAR, read_user_activity, read_reporting_events
from staylens.queries.shared_sql import PURCHASERS, SCOPED, USERS

CALENDAR = """
calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-24', DATE '2025-01-24', INTERVAL 1 DAY))::DATE AS report_date
)"""


def active_users(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Count total, new and returning users by month, by quarter and over the full date range."""
    return users.active_users(read_user_activity(spark, folder, dates))


ACTIVE_USERS_SQL = f"""
WITH {SCOPED}
SELECT dataset, grain, label AS period, {USERS} AS active_users, {USERS} FILTER (stage = 1) AS new_users,
    active_users - new_users AS returning_users
FROM (SELECT *, unnest(['month', 'quarter', 'range']) AS grain, unnest([period, quarter, 'all']) AS label FROM scoped)
GROUP BY dataset, grain, label
"""


def period_calendar(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return monthly and quarterly user counts with each period's bounds and coverage, flagging partial periods."""
    return users.build_period_calendar(
        read_reporting_events(spark, folder, dates), dates
    )


PERIOD_CALENDAR_SQL = f"""
WITH {SCOPED},
both_grains AS (
    SELECT *, unnest([period, quarter]) AS label, unnest([1, 3]) AS length,
        unnest([date_trunc('month', day), date_trunc('quarter', day)])::DATE AS first_day
    FROM scoped
),
periods AS (
    SELECT dataset, label AS period, first_day, (first_day + to_months(length))::DATE - 1 AS last_day,
        if(length = 1, strftime(first_day - 1, '%Y-%m'), strftime(first_day - 1, '%Y-Q') || quarter(first_day - 1))
            AS previous_period,
        first_day < DATE '2024-01-24' OR last_day > DATE '2025-01-24' AS is_partial,
        count(DISTINCT day) AS days_with_events, {USERS} AS active_users
    FROM both_grains GROUP BY dataset, label, first_day, length
)
SELECT now.*, earlier.active_users AS previous_active_users
FROM periods AS now
LEFT JOIN periods AS earlier ON earlier.dataset = now.dataset AND earlier.period = now.previous_period
"""


def cohort_retention(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute monthly retention and conversion for user cohorts defined by first-seen month."""
    return users.compute_cohort_retention(read_user_activity(spark, folder, dates))


COHORT_RETENTION_SQL = f"""
WITH {SCOPED},
members AS (
    SELECT dataset, user_pseudo_id, min(period) AS cohort, min(day) AS first_day,
        datediff('month', min(day), min(day) FILTER (event_name = 'purchase')) AS bought_after
    FROM known GROUP BY ALL
),
months AS (
    SELECT dataset, cohort, datediff('month', first_day, day)::INT AS months_since,
        {USERS} AS active_users, {PURCHASERS} AS purchase_users
    FROM known JOIN members USING (dataset, user_pseudo_id) GROUP BY ALL
)
SELECT dataset, cohort, months_since, count(*) AS cohort_users, active_users, purchase_users,
    active_users / count(*) AS retention, count(*) FILTER (bought_after <= months_since) / count(*) AS cumulative_cvr
FROM months JOIN members USING (dataset, cohort) GROUP BY dataset, cohort, months_since, active_users, purchase_users
"""


def rolling_conversion_rate(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day active users and the 28-day conversion rate for each day."""
    return users.compute_rolling_conversion_rate(
        read_reporting_events(spark, folder, dates), dates
    )


ROLLING_CONVERSION_RATE_SQL = f"""
WITH {SCOPED}, {CALENDAR}
SELECT dataset, report_date, {USERS} FILTER (day = report_date) AS users_1d,
    {USERS} FILTER (day > report_date - 7) AS users_7d, {USERS} AS users_28d,
    {PURCHASERS} AS purchase_users_28d, purchase_users_28d / users_28d AS cvr_28d
FROM known JOIN calendar ON day BETWEEN report_date - 27 AND report_date GROUP BY dataset, report_date
"""


def traffic_anomalies(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Flag spikes and drops in daily active users against a baseline of the preceding four weeks."""
    return users.detect_traffic_anomalies(
        read_reporting_events(spark, folder, dates), dates
    )


TRAFFIC_ANOMALIES_SQL = f"""
WITH {SCOPED}, {CALENDAR},
days AS (
    SELECT dataset, report_date, {USERS} AS active_users
    FROM (SELECT DISTINCT dataset FROM scoped) CROSS JOIN calendar
    LEFT JOIN (SELECT *, day AS report_date FROM scoped) USING (dataset, report_date) GROUP BY ALL
)
SELECT *, median(active_users::DOUBLE) OVER before AS baseline, mad(active_users::DOUBLE) OVER before AS deviation,
    CASE WHEN active_users - baseline > 5 * greatest(deviation, 1) THEN 'spike'
        WHEN baseline - active_users > 5 * greatest(deviation, 1) THEN 'drop' ELSE 'normal' END AS verdict
FROM days
WINDOW before AS (PARTITION BY dataset ORDER BY report_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY report_date >= DATE '2024-02-21'
"""
