"""Audience demographics and identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain
from staylens.operators import audience, identities
from staylens.queries.inputs import (
    LAST_YEAR,
    read_user_activity,
    read_user_summary,
    read_reporting_events,
)
from staylens.queries.shared_sql import SCOPED

AUDIENCE = """
profiles AS (
    SELECT dataset, period, user_pseudo_id,
        max(entry.value.string_value) FILTER (entry.key = 'age') AS age_group,
        max(entry.value.string_value) FILTER (entry.key = 'gender') AS gender,
        max(geo.city) AS city, max(device.category) AS device_category,
        max((event_name = 'purchase')::INT) AS has_purchase
    FROM (SELECT *, unnest(event_params) AS entry FROM scoped) GROUP BY ALL
),
attributes AS (
    SELECT *, unnest(['age', 'gender', 'device', 'city']) AS demographic_type,
        unnest([age_group, gender, device_category, city]) AS demographic_value
    FROM profiles
),
audience AS (
    SELECT *, purchase_users / nullif(total_users, 0) AS cvr,
        total_users / nullif(sum(total_users) OVER (PARTITION BY dataset, period, demographic_type), 0) AS percentage
    FROM (
        SELECT dataset, period, demographic_type, demographic_value, count(user_pseudo_id) AS total_users,
            sum(has_purchase)::BIGINT AS purchase_users
        FROM attributes WHERE demographic_value IS NOT NULL GROUP BY ALL
    )
)"""


def user_profiles(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return each user's age, gender, city, device and purchase flag per month."""
    return audience.user_profiles(read_user_activity(spark, folder, dates))


USER_PROFILES_SQL = f"WITH {SCOPED}, {AUDIENCE} SELECT * FROM profiles"


def audience_breakdown(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    grain: Grain = Grain.MONTH,
) -> DataFrame:
    """Compute users, purchasers, conversion rate and user share by age, gender and device, per month or quarter."""
    return audience.audience_breakdown(read_user_summary(spark, folder, dates, grain))


AUDIENCE_BREAKDOWN_SQL = (
    f"WITH {SCOPED}, {AUDIENCE} SELECT * FROM audience WHERE demographic_type <> 'city'"
)


def audience_by_city(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute monthly users, purchasers, conversion rate and user share by city."""
    return audience.audience_by_city(read_user_summary(spark, folder, dates))


AUDIENCE_BY_CITY_SQL = f"""
WITH {SCOPED}, {AUDIENCE}
SELECT dataset, period, demographic_value AS city, total_users, purchase_users, cvr, percentage
FROM audience WHERE demographic_type = 'city'
"""


def cross_property_guests(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute the overlap in signed-in members between pairs of properties."""
    return identities.compute_member_overlap(
        read_reporting_events(spark, folder, dates)
    )


CROSS_PROPERTY_GUESTS_SQL = f"""
WITH {SCOPED},
members AS (
    SELECT dataset, user_id, bool_or(event_name = 'purchase') AS bought, count(*) OVER (PARTITION BY dataset) AS size
    FROM scoped WHERE user_id IS NOT NULL GROUP BY dataset, user_id
)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, a.size AS members_a, b.size AS members_b,
    count(*) AS shared_members,
    count(*) FILTER (a.bought AND b.bought) AS shared_purchasers, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.dataset < b.dataset
GROUP BY a.dataset, b.dataset, a.size, b.size
"""


def stitch_identities(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Map each browser to a person ID by linking browsers that share a member account."""
    return identities.stitch_identities(read_reporting_events(spark, folder, dates))


STITCH_IDENTITIES_SQL = f"""
WITH RECURSIVE {SCOPED},
logins AS (SELECT DISTINCT dataset, user_pseudo_id, user_id FROM known),
links AS (
    SELECT DISTINCT dataset, a.user_pseudo_id, b.user_pseudo_id AS linked_id
    FROM logins AS a JOIN logins AS b USING (dataset, user_id)
),
reach AS (
    SELECT dataset, user_pseudo_id, user_pseudo_id AS reached_from FROM logins
    UNION
    SELECT dataset, linked_id, reached_from
    FROM reach JOIN links USING (dataset, user_pseudo_id) WHERE reached_from < linked_id
),
persons AS (SELECT dataset, user_pseudo_id, min(reached_from) AS person_id FROM reach GROUP BY ALL)
SELECT dataset, user_pseudo_id, person_id, count(*) OVER person AS person_size,
    count(bought_at) OVER person > 0 AS person_purchased
FROM persons LEFT JOIN first_purchases USING (dataset, user_pseudo_id)
WINDOW person AS (PARTITION BY dataset, person_id)
"""
