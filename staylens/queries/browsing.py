"""Page and session queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange
from staylens.operators import pages, sessions
from staylens.queries.inputs import LAST_YEAR, read_reporting_events
from staylens.queries.shared_sql import BY_USER, MICROS_PER_HOUR, SCOPED, USERS

PAGE_COUNTS = f"""
page_counts AS (
    SELECT dataset, period, page_path, count(*) AS page_views, {USERS} AS unique_users
    FROM scoped WHERE page_path IS NOT NULL GROUP BY ALL
)"""

VISITS = f"""
pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER ({BY_USER} ORDER BY event_timestamp) AS pause FROM known
),
visit_events AS (
    SELECT *, (1 + count(*) FILTER (pause > {MICROS_PER_HOUR // 2}) OVER ({BY_USER} ORDER BY event_timestamp))::INT AS session_no
    FROM pauses
),
visits AS (
    SELECT dataset, user_pseudo_id, session_no, min(event_timestamp) AS start_timestamp,
        max(event_timestamp) AS end_timestamp, count(*) AS event_count,
        count(*) FILTER (event_name = 'page_view') AS page_views, bool_or(event_name = 'purchase') AS has_purchase
    FROM visit_events GROUP BY ALL
)"""


def page_views(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Count monthly views and unique users per page."""
    return pages.page_views(read_reporting_events(spark, folder, dates))


PAGE_VIEWS_SQL = f"WITH {SCOPED}, {PAGE_COUNTS} SELECT * FROM page_counts"


def page_transitions(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Count page-to-page transitions."""
    return pages.aggregate_page_transitions(read_reporting_events(spark, folder, dates))


PAGE_TRANSITIONS_SQL = f"""
WITH {SCOPED},
moves AS (
    SELECT dataset, user_pseudo_id, lag(page_path) OVER in_order AS from_path, page_path AS to_path
    FROM (SELECT DISTINCT dataset, user_pseudo_id, event_timestamp, page_path FROM known WHERE page_path IS NOT NULL)
    WINDOW in_order AS ({BY_USER} ORDER BY event_timestamp, page_path)
    QUALIFY event_timestamp - lag(event_timestamp) OVER in_order <= {MICROS_PER_HOUR // 2}
)
SELECT dataset, from_path, to_path, count(*) AS move_count, {USERS} AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset, from_path) AS move_share
FROM moves GROUP BY dataset, from_path, to_path
"""


def page_importance(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute each page's PageRank in its property's navigation graph."""
    return pages.compute_page_importance(read_reporting_events(spark, folder, dates))


def frequent_page_sets(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Find frequent itemsets of pages viewed by the same user, with each set's conversion rate."""
    return pages.find_frequent_page_sets(read_reporting_events(spark, folder, dates))


FREQUENT_PAGE_SETS_SQL = f"""
WITH RECURSIVE {SCOPED},
seen AS (SELECT DISTINCT dataset, user_pseudo_id, page_path FROM known WHERE page_path IS NOT NULL),
viewers AS (SELECT dataset, {USERS} AS viewers FROM seen GROUP BY ALL),
user_sets AS (
    SELECT dataset, user_pseudo_id, viewers, [page_path] AS paths FROM seen JOIN viewers USING (dataset)
    UNION ALL
    SELECT dataset, user_pseudo_id, viewers, list_append(paths, page_path)
    FROM user_sets JOIN seen USING (dataset, user_pseudo_id) WHERE page_path > paths[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY dataset, paths, page_path) >= greatest(50 * 10, viewers)
)
SELECT dataset, array_to_string(paths, '#') AS page_set, len(paths)::INT AS set_size, count(*) AS total_users,
    count(bought_at) AS purchase_users, count(bought_at) / count(*) AS cvr
FROM user_sets LEFT JOIN first_purchases USING (dataset, user_pseudo_id) WHERE len(paths) > 1 GROUP BY ALL
"""


def visit_sessions(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return one row per user session, with its start and end times, event counts and purchase flag."""
    return sessions.sessionize_events(read_reporting_events(spark, folder, dates))


VISIT_SESSIONS_SQL = f"WITH {SCOPED}, {VISITS} SELECT * FROM visits"


def landing_page_conversion(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute the bounce rate and session conversion rate of each landing page."""
    return sessions.compute_landing_page_conversion(
        read_reporting_events(spark, folder, dates)
    )


LANDING_PAGE_CONVERSION_SQL = f"""
WITH {SCOPED}, {VISITS},
landings AS (
    SELECT dataset, user_pseudo_id, session_no, first(page_path ORDER BY event_timestamp, page_path) AS landing_path,
        count(DISTINCT (event_timestamp, page_path)) = 1 AS bounced
    FROM visit_events WHERE page_path IS NOT NULL GROUP BY ALL
)
SELECT dataset, landing_path, count(*) AS session_count, count(*) FILTER (bounced) AS bounce_sessions,
    count(*) FILTER (has_purchase) AS purchase_sessions,
    bounce_sessions / session_count AS bounce_rate, purchase_sessions / session_count AS session_cvr
FROM landings JOIN visits USING (dataset, user_pseudo_id, session_no) GROUP BY dataset, landing_path
"""
