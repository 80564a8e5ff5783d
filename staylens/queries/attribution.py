"""Queries that attribute purchases to channels and stay plans."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange
from staylens.operators import attribution, markov
from staylens.queries.inputs import LAST_YEAR, read_reporting_events
from staylens.queries.shared_sql import BY_USER, MICROS_PER_HOUR, SCOPED, param_sql

TOUCHES = """
touches AS (
    SELECT DISTINCT dataset, user_pseudo_id, event_timestamp AS touched_at,
        source || ' / ' || coalesce(medium, '(none)') AS label
    FROM known WHERE source <> '(direct)'
)"""

RECENT_TOUCH = f"""
    touches.dataset = purchases.dataset AND touches.user_pseudo_id = purchases.user_pseudo_id
    AND touched_at BETWEEN bought_at - 720 * {MICROS_PER_HOUR} AND bought_at"""


def last_touch_attribution(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Attribute each purchase to the user's last non-direct channel within a 30-day lookback window."""
    return attribution.last_touch_attribution(
        read_reporting_events(spark, folder, dates)
    )


LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH {SCOPED}, {TOUCHES},
purchases AS (
    SELECT DISTINCT dataset, user_pseudo_id, event_timestamp AS bought_at FROM known WHERE event_name = 'purchase'
)
SELECT dataset, user_pseudo_id, bought_at AS purchase_timestamp,
    coalesce(label, '(direct) / (none)') AS source_medium, touched_at AS touch_timestamp
FROM (SELECT purchases.*, touched_at, label FROM purchases LEFT JOIN touches ON {RECENT_TOUCH})
QUALIFY row_number() OVER ({BY_USER}, bought_at ORDER BY touched_at DESC, label) = 1
"""


def multi_touch_attribution(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute each channel's linear and time-decay attribution credit for the purchasers it assisted."""
    return attribution.multi_touch_attribution(
        read_reporting_events(spark, folder, dates)
    )


MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH {SCOPED}, {TOUCHES},
weighted AS (
    SELECT purchases.*, coalesce(label, '(direct) / (none)') AS source_medium,
        coalesce(pow(0.5, (bought_at - touched_at) / {MICROS_PER_HOUR} / 168), 1) AS weight
    FROM first_purchases AS purchases LEFT JOIN touches ON {RECENT_TOUCH}
),
credits AS (
    SELECT *, 1 / count(*) OVER ({BY_USER}) AS linear, weight / sum(weight) OVER ({BY_USER}) AS decay FROM weighted
)
SELECT dataset, source_medium, count(DISTINCT user_pseudo_id) AS assisted_users,
    sum(linear) AS linear_credit, sum(decay) AS decay_credit
FROM credits GROUP BY ALL
"""


def conversion_paths(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute users, purchasers and conversion rate for each channel path."""
    return attribution.conversion_paths(read_reporting_events(spark, folder, dates))


CONVERSION_PATHS_SQL = f"""
WITH {SCOPED}, {TOUCHES},
steps AS (
    SELECT dataset, user_pseudo_id, label, min(touched_at) AS first_seen
    FROM touches LEFT JOIN first_purchases USING (dataset, user_pseudo_id)
    WHERE bought_at IS NULL OR touched_at <= bought_at GROUP BY ALL
),
paths AS (
    SELECT dataset, user_pseudo_id, string_agg(label, ' > ' ORDER BY first_seen, label) AS path FROM steps GROUP BY ALL
)
SELECT dataset, coalesce(path, '(direct) / (none)') AS channel_path, count(*) AS total_users,
    count(bought_at) AS purchase_users, count(bought_at) / count(*) AS cvr
FROM first_touches
LEFT JOIN paths USING (dataset, user_pseudo_id) LEFT JOIN first_purchases USING (dataset, user_pseudo_id)
GROUP BY ALL
"""


def markov_attribution(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute each medium's Markov removal effect on each property's purchase probability."""
    return markov.compute_markov_attribution(
        read_reporting_events(spark, folder, dates)
    )


def plan_performance(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute the selection-to-booking conversion rate of each stay plan."""
    return attribution.plan_performance(read_reporting_events(spark, folder, dates))


PLAN_PERFORMANCE_SQL = f"""
WITH {SCOPED},
selections AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS selected_at, {param_sql("item_id")} AS item_id
    FROM known WHERE stage = 2 AND item_id IS NOT NULL
),
booked AS (
    SELECT dataset, user_pseudo_id, item_id, true AS bought
    FROM known JOIN selections USING (dataset, user_pseudo_id)
    WHERE event_name = 'purchase' AND selected_at BETWEEN event_timestamp - 720 * {MICROS_PER_HOUR} AND event_timestamp
    QUALIFY row_number() OVER ({BY_USER}, event_timestamp ORDER BY selected_at DESC, item_id) = 1
)
SELECT dataset, item_id, count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT user_pseudo_id) FILTER (bought) AS purchase_users, purchase_users / total_users AS cvr
FROM selections LEFT JOIN booked USING (dataset, user_pseudo_id, item_id) GROUP BY dataset, item_id
"""
