"""Conversion rate and trend queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain, month_start
from staylens.operators import channels, conversion, trends
from staylens.plans.backfill import compute_relative_period_conversion
from staylens.queries.inputs import (
    AS_OF,
    LAST_YEAR,
    read_user_summary,
    read_reporting_events,
)
from staylens.queries.shared_sql import (
    CONVERSION_COLUMNS,
    PURCHASERS,
    SCOPED,
    USERS,
    scoped_sql,
)
from staylens.sources.warehouse import Warehouse

CONVERSION_SERIES = f"""
conversion AS (
    SELECT *, nullif(cvr, 0) / nullif(lag(cvr) OVER (PARTITION BY dataset ORDER BY period), 0) AS change_rate
    FROM (SELECT dataset, period, {CONVERSION_COLUMNS} FROM scoped GROUP BY ALL)
),
without_ads AS (
    SELECT dataset, period, active_users AS active_users_no_ads, purchase_users AS purchase_users_no_ads,
        cvr AS cvr_no_ads,
        nullif(cvr, 0) / nullif(lag(cvr) OVER (PARTITION BY dataset ORDER BY period), 0) AS no_ads_change_rate
    FROM (
        SELECT dataset, period, {CONVERSION_COLUMNS}
        FROM scoped LEFT JOIN acquisitions USING (dataset, user_pseudo_id)
        WHERE is_ad_user IS NOT TRUE GROUP BY ALL
    )
),
series AS (SELECT * FROM conversion LEFT JOIN without_ads USING (dataset, period)),
latest AS (
    SELECT dataset, period AS latest_period, coalesce(cvr, 0) AS latest_cvr, active_users AS latest_users,
        purchase_users AS latest_conversions,
        CASE WHEN latest_cvr > 0.05 THEN 'High' WHEN latest_cvr < 0.02 THEN 'Low' ELSE 'Average' END
            AS performance_rank,
        change_rate
    FROM conversion QUALIFY period = max(period) OVER (PARTITION BY dataset)
)"""


def conversion_rate(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    grain: Grain = Grain.MONTH,
) -> DataFrame:
    """Return active users, purchasers and conversion rate per property, by month or quarter."""
    return conversion.conversion_rate(read_user_summary(spark, folder, dates, grain))


CONVERSION_RATE_SQL = (
    f"WITH {SCOPED}, {CONVERSION_SERIES} SELECT * EXCLUDE (change_rate) FROM conversion"
)


def conversion_rate_no_ads(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    grain: Grain = Grain.MONTH,
) -> DataFrame:
    """Return conversion rates by month or quarter, excluding users acquired through display ads."""
    return channels.compute_conversion_without_ad_users(
        read_reporting_events(spark, folder, dates), Grain(grain)
    )


CONVERSION_RATE_NO_ADS_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES} SELECT * EXCLUDE (no_ads_change_rate) FROM without_ads
"""


def period_change(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return monthly conversion rates with and without ad users, and their period-over-period ratios."""
    series = conversion.with_change_rates(
        conversion.build_conversion_series(read_user_summary(spark, folder, dates))
    )
    return series.select(
        "dataset", "period", "cvr", "change_rate", "cvr_no_ads", "no_ads_change_rate"
    )


PERIOD_CHANGE_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES}
SELECT dataset, period, cvr, change_rate, cvr_no_ads, no_ads_change_rate FROM series
"""


def latest_performance(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return each property's latest monthly metrics, tier and change rate, unformatted for alerts and charts."""
    return trends.compute_latest_performance(conversion_rate(spark, folder, dates))


LATEST_PERFORMANCE_SQL = f"WITH {SCOPED}, {CONVERSION_SERIES} SELECT * FROM latest"


def relative_period(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return conversion rates for the current and previous month and quarter, relative to `as_of`."""
    warehouse = Warehouse(spark, folder)
    return compute_relative_period_conversion(
        warehouse.events(), warehouse.registry(), as_of
    )


RELATIVE_PERIOD_SQL = f"""
WITH {scoped_sql(shards="true")},
spans (span, first_suffix, last_suffix) AS (VALUES
    ('current_month', '20250101', '20250131'), ('previous_month', '20241201', '20241231'),
    ('current_quarter', '20250101', '20250331'), ('previous_quarter', '20241001', '20241231')
)
SELECT span, dataset, if(span LIKE '%month', period, quarter) AS period, {CONVERSION_COLUMNS}
FROM scoped JOIN spans ON table_suffix BETWEEN first_suffix AND last_suffix GROUP BY ALL
"""


def ad_conversion_gap(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compare monthly conversion rates of display ad users and other users with a two-proportion z-test."""
    return conversion.compute_ad_conversion_gap(read_user_summary(spark, folder, dates))


AD_CONVERSION_GAP_SQL = f"""
WITH {SCOPED},
users AS (
    SELECT dataset, period, user_pseudo_id, is_ad_user IS TRUE AS ad, bool_or(event_name = 'purchase') AS bought
    FROM known LEFT JOIN acquisitions USING (dataset, user_pseudo_id) GROUP BY ALL
),
counts AS (
    SELECT dataset, period, count(*) FILTER (ad) AS ad_users, count(*) FILTER (ad AND bought) AS ad_purchase_users,
        count(*) FILTER (NOT ad) AS other_users, count(*) FILTER (NOT ad AND bought) AS other_purchase_users,
        avg(bought::INT) AS p
    FROM users GROUP BY ALL
)
SELECT * EXCLUDE (p), ad_purchase_users / nullif(ad_users, 0) AS ad_cvr,
    other_purchase_users / nullif(other_users, 0) AS other_cvr,
    CASE WHEN p > 0 AND p < 1 THEN (ad_cvr - other_cvr) / sqrt(p * (1 - p) * (1 / ad_users + 1 / other_users)) END
        AS z_score
FROM counts
"""


def bot_filtered_conversion(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return monthly conversion rates, excluding bots such as crawlers and monitoring scripts."""
    return conversion.compute_bot_filtered_conversion(
        read_reporting_events(spark, folder, dates)
    )


BOT_FILTERED_CONVERSION_SQL = f"""
WITH {SCOPED},
bots AS (
    SELECT DISTINCT dataset, user_pseudo_id, true AS bot
    FROM known GROUP BY dataset, user_pseudo_id, event_date HAVING count(*) > 100
)
SELECT dataset, period, {USERS} FILTER (bot) AS bot_users, count(bot) AS bot_rows,
    count(bot) / count(*) AS bot_row_share,
    {USERS} FILTER (bot IS NULL) AS human_users,
    {USERS} FILTER (bot IS NULL AND event_name = 'purchase') AS human_purchase_users,
    human_purchase_users / nullif(human_users, 0) AS human_cvr
FROM scoped LEFT JOIN bots USING (dataset, user_pseudo_id) GROUP BY dataset, period
"""


def portfolio_cube(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return user counts and conversion rates by property, month and device, including all subtotals."""
    return conversion.build_portfolio_cube(read_reporting_events(spark, folder, dates))


PORTFOLIO_CUBE_SQL = f"""
WITH {SCOPED},
cells AS (
    SELECT grouping(dataset, period, category)::INT AS rollup_level, dataset, period, category, {CONVERSION_COLUMNS}
    FROM (
        SELECT * REPLACE ((dataset, user_pseudo_id) AS user_pseudo_id),
            coalesce(device.category, '(not set)') AS category
        FROM known
    )
    GROUP BY CUBE (dataset, period, category) HAVING count(*) > 0
)
SELECT rollup_level, coalesce(dataset, '(all)') AS dataset, coalesce(period, '(all)') AS period,
    coalesce(category, '(all)') AS device_category, active_users, purchase_users, cvr
FROM cells
"""


def cvr_trend_fit(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Fit a linear trend to each property's monthly conversion rate and project it to the month after `dates`."""
    return trends.fit_cvr_trend(
        conversion_rate(spark, folder, dates), month_start(dates.end, 1)
    )


CVR_TREND_FIT_SQL = f"""
WITH {SCOPED},
users AS (
    SELECT dataset, user_pseudo_id, datediff('month', DATE '2024-01-01', day) AS x, {PURCHASERS} AS y
    FROM known GROUP BY ALL
)
SELECT dataset, count(DISTINCT x) AS month_count, regr_slope(y, x) AS slope, avg(y) AS mean_cvr,
    least(1, greatest(0, regr_intercept(y, x) + 13 * regr_slope(y, x))) AS projected_cvr
FROM users GROUP BY dataset HAVING month_count >= 3
"""
