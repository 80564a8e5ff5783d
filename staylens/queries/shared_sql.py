"""SQL fragments shared by the DuckDB queries, written with standard window functions and joins."""

IN_RANGE = "table_suffix BETWEEN '20240124' AND '20250124'"
IS_ENABLED = "dataset IN (SELECT dataset FROM property_registry WHERE enabled)"
USERS = "count(DISTINCT user_pseudo_id)"
PURCHASERS = "count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase')"
CONVERSION_COLUMNS = f"""
    {USERS} AS active_users, {PURCHASERS} AS purchase_users, {PURCHASERS} / nullif({USERS}, 0) AS cvr"""
BY_USER = "PARTITION BY dataset, user_pseudo_id"
MICROS_PER_HOUR = 3_600_000_000


def param_sql(key: str, field: str = "string_value") -> str:
    return (
        f"list_filter(event_params, lambda entry: entry.key = '{key}')[1].value.{field}"
    )


def is_valid_date_sql(column: str) -> str:
    return (
        f"coalesce(regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001'"
        f" AND try_strptime({column}, '%Y%m%d') IS NOT NULL, false)"
    )


def stage_sql(column: str) -> str:
    return f"""CASE
        WHEN {column} IN ('first_visit', 'first_open') THEN 1
        WHEN {column} IN ('プラン選択', 'view_item') THEN 2
        WHEN {column} IN ('予約内容入力', 'begin_checkout') THEN 3
        WHEN {column} IN ('個人情報入力', 'add_payment_info') THEN 4
        WHEN {column} IN ('予約完了', 'purchase') THEN 5
    END"""


def percent_sql(ratio: str, default: str = "0.00%") -> str:
    """Build SQL to format a ratio as a percentage. `printf` rounds half to even, so ties are shifted away from zero."""
    percent = f"(({ratio})::DOUBLE * 100)"
    adjusted_percent = f"{percent} + CASE WHEN abs({percent} * 8) % 2 = 1 THEN sign({percent}) * 0.001 ELSE 0 END"
    return f"coalesce(printf('%.2f%%', {adjusted_percent}), '{default}')"


def scoped_sql(
    datasets: str = IS_ENABLED,
    shards: str = IN_RANGE,
    period: str = "month",
    events: str = "web_events",
) -> str:
    """Build the CTEs that filter events to a run's scope and derive their user and page attributes."""
    return f"""
entries AS (SELECT * FROM property_registry WHERE enabled),
scoped AS (
    SELECT *,
        try_strptime(event_date, '%Y%m%d')::DATE AS day,
        strftime(day, '%Y-%m') AS month,
        strftime(day, '%Y') || '-Q' || quarter(day) AS quarter,
        {period} AS period,
        {stage_sql("event_name")} AS stage,
        {param_sql("source")} AS source,
        {param_sql("medium")} AS medium,
        {param_sql("page_location")} AS page_location,
        CASE WHEN event_name = 'page_view' AND (page_location LIKE 'http://%' OR page_location LIKE 'https://%')
            THEN regexp_extract(page_location, '^https?://[^/?#]*([^?#]*)', 1) END AS page_path
    FROM {events}
    WHERE {datasets} AND {shards} AND {is_valid_date_sql("event_date")}
),
known AS (SELECT * FROM scoped WHERE user_pseudo_id IS NOT NULL),
acquisitions AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS acquired_timestamp, medium AS first_medium,
        coalesce(medium LIKE '%cpm%', false) AS is_ad_user
    FROM known WHERE stage = 1
    QUALIFY row_number() OVER ({BY_USER} ORDER BY event_timestamp, medium NULLS FIRST) = 1
),
first_touches AS (
    SELECT dataset, user_pseudo_id, event_timestamp AS first_timestamp,
        coalesce(source, traffic_source.source) AS first_source,
        coalesce(medium, traffic_source.medium) AS first_medium,
        coalesce(first_source, '(direct)') || ' / ' || coalesce(first_medium, '(none)') AS source_medium
    FROM known
    QUALIFY 1 = row_number() OVER (
        {BY_USER} ORDER BY event_timestamp, first_source NULLS FIRST, first_medium NULLS FIRST
    )
),
first_purchases AS (
    SELECT dataset, user_pseudo_id, min(event_timestamp) AS bought_at
    FROM known WHERE event_name = 'purchase' GROUP BY ALL
)"""


SCOPED = scoped_sql()
