"""Data quality checks for the registry, exports and tags."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange
from staylens.operators import audits, parameters, shards
from staylens.operators.scope import filter_reporting_events
from staylens.queries.audience import AUDIENCE
from staylens.queries.channels import TRAFFIC
from staylens.queries.conversion import CONVERSION_SERIES
from staylens.queries.exports import NEWEST_EXPORTS
from staylens.queries.funnel import FUNNEL
from staylens.queries.inputs import LAST_YEAR, read_reporting_events, read_registry
from staylens.queries.shared_sql import (
    CONVERSION_COLUMNS,
    MICROS_PER_HOUR,
    IN_RANGE,
    IS_ENABLED,
    SCOPED,
    USERS,
    is_valid_date_sql,
    scoped_sql,
)
from staylens.queries.users import CALENDAR
from staylens.rules import Stage
from staylens.sources.warehouse import Warehouse


def source_audit(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Check each registry entry and its exports for missing or invalid data."""
    warehouse = Warehouse(spark, folder)
    return audits.source_audit(warehouse.events(), warehouse.registry(), dates)


SOURCE_AUDIT_SQL = f"""
WITH exports AS (
    SELECT *, list_transform(event_params, lambda entry: entry.key) AS keys FROM web_events WHERE {IN_RANGE}
)
SELECT ordinal, dataset_name, enabled IS TRUE AS enabled,
    (3 - list_count([nullif(dataset_name, ''), nullif(dataset, ''), nullif(table_prefix, '')]))::INT AS missing_fields,
    dataset_name <> '' IS TRUE AND count(*) OVER (PARTITION BY dataset_name) > 1 AS duplicate_name,
    count(DISTINCT table_suffix) AS shard_count, count(table_suffix) AS event_count,
    count(table_suffix) FILTER (NOT {is_valid_date_sql("event_date")}) AS bad_date_rows,
    count(table_suffix) FILTER (user_pseudo_id IS NULL) AS null_user_rows,
    count(*) FILTER (list_unique(keys) < list_count(keys)) AS repeated_key_rows
FROM property_registry LEFT JOIN exports USING (dataset) GROUP BY ordinal, dataset_name, dataset, table_prefix, enabled
"""


def result_audit(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Check which of the four analyses have results for each property and month before publishing."""
    return audits.audit_results(
        read_reporting_events(spark, folder, dates), read_registry(spark, folder), dates
    )


RESULT_AUDIT_SQL = f"""
WITH {SCOPED}, {CALENDAR}, {CONVERSION_SERIES}, {FUNNEL}, {TRAFFIC}, {AUDIENCE},
expected AS (SELECT DISTINCT ordinal, dataset AS site, strftime(report_date, '%Y-%m') AS month FROM entries, calendar),
flags AS (
    SELECT ordinal, month AS period,
        EXISTS (FROM conversion WHERE dataset = site AND period = month) AS has_cvr,
        EXISTS (FROM funnel WHERE dataset = site AND period = month) AS has_funnel,
        EXISTS (FROM traffic WHERE dataset = site AND period = month) AS has_traffic,
        EXISTS (FROM audience WHERE dataset = site AND period = month AND demographic_type <> 'city') AS has_audience
    FROM expected
)
SELECT *, has_cvr AND has_funnel AND has_traffic AND has_audience AS is_complete FROM flags
"""


def missing_shard_gaps(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Find the ranges of consecutive days for which a property's export is missing."""
    warehouse = Warehouse(spark, folder)
    return audits.find_missing_shard_ranges(
        warehouse.events(), warehouse.registry(), dates
    )


MISSING_SHARD_GAPS_SQL = f"""
WITH {CALENDAR},
expected AS (
    SELECT DISTINCT dataset, report_date, strftime(report_date, '%Y%m%d') AS table_suffix
    FROM property_registry, calendar WHERE enabled AND dataset IS NOT NULL
),
missing AS (
    SELECT *, report_date - row_number() OVER (PARTITION BY dataset ORDER BY report_date)::INT AS run
    FROM expected ANTI JOIN web_events USING (dataset, table_suffix)
)
SELECT dataset, min(report_date) AS gap_start, max(report_date) AS gap_end, count(*)::INT AS missing_days
FROM missing GROUP BY dataset, run
"""


def export_lag(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute monthly arrival lag statistics for each property's daily exports."""
    warehouse = Warehouse(spark, folder)
    return audits.compute_export_lag(warehouse.events(), warehouse.registry(), dates)


EXPORT_LAG_SQL = f"""
WITH exports AS (
    SELECT *, min(exported_at) OVER (PARTITION BY dataset, table_suffix) AS arrived_at
    FROM web_events WHERE {IS_ENABLED} AND {IN_RANGE} AND {is_valid_date_sql("table_suffix")}
),
shards AS (
    SELECT dataset, strptime(table_suffix, '%Y%m%d') AS day,
        (epoch_us(arrived_at) - epoch_us(strptime(table_suffix, '%Y%m%d')) - 15 * {MICROS_PER_HOUR}) / {MICROS_PER_HOUR} AS delay,
        count(*) FILTER (exported_at > arrived_at) AS stragglers,
        count(*) FILTER ({is_valid_date_sql("event_date")} AND event_date < table_suffix) AS late
    FROM exports GROUP BY ALL
)
SELECT dataset, strftime(day, '%Y-%m') AS period, count(*) AS shard_count,
    count(*) FILTER (delay > 48) AS overdue_shards,
    median(delay) AS median_delay_hours, max(delay) AS max_delay_hours,
    sum(stragglers)::BIGINT AS straggler_rows, sum(late)::BIGINT AS late_rows
FROM shards GROUP BY ALL
"""


def late_data_restatement(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Measure how late-arriving data changed each month's metrics after they were first reported."""
    return audits.compute_late_data_impact(read_reporting_events(spark, folder, dates))


LATE_DATA_RESTATEMENT_SQL = f"""
WITH {SCOPED}
SELECT dataset, period, {USERS} FILTER (in_time) AS reported_users,
    {USERS} FILTER (in_time AND event_name = 'purchase') AS reported_purchase_users,
    reported_purchase_users / nullif(reported_users, 0) AS reported_cvr,
    {CONVERSION_COLUMNS}, count(*) FILTER (NOT in_time) AS late_rows
FROM (SELECT *, epoch_us(exported_at) <= epoch_us(date_trunc('month', day) + INTERVAL 1 MONTH) AS in_time FROM scoped)
GROUP BY dataset, period
"""


def restatement_impact(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Compute how each month's metrics would change if the re-exported shards were merged."""
    warehouse = Warehouse(spark, folder)
    versions = shards.build_merge_versions(
        warehouse.events(), warehouse.restated_events()
    )
    return shards.compute_restatement_impact(
        filter_reporting_events(versions, warehouse.registry(), dates)
    )


RESTATEMENT_IMPACT_SQL = f"""
WITH {NEWEST_EXPORTS},
versions AS (
    SELECT *, 'kept' AS fate FROM web_events ANTI JOIN newest USING (dataset, table_suffix)
    UNION ALL SELECT *, 'removed' FROM web_events SEMI JOIN newest USING (dataset, table_suffix)
    UNION ALL SELECT *, 'added' FROM newest
),
{scoped_sql(events="versions")}
SELECT dataset, period,
    {USERS} FILTER (fate <> 'added') AS active_users_before,
    {USERS} FILTER (fate <> 'added' AND event_name = 'purchase') AS purchase_users_before,
    {USERS} FILTER (fate <> 'removed') AS active_users_after,
    {USERS} FILTER (fate <> 'removed' AND event_name = 'purchase') AS purchase_users_after,
    purchase_users_before / nullif(active_users_before, 0) AS cvr_before,
    purchase_users_after / nullif(active_users_after, 0) AS cvr_after
FROM scoped GROUP BY dataset, period HAVING bool_or(fate <> 'kept')
"""


def tag_outages(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Detect date ranges with traffic but no events for a booking stage, or no event parameters at all."""
    return audits.detect_tag_outages(read_reporting_events(spark, folder, dates))


TAG_OUTAGES_SQL = f"""
WITH {SCOPED},
days AS (
    SELECT dataset, tag, day, {USERS} AS users,
        {USERS} FILTER (if(tag = 0, len(event_params) > 0, stage = tag)) AS senders
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS tag FROM known) GROUP BY ALL
),
marked AS (
    SELECT *, sum(senders) OVER whole / sum(users) OVER whole AS usual_rate,
        6 * (1 + count(*) FILTER (senders > 0) OVER whole) AS tested,
        max(day) FILTER (senders > 0) OVER (PARTITION BY dataset, tag ORDER BY day) AS last_heard
    FROM days WINDOW whole AS (PARTITION BY dataset, tag)
)
SELECT dataset, {["parameters", *(stage.label for stage in Stage)]}[tag + 1] AS tag,
    min(day) AS first_day, max(day) AS last_day, count(*) AS silent_days, sum(users) * usual_rate AS expected_users,
    tested * pow(1 - usual_rate, sum(users)) AS false_alarms, if(false_alarms <= 1e-4, 'outage', 'suspect') AS verdict
FROM marked WHERE senders = 0 GROUP BY dataset, marked.tag, usual_rate, tested, last_heard HAVING false_alarms <= 1e-2
"""


def event_name_audit(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """List each property's event names and flag misspellings that the funnel does not match."""
    return audits.audit_event_names(read_reporting_events(spark, folder, dates))


def event_param_catalog(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """List event parameters by property and event name, with their frequency and value types."""
    return parameters.build_event_param_catalog(
        read_reporting_events(spark, folder, dates)
    )


EVENT_PARAM_CATALOG_SQL = f"""
WITH {SCOPED},
numbered AS (
    SELECT *, row_number() OVER () AS event_no, count(*) OVER (PARTITION BY dataset, event_name) AS total FROM scoped
)
SELECT dataset, event_name, entry.key AS param_key, count(*) AS entry_count, count(DISTINCT event_no) AS event_count,
    count(DISTINCT event_no) / max(total) AS coverage, count(entry.value.string_value) AS string_entries,
    count(entry.value.int_value) AS int_entries, count(entry.value.double_value) AS double_entries,
    count(DISTINCT entry.value.string_value) AS distinct_strings
FROM (SELECT *, unnest(event_params) AS entry FROM numbered) WHERE entry.key IS NOT NULL GROUP BY ALL
"""
