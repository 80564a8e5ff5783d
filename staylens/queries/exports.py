"""Queries that read, ingest and flatten event exports and property configs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.dates import DateRange
from staylens.functions.params import param_count
from staylens.operators import parameters
from staylens.operators.census import build_user_summary
from staylens.operators.conversion import conversion_rate
from staylens.operators.scope import filter_reporting_events, filter_single_shard
from staylens.operators.shards import (
    filter_daily_and_intraday_shards,
    union_exports,
    with_intraday_fallback,
)
from staylens.plans import loading
from staylens.queries.inputs import (
    LAST_YEAR,
    read_reporting_events,
    resolve_output_folder,
    read_registry,
)
from staylens.queries.shared_sql import (
    CONVERSION_COLUMNS,
    IS_ENABLED,
    PURCHASERS,
    SCOPED,
    USERS,
    param_sql,
    is_valid_date_sql,
    scoped_sql,
)
from staylens.runtime import new_scratch_path, stored
from staylens.sources.event_store import EventStore
from staylens.sources.exports import write_export_folders
from staylens.sources.registry import load_registries
from staylens.sources.warehouse import Warehouse

INSPECTED_DAY = date(2024, 8, 17)
PENDING_DAYS = DateRange(date(2025, 1, 30), date(2025, 2, 10))

EVENT_LISTING = """
    dataset, event_date, event_timestamp, event_name, user_pseudo_id,
    coalesce(len(event_params), 0)::INT AS param_count"""

CLAIMED_LINES = """
lines AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END::JSON AS event,
        event ->> 'event_name' AS event_name, event ->> 'user_pseudo_id' AS user_pseudo_id
    FROM export_lines
),
claims AS (
    SELECT line_id, ordinal, dataset_name, substr(shard_name, length(table_prefix) + 1) AS table_suffix
    FROM export_lines JOIN property_registry USING (dataset) WHERE enabled AND starts_with(shard_name, table_prefix)
)"""

CHECKED_LINES = f"""
first_claims AS (SELECT line_id, arg_min(table_suffix, ordinal) AS table_suffix FROM claims GROUP BY ALL),
decoded AS (
    SELECT line_id, event, table_suffix, event ->> 'event_date' AS event_date,
        try_cast(regexp_extract(event ->> 'event_timestamp', '^-?[0-9]+$') AS BIGINT) AS event_timestamp,
        event_name, user_pseudo_id, coalesce(json_array_length(event, '$.event_params'), 0)::INT AS param_count,
        list_sum(list_transform(
            event ->> '$.event_params[*].value.int_value',
            lambda text: try_cast(regexp_extract(text, '^-?[0-9]+$') AS BIGINT)
        ))::BIGINT AS int_total,
        event ->> '$.geo.city' AS city
    FROM lines LEFT JOIN first_claims USING (line_id)
),
statuses AS (
    SELECT line_id, CASE
        WHEN table_suffix IS NULL THEN 'skipped'
        WHEN event IS NULL THEN 'bad_json'
        WHEN event_name IS NULL OR event_timestamp IS NULL THEN 'missing_field'
        WHEN NOT {is_valid_date_sql("event_date")} THEN 'bad_date'
        ELSE 'loaded' END AS status
    FROM decoded
)"""

NEWEST_EXPORTS = """
newest AS (
    SELECT * FROM restated_events QUALIFY exported_at = max(exported_at) OVER (PARTITION BY dataset, table_suffix)
)"""


def select_event_columns(events: DataFrame) -> DataFrame:
    """Select the identifying columns and parameter count of each event, for inspection."""
    return events.select(
        "dataset",
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        param_count().alias("param_count"),
    )


def scan_single_day(
    spark: SparkSession, folder: str, day: date = INSPECTED_DAY
) -> DataFrame:
    """Return the events in one daily shard of every enabled property, for inspection."""
    warehouse = Warehouse(spark, folder)
    return select_event_columns(
        filter_single_shard(warehouse.events(), warehouse.registry(), day)
    )


SCAN_SINGLE_DAY_SQL = f"SELECT {EVENT_LISTING} FROM web_events WHERE table_suffix = '20240817' AND {IS_ENABLED}"


def scan_event_shards(
    spark: SparkSession, folder: str, dates: DateRange = PENDING_DAYS
) -> DataFrame:
    """Write the raw lines to export folders, then aggregate those files by property and daily shard."""
    warehouse = Warehouse(spark, folder)
    export_root = new_scratch_path(spark, "exports")
    write_export_folders(warehouse.export_lines(), export_root)
    return loading.compute_export_folder_totals(
        export_root, warehouse.registry(), dates
    )


SCAN_EVENT_SHARDS_SQL = f"""
WITH {CLAIMED_LINES}
SELECT ordinal, dataset_name, table_suffix, count(*) AS event_count,
    {USERS} AS active_users, {PURCHASERS} AS purchase_users
FROM lines JOIN claims USING (line_id)
WHERE event IS NOT NULL AND table_suffix BETWEEN '20250130' AND '20250210' GROUP BY ALL
"""


def ingest_export_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw lines into the event store and return each line's ingestion status."""
    warehouse = Warehouse(spark, folder)
    store = EventStore(spark, f"{resolve_output_folder(spark, output)}/event_store")
    loading.ingest_lines(store, warehouse.export_lines(), warehouse.registry())
    int_total = F.expr(
        "aggregate(array_compact(event_params.value.int_value), CAST(NULL AS decimal(38, 0)),"
        " (total, number) -> coalesce(total, 0) + number)"
    )
    return loading.get_line_statuses(store).select(
        "line_id",
        "status",
        "table_suffix",
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.when(F.col("status") == "loaded", param_count()).alias("param_count"),
        int_total.try_cast("bigint").alias("int_total"),
        "geo.city",
    )


INGEST_EXPORT_FILES_SQL = f"""
WITH {CLAIMED_LINES}, {CHECKED_LINES}
SELECT statuses.*, decoded.* EXCLUDE (line_id, event)
FROM statuses LEFT JOIN decoded ON decoded.line_id = if(status = 'loaded', statuses.line_id, NULL)
"""


def provisional_conversion(
    spark: SparkSession, folder: str, as_of: date = PENDING_DAYS.end
) -> DataFrame:
    """Return provisional monthly conversion rates from stored events, pending export lines and intraday shards."""
    warehouse = Warehouse(spark, folder)
    registry = warehouse.registry()
    dates = DateRange.trailing(as_of)
    columns = ["dataset", "table_suffix", "event_date", "event_name", "user_pseudo_id"]
    pending = stored(
        loading.get_loadable_events(warehouse.export_lines(), registry).select(
            *columns
        ),
        "pending-events",
    )
    exports = filter_daily_and_intraday_shards(
        union_exports(warehouse.events(), pending), dates
    )
    return conversion_rate(
        build_user_summary(
            filter_reporting_events(with_intraday_fallback(exports), registry, dates)
        )
    )


PROVISIONAL_CONVERSION_SQL = f"""
WITH {CLAIMED_LINES}, {CHECKED_LINES},
exports AS (
    SELECT * FROM web_events
    UNION ALL BY NAME
    SELECT dataset, table_suffix, event_date, event_name, user_pseudo_id
    FROM decoded JOIN statuses USING (line_id) JOIN export_lines USING (line_id) WHERE status = 'loaded'
),
best AS (
    SELECT * REPLACE (regexp_replace(table_suffix, '^intraday_', '') AS table_suffix) FROM exports AS shard
    QUALIFY 1 = rank() OVER (
        PARTITION BY dataset, regexp_replace(shard.table_suffix, '^intraday_', '') ORDER BY length(shard.table_suffix)
    )
),
{scoped_sql(events="best", shards="table_suffix BETWEEN '20240210' AND '20250210'")}
SELECT dataset, period, {CONVERSION_COLUMNS} FROM scoped GROUP BY ALL
"""


def merge_restated_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the restated shards into a stored copy of the events and return totals per shard."""
    warehouse = Warehouse(spark, folder)
    store = EventStore(
        spark,
        f"{resolve_output_folder(spark, output)}/event_history",
        partition_by=["dataset"],
    )
    if not store.releases.ids():
        store.seed(warehouse.events())
    loading.merge_restated_shards(store, warehouse.restated_events())
    return loading.summarize_shards(store)


MERGE_RESTATED_SHARDS_SQL = f"""
WITH {NEWEST_EXPORTS},
merged AS (
    SELECT *, 'kept' AS outcome FROM web_events ANTI JOIN newest USING (dataset, table_suffix)
    UNION ALL SELECT *, 'replaced' FROM newest SEMI JOIN web_events USING (dataset, table_suffix)
    UNION ALL SELECT *, 'added' FROM newest ANTI JOIN web_events USING (dataset, table_suffix)
)
SELECT dataset, table_suffix, outcome, count(*) AS event_count, {USERS} AS active_users, {PURCHASERS} AS purchase_users,
    max(event_timestamp) AS last_timestamp
FROM merged GROUP BY ALL
"""


def property_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered property entries from each deployment's config. Invalid configs are logged."""
    return load_registries(Warehouse(spark, folder).registry_configs())


PROPERTY_DIMENSION_SQL = """
WITH lists AS (
    SELECT config_id, CASE WHEN json_valid(datasets_json) THEN datasets_json::JSON -> '$[*]' END AS entries
    FROM registry_configs
),
listed AS (
    SELECT config_id, generate_subscripts(entries, 1) - 1 AS ordinal, unnest(entries) AS entry
    FROM lists WHERE list_bool_and(list_transform(entries, lambda entry: json_type(entry) = 'OBJECT'))
)
SELECT config_id, ordinal::BIGINT AS ordinal, entry ->> 'name' AS dataset_name, entry ->> 'dataset' AS dataset,
    entry ->> 'tablePrefix' AS table_prefix, entry ->> 'description' AS dataset_description,
    coalesce((entry -> 'enabled')::TEXT = 'true', false) AS enabled
FROM listed
UNION ALL
SELECT config_id, 0, 'Default', single_dataset, coalesce(nullif(single_prefix, ''), 'events_'), 'Default dataset', true
FROM registry_configs WHERE coalesce(datasets_json, '') = '' AND single_dataset <> ''
"""


def extract_event_params(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Flatten events into a wide table with their property and one column per analysed parameter."""
    return parameters.extract_event_params(
        read_reporting_events(spark, folder, dates), read_registry(spark, folder)
    )


EXTRACT_EVENT_PARAMS_SQL = f"""
WITH {SCOPED}
SELECT ordinal, dataset_name, period AS month_period, quarter AS quarter_period,
    event_timestamp, event_name, user_pseudo_id,
    source, medium, {param_sql("age")} AS age, {param_sql("gender")} AS gender, page_location,
    geo.city, device.category AS device_category
FROM scoped JOIN entries USING (dataset)
"""


def explode_event_params(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Explode event parameters into a long table with one row per parameter."""
    return parameters.explode_event_params(read_reporting_events(spark, folder, dates))


EXPLODE_EVENT_PARAMS_SQL = f"""
WITH {SCOPED}
SELECT dataset, event_timestamp, event_name, user_pseudo_id, (place - 1)::INT AS param_index, entry.key AS param_key,
    entry.value.string_value, entry.value.int_value, entry.value.double_value
FROM (SELECT *, unnest(event_params) AS entry, generate_subscripts(event_params, 1) AS place FROM scoped)
"""
