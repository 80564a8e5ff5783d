"""Streaming queries that process all available events and return a snapshot of the resulting table.

Tables are stored under `output`, so later calls with the same path process only new files. If
`output` is not set, a new scratch folder is used.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange
from staylens.plans.incremental import load_current_analyses, refresh_incrementally
from staylens.plans.runs import ReportRun
from staylens.queries.browsing import VISITS
from staylens.queries.conversion import CONVERSION_SERIES
from staylens.queries.exports import EVENT_LISTING, select_event_columns
from staylens.queries.inputs import LAST_YEAR, resolve_output_folder
from staylens.queries.shared_sql import CONVERSION_COLUMNS, MICROS_PER_HOUR, SCOPED
from staylens.runtime import new_scratch_path
from staylens.sources.warehouse import EVENT_TABLE, Warehouse
from staylens.streaming.bookings import CheckoutOutcomes, FurthestStages
from staylens.streaming.conversion import DailyConversion
from staylens.streaming.deliveries import StreamingTable, read_event_stream, replay
from staylens.streaming.events import CleanEvents, UserTable
from staylens.streaming.sessions import DailySessions


def _table(
    kind: type[StreamingTable], spark: SparkSession, output: str | None
) -> StreamingTable:
    return kind(spark, f"{resolve_output_folder(spark, output)}/live/{kind.name}")


def _catch_up_and_read(
    table: StreamingTable, folder: str, dates: DateRange
) -> DataFrame:
    warehouse = Warehouse(table.releases.spark, folder)
    table.follow(warehouse.location(EVENT_TABLE), warehouse.registry(), dates)
    return table.read()


def incremental_refresh(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR, instalments: int = 3
) -> DataFrame:
    """Replay the exports in batches in arrival order, republishing the core reports after each batch.

    Each batch is a separate run that resumes from the previous one. Returns the metrics for the final CVR report.
    """
    warehouse = Warehouse(spark, folder)
    registry = warehouse.registry()
    output = new_scratch_path(spark, "output")
    for landing_path in replay(warehouse.events(), instalments):
        run = ReportRun(read_event_stream(spark, landing_path), registry, output, dates)
        refresh_incrementally(run)
    return load_current_analyses(run).conversion


INCREMENTAL_REFRESH_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES} SELECT * EXCLUDE (change_rate, no_ads_change_rate) FROM series
"""


def stream_daily_conversion(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Return daily event, user and purchaser counts and conversion rate per property."""
    return _catch_up_and_read(_table(DailyConversion, spark, output), folder, dates)


STREAM_DAILY_CONVERSION_SQL = f"""
WITH {SCOPED} SELECT dataset, day AS report_date, count(*) AS event_count, {CONVERSION_COLUMNS} FROM scoped GROUP BY ALL
"""


def stream_dedup_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events, dropping redelivered rows and intraday duplicates."""
    table = _table(CleanEvents, spark, output)
    table.catch_up(
        read_event_stream(spark, Warehouse(spark, folder).location(EVENT_TABLE))
    )
    return select_event_columns(table.read())


STREAM_DEDUP_EVENTS_SQL = f"""
SELECT {EVENT_LISTING} FROM (SELECT DISTINCT * EXCLUDE (table_suffix, exported_at) FROM web_events)
"""


def stream_first_touch_upsert(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Return each user's first-touch channel, first and last event timestamps, event count and purchase flag."""
    return _catch_up_and_read(_table(UserTable, spark, output), folder, dates)


STREAM_FIRST_TOUCH_UPSERT_SQL = f"""
WITH {SCOPED}
SELECT dataset, user_pseudo_id, source_medium, first_timestamp, max(event_timestamp) AS last_timestamp,
    count(*) AS event_count, bool_or(event_name = 'purchase') AS has_purchase
FROM known JOIN first_touches USING (dataset, user_pseudo_id) GROUP BY ALL
"""


def stream_booking_funnel(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Count users by the furthest booking stage they reached, per property and month."""
    return _catch_up_and_read(_table(FurthestStages, spark, output), folder, dates)


STREAM_BOOKING_FUNNEL_SQL = f"""
WITH {SCOPED}
SELECT dataset, period, furthest_stage, count(*) AS user_count
FROM (
    SELECT dataset, period, user_pseudo_id, max(stage) AS furthest_stage FROM known WHERE stage IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""


def stream_session_counts(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Return daily session, purchase session and event counts and total session duration per property."""
    return _catch_up_and_read(_table(DailySessions, spark, output), folder, dates)


STREAM_SESSION_COUNTS_SQL = f"""
WITH {SCOPED}, {VISITS}
SELECT dataset, make_timestamp(start_timestamp + 9 * {MICROS_PER_HOUR})::DATE AS start_date, count(*) AS session_count,
    count(*) FILTER (has_purchase) AS purchase_sessions, sum(event_count)::BIGINT AS event_count,
    sum(end_timestamp - start_timestamp)::BIGINT AS total_micros
FROM visits GROUP BY ALL
"""


def stream_checkout_outcomes(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Classify each checkout as completed within one hour or abandoned."""
    return _catch_up_and_read(_table(CheckoutOutcomes, spark, output), folder, dates)


STREAM_CHECKOUT_OUTCOMES_SQL = f"""
WITH {SCOPED},
checkouts AS (SELECT DISTINCT dataset, user_pseudo_id, event_timestamp AS checkout_timestamp FROM known WHERE stage = 3)
SELECT dataset, user_pseudo_id, checkout_timestamp,
    min(event_timestamp) FILTER (event_timestamp - checkout_timestamp BETWEEN 0 AND {MICROS_PER_HOUR}) AS completion_timestamp,
    if(completion_timestamp IS NULL, 'abandoned', 'completed') AS outcome
FROM checkouts LEFT JOIN (SELECT * FROM known WHERE stage = 5) USING (dataset, user_pseudo_id)
GROUP BY dataset, user_pseudo_id, checkout_timestamp
"""
