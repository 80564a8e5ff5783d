"""Report jobs that publish their output and return the main result, read back from storage.

Each job writes under `output`, or to a new temporary folder if none is given.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain
from staylens.operators.funnel import STAGE_COUNTS
from staylens.operators.scope import get_entries_by_name, join_enabled_entries
from staylens.plans import backfill, delivery, properties, refresh
from staylens.plans.runs import DEFAULT_COMMAND, ReportRun, get_command_grain
from staylens.queries.browsing import PAGE_COUNTS
from staylens.queries.conversion import CONVERSION_SERIES
from staylens.queries.exports import (
    CHECKED_LINES,
    CLAIMED_LINES,
    NEWEST_EXPORTS,
    PENDING_DAYS,
)
from staylens.queries.funnel import FUNNEL
from staylens.queries.inputs import AS_OF, LAST_YEAR, resolve_output_folder
from staylens.queries.reports import (
    CVR_ROWS,
    FUNNEL_CELLS,
    REPORT_COMPARISON_SQL,
    REPORT_CVR_SQL,
)
from staylens.queries.shared_sql import (
    CONVERSION_COLUMNS,
    PURCHASERS,
    SCOPED,
    USERS,
    percent_sql,
    scoped_sql,
)
from staylens.runtime import run_concurrently, stored
from staylens.sources.event_store import EventStore
from staylens.sources.registry import load_registry
from staylens.sources.warehouse import Warehouse

# Default properties for partial refreshes.
WATCHED_NAMES = (
    "Quillmoor Huts & Spa",
    "雲綴りの宿 Velmora",
    "Hollowmarl Domes",
    "Galdrift Marina",
    "amberfell lodge",
)
MAIN_DATASET = "site_101"
# Default dates of the two scheduled runs to compare.
QUARTER_STARTS = (date(2024, 10, 1), date(2025, 1, 1))


def _build_report_run(
    spark: SparkSession,
    folder: str,
    output: str | None,
    dates: DateRange,
    grain: Grain = Grain.MONTH,
) -> ReportRun:
    warehouse = Warehouse(spark, folder)
    return ReportRun(
        warehouse.events(),
        warehouse.registry(),
        resolve_output_folder(spark, output),
        dates,
        grain,
    )


def monthly_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    command: str = DEFAULT_COMMAND,
    output: str | None = None,
) -> DataFrame:
    """Publish the eight standard reports for the last twelve months, and return the CVR report."""
    run = _build_report_run(
        spark, folder, output, DateRange.trailing(as_of), get_command_grain(command)
    )
    return refresh.refresh_reports(run).read("cvr")


MONTHLY_REFRESH_SQL = REPORT_CVR_SQL


def quarterly_refresh(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Publish the eight standard reports by quarter, alongside the monthly ones, and return the CVR report."""
    return refresh.refresh_reports(
        _build_report_run(
            spark, folder, output, DateRange.trailing(as_of), Grain.QUARTER
        )
    ).read("cvr")


QUARTERLY_REFRESH_SQL = (
    f"WITH {scoped_sql(period='quarter')}, {CONVERSION_SERIES} {CVR_ROWS}"
)


def _refresh_and_read_stage_counts(
    spark: SparkSession, folder: str, output: str, as_of: date
) -> DataFrame:
    """Run the scheduled refresh at both grains and materialize the stage counts from the latest funnel reports."""

    def refresh_and_read_funnel(grain: Grain) -> DataFrame:
        published = refresh.refresh_reports(
            _build_report_run(spark, folder, output, DateRange.trailing(as_of), grain)
        )
        return (
            published.releases.latest("funnel")
            if published.releases.ids()
            else published.read("funnel")
        )

    monthly_df, quarterly_df = run_concurrently(spark, refresh_and_read_funnel, Grain)
    count_cols = (
        F.col(f"cell_{index}").try_cast("long").alias(name)
        for index, name in enumerate(STAGE_COUNTS, 1)
    )
    counts_df = monthly_df.union(quarterly_df).filter("row_kind = 'counts'")
    return stored(
        counts_df.select("ordinal", "period", F.struct(*count_cols).alias("counts")),
        "funnel-counts",
    )


def publish_current_reports(
    spark: SparkSession,
    folder: str,
    run_days: tuple[date, date] = QUARTER_STARTS,
    output: str | None = None,
) -> DataFrame:
    """Publish both grains to the same folder for two run dates, and return the diff of the funnel reports."""
    output = resolve_output_folder(spark, output)
    before_df, after_df = (
        _refresh_and_read_stage_counts(spark, folder, output, day) for day in run_days
    )
    revision = (
        F.when(F.col("counts").isNull(), "removed")
        .when(F.col("earlier").isNull(), "added")
        .when(F.col("counts") != F.col("earlier"), "changed")
        .otherwise("kept")
    )
    joined_df = after_df.join(
        before_df.withColumnRenamed("counts", "earlier"), ["ordinal", "period"], "full"
    )
    return joined_df.select("ordinal", "period", revision.alias("revision"), "counts.*")


def _stage_counts_sql(first: str, last: str) -> str:
    shard_filter = f"table_suffix BETWEEN '{first}' AND '{last}'"
    counts_sql = f"SELECT ordinal, period, [{', '.join(STAGE_COUNTS)}] AS counts FROM funnel JOIN entries USING (dataset)"
    return " UNION ALL ".join(
        f"(WITH {scoped_sql(shards=shard_filter, period=grain)}, {FUNNEL} {counts_sql})"
        for grain in Grain
    )


PUBLISH_CURRENT_REPORTS_SQL = f"""
SELECT ordinal, period,
    CASE WHEN later.counts IS NULL THEN 'removed' WHEN earlier.counts IS NULL THEN 'added'
        WHEN later.counts <> earlier.counts THEN 'changed' ELSE 'kept' END AS revision,
    {", ".join(f"later.counts[{index}] AS {name}" for index, name in enumerate(STAGE_COUNTS, 1))}
FROM ({_stage_counts_sql("20231001", "20241001")}) AS earlier
FULL JOIN ({_stage_counts_sql("20240101", "20250101")}) AS later USING (ordinal, period)
"""


def load_and_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = PENDING_DAYS.end,
    output: str | None = None,
) -> DataFrame:
    """Load raw lines and re-exports into one store, publish the reports from it, and return row counts by origin."""
    warehouse = Warehouse(spark, folder)
    run = _build_report_run(spark, folder, output, DateRange.trailing(as_of))
    store = EventStore(spark, f"{run.output}/all_events", partition_by=["dataset"])
    cvr_df = delivery.load_and_refresh(
        run, store, warehouse.export_lines(), warehouse.restated_events()
    ).read("cvr")
    origin_counts_df = join_enabled_entries(
        delivery.count_rows_by_origin(run, store), run.registry
    )
    return origin_counts_df.join(cvr_df, ["ordinal", "period"]).select(
        "ordinal",
        "period",
        "kept_rows",
        "loaded_rows",
        "restated_rows",
        "active_users",
        "purchase_users",
    )


LOAD_AND_REFRESH_SQL = f"""
WITH {CLAIMED_LINES}, {CHECKED_LINES}, {NEWEST_EXPORTS},
before_merge AS (
    SELECT *, 'kept' AS origin FROM web_events
    UNION ALL BY NAME
    SELECT dataset, table_suffix, event_date, event_name, user_pseudo_id, 'loaded' AS origin
    FROM decoded JOIN statuses USING (line_id) JOIN export_lines USING (line_id) WHERE status = 'loaded'
),
store AS (
    SELECT * FROM before_merge ANTI JOIN newest USING (dataset, table_suffix)
    UNION ALL BY NAME SELECT *, 'restated' AS origin FROM newest
),
{scoped_sql(events="store", shards="table_suffix BETWEEN '20240210' AND '20250210'")}
SELECT ordinal, period, count(*) FILTER (origin = 'kept') AS kept_rows,
    count(*) FILTER (origin = 'loaded') AS loaded_rows, count(*) FILTER (origin = 'restated') AS restated_rows,
    {USERS} AS active_users, {PURCHASERS} AS purchase_users
FROM scoped JOIN entries USING (dataset) GROUP BY ALL
"""


def comparison_refresh(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    grain: Grain = Grain.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish the comparison reports, and return the ranked summary."""
    return refresh.refresh_comparison(
        _build_report_run(spark, folder, output, dates, grain)
    ).read("summary")


COMPARISON_REFRESH_SQL = REPORT_COMPARISON_SQL


def report_trends(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish and return each property's latest conversion rate, performance tier and trend direction."""
    return refresh.refresh_trends(_build_report_run(spark, folder, output, dates)).read(
        "trends"
    )


REPORT_TRENDS_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES}
SELECT ordinal, dataset_name, latest_period, {percent_sql("latest_cvr")} AS latest_cvr, performance_rank,
    {percent_sql("change_rate - 1", "")} AS change_rate_percentage, sign(change_rate - 1)::INT AS direction
FROM latest JOIN entries USING (dataset)
"""


def write_per_property(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish a CVR and a funnel report for each property, and return them joined by property and period."""
    published = properties.write_per_property(
        _build_report_run(spark, folder, output, dates)
    )
    return published.read("cvr").join(
        published.read("funnel"), ["ordinal", "period"], "left"
    )


WRITE_PER_PROPERTY_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES}, {FUNNEL},
cells AS (SELECT dataset, period, {FUNNEL_CELLS} FROM funnel)
SELECT ordinal, period, active_users, purchase_users, {percent_sql("cvr")} AS cvr, cells.* EXCLUDE (dataset, period)
FROM conversion JOIN entries USING (dataset) LEFT JOIN cells USING (dataset, period)
"""


def named_properties_refresh(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = WATCHED_NAMES,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Refresh the standard reports for the named properties only, and return their conversion metrics."""
    cvr_df = properties.refresh_named_properties(
        _build_report_run(spark, folder, output, dates), names
    ).read("cvr")
    cvr = F.try_divide("purchase_users", "active_users").alias("cvr")
    selected_df = get_entries_by_name(cvr_df, names)
    return selected_df.select(
        "ordinal", "dataset_name", "period", "active_users", "purchase_users", cvr
    )


NAMED_PROPERTIES_REFRESH_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES}
SELECT ordinal, dataset_name, period, active_users, purchase_users, cvr
FROM conversion JOIN entries USING (dataset) WHERE dataset_name IN {WATCHED_NAMES}
"""


def single_property_refresh(
    spark: SparkSession,
    folder: str,
    dataset: str = MAIN_DATASET,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish the detailed reports for one dataset, without a registry, and return its key monthly metrics."""
    registry = load_registry(spark, dataset=dataset)
    run = ReportRun(
        Warehouse(spark, folder).events(),
        registry,
        resolve_output_folder(spark, output),
        dates,
    )
    published = refresh.refresh_site_reports(run)
    top_page_df = (
        published.read("top_pages")
        .filter("page_rank = 1")
        .select("period", "page_path", "page_views")
    )
    return (
        published.read("cvr")
        .join(top_page_df, "period", "left")
        .selectExpr(
            "dataset_name",
            "period",
            "active_users",
            "purchase_users",
            "try_divide(purchase_users, active_users) AS cvr",
            "page_path AS top_page_path",
            "page_views AS top_page_views",
        )
    )


SINGLE_PROPERTY_REFRESH_SQL = f"""
WITH {scoped_sql(datasets=f"dataset = '{MAIN_DATASET}'")}, {CONVERSION_SERIES}, {PAGE_COUNTS}
SELECT 'Default' AS dataset_name, period, active_users, purchase_users, cvr,
    page_path AS top_page_path, page_views AS top_page_views
FROM conversion LEFT JOIN page_counts USING (dataset, period)
QUALIFY row_number() OVER (PARTITION BY period ORDER BY page_views DESC, page_path) = 1
"""


def scheduled_run_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill every run request using its own date range and grain, and return the stored results."""
    warehouse = Warehouse(spark, folder)
    output_folder = resolve_output_folder(spark, output)
    releases = backfill.backfill(
        warehouse.events(),
        warehouse.registry(),
        warehouse.run_requests(),
        output_folder,
    )
    return releases.current("results", backfill.REQUEST_KEY)


SCHEDULED_RUN_BACKFILL_SQL = f"""
WITH {scoped_sql(shards="true")},
requests AS (
    SELECT request_id, run_command, as_of AS range_end,
        (date_trunc('month', as_of) - to_months(coalesce(months_back, 12)))::DATE + (day(as_of) - 1)::INT AS range_start
    FROM run_requests
    WHERE coalesce(run_command, '') IN ('', 'monthly', 'quarterly', 'all') AND coalesce(months_back, 12) >= 0
)
SELECT request_id, range_start, range_end, dataset, if(run_command = 'quarterly', quarter, period) AS period,
    {CONVERSION_COLUMNS}
FROM scoped JOIN requests ON table_suffix BETWEEN strftime(range_start, '%Y%m%d') AND strftime(range_end, '%Y%m%d')
GROUP BY ALL
"""
