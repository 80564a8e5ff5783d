"""Queries for individual reports, formatted for display."""

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain
from staylens.operators.channels import channel_counts
from staylens.operators.conversion import build_conversion_series
from staylens.operators.recommendations import build_recommendations
from staylens.plans.runs import Analyses, compute_conversion_and_funnel
from staylens.queries.audience import AUDIENCE, audience_breakdown
from staylens.queries.browsing import PAGE_COUNTS, page_views
from staylens.queries.channels import TRAFFIC, traffic_sources
from staylens.queries.conversion import CONVERSION_SERIES, conversion_rate
from staylens.queries.funnel import FUNNEL, booking_funnel
from staylens.queries.inputs import LAST_YEAR, read_user_summary, read_registry
from staylens.queries.shared_sql import SCOPED, percent_sql
from staylens.reports import pivots, series, summaries

CVR_ROWS = f"""
SELECT row_number() OVER (ORDER BY ordinal, period)::INT AS row_no, ordinal, period, dataset_name,
    active_users, purchase_users, {percent_sql("cvr")} AS cvr, {percent_sql("nullif(cvr_no_ads, 0)", "")} AS cvr_no_ads,
    {percent_sql("change_rate - 1", "")} AS cvr_change_rate,
    {percent_sql("no_ads_change_rate - 1", "")} AS cvr_no_ads_change_rate, dataset_description
FROM series JOIN entries USING (dataset)"""

FUNNEL_CELLS = f"""
    first_visit_users, plan_selection_users, booking_input_users, personal_info_users, completion_users,
    {percent_sql("hp_to_plan_rate")} AS hp_to_plan_rate,
    {percent_sql("plan_to_booking_rate")} AS plan_to_booking_rate,
    {percent_sql("booking_to_personal_rate")} AS booking_to_personal_rate,
    {percent_sql("personal_to_completion_rate")} AS personal_to_completion_rate"""

MONTH_COLUMNS = ", ".join(
    f"coalesce(max(cell) FILTER (period = '{month}'), '') AS p{month.replace('-', '_')}"
    for month in LAST_YEAR.periods(Grain.MONTH)
)


def report_cvr(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Build the CVR report: each property's monthly rates with and without ad users, and their percentage changes."""
    return series.build_cvr_report(
        build_conversion_series(read_user_summary(spark, folder, dates)),
        read_registry(spark, folder),
    )


REPORT_CVR_SQL = f"WITH {SCOPED}, {CONVERSION_SERIES} {CVR_ROWS}"


def report_cvr_comparison(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Build a report comparing monthly conversion rates across properties, with and without ad users."""
    return series.build_cvr_comparison_report(
        build_conversion_series(read_user_summary(spark, folder, dates)),
        read_registry(spark, folder),
    )


REPORT_CVR_COMPARISON_SQL = f"SELECT * EXCLUDE (cvr_change_rate, cvr_no_ads_change_rate) FROM ({REPORT_CVR_SQL})"


def report_funnel(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Build the funnel report: a row of counts and a row of rates for each property and month."""
    return series.build_funnel_report(
        booking_funnel(spark, folder, dates), read_registry(spark, folder)
    )


REPORT_FUNNEL_SQL = f"""
WITH {SCOPED}, {FUNNEL},
lines (dataset, period, row_kind, cell_1, cell_2, cell_3, cell_4, cell_5) AS (
    SELECT dataset, period, 'counts', first_visit_users::TEXT, plan_selection_users::TEXT, booking_input_users::TEXT,
        personal_info_users::TEXT, completion_users::TEXT
    FROM funnel
    UNION ALL
    SELECT dataset, period, 'rates', {percent_sql("hp_to_plan_rate")}, {percent_sql("plan_to_booking_rate")},
        {percent_sql("booking_to_personal_rate")}, {percent_sql("personal_to_completion_rate")},
        {percent_sql("overall_conversion_rate")}
    FROM funnel
)
SELECT row_number() OVER (ORDER BY ordinal, period, row_kind)::INT AS row_no, ordinal, period, dataset_name,
    row_kind, cell_1, cell_2, cell_3, cell_4, cell_5, dataset_description
FROM lines JOIN entries USING (dataset)
"""


def report_funnel_wide(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Build a wide funnel report with counts and step rates on one row, for comparing properties."""
    return series.build_funnel_comparison_report(
        booking_funnel(spark, folder, dates), read_registry(spark, folder)
    )


REPORT_FUNNEL_WIDE_SQL = f"""
WITH {SCOPED}, {FUNNEL}
SELECT row_number() OVER (ORDER BY ordinal, period)::INT AS row_no, ordinal, period, dataset_name,
    {FUNNEL_CELLS}, dataset_description
FROM funnel JOIN entries USING (dataset)
"""


def report_traffic(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Build the traffic report: each property's channels, sorted by month and user count, both descending."""
    return series.build_traffic_report(
        traffic_sources(spark, folder, dates), read_registry(spark, folder)
    )


REPORT_TRAFFIC_SQL = f"""
WITH {SCOPED}, {TRAFFIC}
SELECT row_number() OVER (ORDER BY ordinal, period DESC, total_users DESC, source_medium)::INT AS row_no,
    ordinal, period, dataset_name, source_medium, total_users, purchase_users,
    {percent_sql("cvr_by_source")} AS cvr_by_source, {percent_sql("user_percentage")} AS user_percentage,
    dataset_description
FROM traffic JOIN entries USING (dataset)
"""


def report_audience(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Build the audience report: each property's age, gender and device groups, latest month and most users first."""
    return series.build_audience_report(
        audience_breakdown(spark, folder, dates), read_registry(spark, folder)
    )


REPORT_AUDIENCE_SQL = f"""
WITH {SCOPED}, {AUDIENCE}
SELECT row_number() OVER (ORDER BY ordinal, period DESC, demographic_type, total_users DESC, demographic_value)::INT
        AS row_no,
    ordinal, period, dataset_name, demographic_type, demographic_value, total_users, purchase_users,
    {percent_sql("cvr")} AS cvr, {percent_sql("percentage")} AS percentage, dataset_description
FROM audience JOIN entries USING (dataset) WHERE demographic_type <> 'city'
"""


def top_pages(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return each property's 20 most viewed pages per month."""
    return series.build_top_pages_report(
        page_views(spark, folder, dates), read_registry(spark, folder)
    )


TOP_PAGES_SQL = f"""
WITH {SCOPED}, {PAGE_COUNTS}
SELECT ordinal, period, dataset_name,
    row_number() OVER (PARTITION BY ordinal, period ORDER BY page_views DESC, page_path)::INT AS page_rank,
    page_path, page_views, unique_users, dataset_description
FROM page_counts JOIN entries USING (dataset) QUALIFY page_rank <= 20
"""


def pivot_cvr(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Pivot conversion rates to one row per property and one column per month in the date range."""
    months = dates.periods(Grain.MONTH)
    return pivots.cvr_pivot(
        conversion_rate(spark, folder, dates), read_registry(spark, folder), months
    )


PIVOT_CVR_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES}
SELECT row_number() OVER (ORDER BY dataset_name NULLS LAST, ordinal)::INT AS row_no, ordinal, dataset_name,
    {MONTH_COLUMNS}
FROM (SELECT *, {percent_sql("cvr")} AS cell FROM conversion) JOIN entries USING (dataset)
GROUP BY ordinal, dataset_name
"""


def pivot_funnel(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Pivot six funnel metrics to one row per metric and property and one column per month in the date range."""
    months = dates.periods(Grain.MONTH)
    return pivots.funnel_pivot(
        booking_funnel(spark, folder, dates), read_registry(spark, folder), months
    )


PIVOT_FUNNEL_SQL = f"""
WITH {SCOPED}, {FUNNEL},
cells AS (
    SELECT dataset, period, unnest(range(6)) AS block,
        unnest(['first_visit_users', 'overall_conversion_rate', 'hp_to_plan_rate', 'plan_to_booking_rate',
            'booking_to_personal_rate', 'personal_to_completion_rate']) AS metric,
        unnest([first_visit_users::TEXT, overall, hp_to_plan_rate, plan_to_booking_rate,
            booking_to_personal_rate, personal_to_completion_rate]) AS cell
    FROM (SELECT dataset, period, {percent_sql("overall_conversion_rate")} AS overall, {FUNNEL_CELLS} FROM funnel)
)
SELECT row_number() OVER (ORDER BY block, dataset_name NULLS LAST, ordinal)::INT AS row_no,
    metric, ordinal, dataset_name,
    {MONTH_COLUMNS}
FROM cells JOIN entries USING (dataset) GROUP BY block, metric, ordinal, dataset_name
"""


def report_scorecard(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Build the scorecard: each property's latest metrics and performance tier, highest conversion rate first."""
    return summaries.build_scorecard(
        conversion_rate(spark, folder, dates), read_registry(spark, folder)
    )


BEST_FIRST = "row_number() OVER (ORDER BY rtrim(latest_cvr, '%')::DOUBLE DESC, ordinal)::INT AS row_no"

REPORT_SCORECARD_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES}
SELECT {BEST_FIRST}, * FROM (
    SELECT ordinal, dataset_name, {percent_sql("latest_cvr")} AS latest_cvr, latest_users, latest_conversions,
        latest_period, performance_rank
    FROM latest JOIN entries USING (dataset)
)
"""


def report_comparison(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Rank properties by latest conversion rate, highest first, with the final funnel step's completion rate."""
    conversion, funnel = compute_conversion_and_funnel(
        read_user_summary(spark, folder, dates)
    )
    return summaries.build_comparison_report(
        conversion, funnel, read_registry(spark, folder)
    )


REPORT_COMPARISON_SQL = f"""
WITH {SCOPED}, {CONVERSION_SERIES}, {FUNNEL},
latest_funnel AS (SELECT * FROM funnel QUALIFY period = max(period) OVER (PARTITION BY dataset))
SELECT {BEST_FIRST}, * FROM (
    SELECT ordinal, dataset_name, {percent_sql("latest_cvr")} AS latest_cvr, latest_users, latest_conversions,
        {percent_sql("personal_to_completion_rate")} AS funnel_completion_rate
    FROM latest JOIN entries USING (dataset) LEFT JOIN latest_funnel USING (dataset)
)
"""


def report_properties(spark: SparkSession, folder: str) -> DataFrame:
    """List all registered properties, including disabled ones."""
    return summaries.build_property_list(read_registry(spark, folder))


REPORT_PROPERTIES_SQL = """
SELECT row_number() OVER (ORDER BY ordinal)::INT AS row_no, ordinal, dataset_name, dataset, table_prefix,
    dataset_description, if(enabled, '有効', '無効') AS status
FROM property_registry
"""


def dashboard_recommendations(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return recommendations for each property, ranked by estimated impact on bookings."""
    analyses = Analyses.of(read_user_summary(spark, folder, dates), dimensions=())
    traffic = channel_counts(analyses.census)
    return build_recommendations(
        analyses.conversion,
        analyses.funnel,
        traffic,
        read_registry(spark, folder),
        dates,
    )
