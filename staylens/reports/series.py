"""Time series reports with rows for every property and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.metrics import format_percent_or_blank, percent_or_zero
from staylens.operators.conversion import with_change_rates
from staylens.operators.funnel import OVERALL_RATE, STAGE_COUNTS, STEP_RATES
from staylens.operators.pages import TOP_PAGES, rank_top_pages
from staylens.reports.layout import (
    build_entry_rows,
    number_small_report,
    number_large_report,
)
from staylens.rules import Stage


def build_cvr_report(conversion: DataFrame, registry: DataFrame) -> DataFrame:
    """Format `build_conversion_series` output and add the change in both rates. A zero `cvr_no_ads` is left blank."""
    report_df = build_entry_rows(
        with_change_rates(conversion),
        registry,
        "active_users",
        "purchase_users",
        percent_or_zero("cvr"),
        format_percent_or_blank(F.nullifzero("cvr_no_ads")).alias("cvr_no_ads"),
        format_percent_or_blank(F.col("change_rate") - 1).alias("cvr_change_rate"),
        format_percent_or_blank(F.col("no_ads_change_rate") - 1).alias(
            "cvr_no_ads_change_rate"
        ),
    )
    return number_small_report(report_df, "ordinal", "period")


def build_cvr_comparison_report(
    conversion: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build the CVR report without the change rate columns."""
    return build_cvr_report(conversion, registry).drop(
        "cvr_change_rate", "cvr_no_ads_change_rate"
    )


def build_funnel_report(funnel: DataFrame, registry: DataFrame) -> DataFrame:
    """Build two rows per property and period: the five stage counts, then the four step rates and the overall rate."""

    def build_row_struct(row_kind: str, cells: list[Column]) -> Column:
        return F.struct(
            F.lit(row_kind).alias("row_kind"),
            *(cell.alias(f"cell_{n}") for n, cell in enumerate(cells, 1)),
        )

    counts_struct = build_row_struct(
        "counts", [F.col(name).cast("string") for name in STAGE_COUNTS]
    )
    rates_struct = build_row_struct(
        "rates", [percent_or_zero(name) for name in (*STEP_RATES, OVERALL_RATE)]
    )
    report_df = build_entry_rows(
        funnel, registry, F.inline(F.array(counts_struct, rates_struct))
    )
    return number_small_report(report_df, "ordinal", "period", "row_kind")


def build_funnel_legend() -> str:
    """Build a CSV legend describing the five cell columns of `build_funnel_report` for each `row_kind`."""
    step_labels = (
        f"Rate from {stage.previous.label} to {stage.label}"
        for stage in STEP_RATES.values()
    )
    lines = (
        ["row_kind", *(f"cell_{stage.value}" for stage in Stage)],
        ["counts", *(f"Users at {stage.label}" for stage in Stage)],
        [
            "rates",
            *step_labels,
            f"Overall rate from {Stage.FIRST_VISIT.label} to {Stage.COMPLETION.label}",
        ],
    )
    return "".join(",".join(line) + "\n" for line in lines)


def build_funnel_comparison_report(funnel: DataFrame, registry: DataFrame) -> DataFrame:
    """Build one row per property and period with the five stage counts and the four step rates."""
    report_df = build_entry_rows(
        funnel, registry, *STAGE_COUNTS, *map(percent_or_zero, STEP_RATES)
    )
    return number_small_report(report_df, "ordinal", "period")


def _number_latest_first(
    report_df: DataFrame, *order_by: str | Column, is_short: bool
) -> DataFrame:
    return number_large_report(
        report_df, "ordinal", F.desc("period"), *order_by, is_short=is_short
    )


def build_traffic_report(
    traffic: DataFrame, registry: DataFrame, is_short: bool = False
) -> DataFrame:
    """List each property's traffic channels, sorted by period and user count in descending order."""
    rate_cols = map(percent_or_zero, ("cvr_by_source", "user_percentage"))
    report_df = build_entry_rows(
        traffic, registry, "source_medium", "total_users", "purchase_users", *rate_cols
    )
    return _number_latest_first(
        report_df, F.desc("total_users"), "source_medium", is_short=is_short
    )


def build_audience_report(
    audience: DataFrame, registry: DataFrame, is_short: bool = False
) -> DataFrame:
    """List each property's demographic segments, latest period first, then by type and descending user count."""
    rate_cols = map(percent_or_zero, ("cvr", "percentage"))
    segment_cols = ("demographic_type", "demographic_value")
    report_df = build_entry_rows(
        audience, registry, *segment_cols, "total_users", "purchase_users", *rate_cols
    )
    return _number_latest_first(
        report_df,
        "demographic_type",
        F.desc("total_users"),
        "demographic_value",
        is_short=is_short,
    )


def build_top_pages_report(
    page_views: DataFrame, registry: DataFrame, limit: int = TOP_PAGES
) -> DataFrame:
    """List the most viewed pages for each property and period."""
    top_pages_df = rank_top_pages(page_views, "dataset", "period", limit=limit)
    return build_entry_rows(
        top_pages_df, registry, "page_rank", "page_path", "page_views", "unique_users"
    )


def build_users_report(users: DataFrame, registry: DataFrame) -> DataFrame:
    """List total, new and returning user counts for each property and period."""
    return number_small_report(
        build_entry_rows(
            users, registry, "active_users", "new_users", "returning_users"
        ),
        "ordinal",
        "period",
    )
