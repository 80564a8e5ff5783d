"""Summary reports with one row per property."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.metrics import (
    format_percent_or_blank,
    percent_or_zero,
    parse_percent,
)
from staylens.operators.scope import join_enabled_entries
from staylens.operators.trends import (
    build_comparison_summary,
    compute_latest_performance,
)
from staylens.reports.layout import number_small_report
from staylens.rules import DEFAULT_RULES, Rules

# Status labels for the property list: "enabled" and "disabled" in Japanese.
ENABLED_STATUS = "有効"
DISABLED_STATUS = "無効"


def _rank_by_cvr(
    latest_df: DataFrame, registry: DataFrame, *cols: str | Column
) -> DataFrame:
    """Rank by displayed CVR, highest first, so that properties tied after rounding keep their registry order."""
    report_df = join_enabled_entries(latest_df, registry).select(
        "ordinal",
        "dataset_name",
        percent_or_zero("latest_cvr"),
        "latest_users",
        "latest_conversions",
        *cols
    )
    return number_small_report(report_df, parse_percent("latest_cvr").desc(), "ordinal")


def build_scorecard(
    conversion: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each property's latest CVR, users, bookings, period and tier, highest CVR first."""
    return _rank_by_cvr(
        compute_latest_performance(conversion, rules),
        registry,
        "latest_period",
        "performance_rank",
    )


def build_comparison_report(
    conversion: DataFrame, funnel: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each property's latest CVR, users, bookings and final funnel step rate, highest CVR first."""
    return _rank_by_cvr(
        build_comparison_summary(conversion, funnel),
        registry,
        percent_or_zero("funnel_completion_rate"),
    )


def build_trends_report(
    conversion: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each property's latest CVR, tier, relative CVR change and trend `direction` (1, 0, -1 or null)."""
    relative_change = F.col("change_rate") - 1
    return join_enabled_entries(
        compute_latest_performance(conversion, rules), registry
    ).select(
        "ordinal",
        "dataset_name",
        "latest_period",
        percent_or_zero("latest_cvr"),
        "performance_rank",
        format_percent_or_blank(relative_change).alias("change_rate_percentage"),
        F.signum(relative_change).cast("int").alias("direction"),
    )


def build_property_list(registry: DataFrame) -> DataFrame:
    """List all registry entries as configured, including disabled ones, in registry order."""
    status = (
        F.when(F.col("enabled"), ENABLED_STATUS)
        .otherwise(DISABLED_STATUS)
        .alias("status")
    )
    entries_df = registry.select(
        "ordinal",
        "dataset_name",
        "dataset",
        "table_prefix",
        "dataset_description",
        status,
    )
    return number_small_report(entries_df, "ordinal")
