"""Layout helpers shared by all reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.ordering import with_row_numbers
from staylens.operators.scope import join_enabled_entries


def build_entry_rows(
    series: DataFrame, registry: DataFrame, *cols: str | Column
) -> DataFrame:
    """Join a series to enabled registry entries and select ordinal, period, name, `cols` and description."""
    return join_enabled_entries(series, registry).select(
        "ordinal", "period", "dataset_name", *cols, "dataset_description"
    )


def number_small_report(report: DataFrame, *order_by: str | Column) -> DataFrame:
    """Prepend `row_no` using an unpartitioned window, for reports with a few rows per registry entry and period."""
    return report.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def number_large_report(
    report: DataFrame, *order_by: str | Column, is_short: bool = False
) -> DataFrame:
    """Prepend `row_no` to a report that grows with traffic. Numbering is distributed unless `is_short` is set."""
    return (
        number_small_report(report, *order_by)
        if is_short
        else with_row_numbers(report, *order_by)
    )
