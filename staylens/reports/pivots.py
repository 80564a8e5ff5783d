"""Pivot tables with properties as rows and periods as columns. Period 2024-01 becomes column `p2024_01`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.metrics import percent_or_zero
from staylens.operators.funnel import OVERALL_RATE, STEP_RATES
from staylens.operators.scope import join_enabled_entries
from staylens.reports.layout import number_small_report
from staylens.rules import Stage


def distinct_periods(series: DataFrame) -> list[str]:
    """Collect the distinct periods in a series, oldest first."""
    return sorted(row.period for row in series.select("period").distinct().collect())


def _pivot_by_period(
    long_df: DataFrame, keys: Sequence[str], periods: Sequence[str]
) -> DataFrame:
    """Pivot `cell` into one column per period, filling missing values with empty strings."""
    pivot_df = long_df.groupBy(*keys).pivot("period", list(periods)).agg(F.max("cell"))
    period_cols = [f"p{period.replace('-', '_')}" for period in periods]
    return pivot_df.toDF(*keys, *period_cols).fillna("", period_cols)


def cvr_pivot(
    conversion: DataFrame, registry: DataFrame, periods: Sequence[str] | None = None
) -> DataFrame:
    """Pivot each property's CVR by period, sorted by name. `periods` defaults to those present in the data."""
    long_df = join_enabled_entries(conversion, registry).withColumn(
        "cell", percent_or_zero("cvr")
    )
    pivot_periods = distinct_periods(conversion) if periods is None else periods
    pivot_df = _pivot_by_period(long_df, ("ordinal", "dataset_name"), pivot_periods)
    return number_small_report(pivot_df, F.asc_nulls_last("dataset_name"), "ordinal")


def funnel_pivot(
    funnel: DataFrame, registry: DataFrame, periods: Sequence[str] | None = None
) -> DataFrame:
    """Pivot first visits, the overall rate and the four step rates by period, ordered by metric, then property."""
    first_visit_col = Stage.FIRST_VISIT.count_column
    rates = {rate: percent_or_zero(rate) for rate in (OVERALL_RATE, *STEP_RATES)}
    metrics = {first_visit_col: F.col(first_visit_col).cast("string"), **rates}
    metric_map = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    long_df = join_enabled_entries(funnel, registry).select(
        "*", F.posexplode(metric_map).alias("block", "metric", "cell")
    )
    pivot_periods = distinct_periods(funnel) if periods is None else periods
    pivot_df = _pivot_by_period(
        long_df, ("block", "metric", "ordinal", "dataset_name"), pivot_periods
    )
    return number_small_report(
        pivot_df, "block", F.asc_nulls_last("dataset_name"), "ordinal"
    ).drop("block")
