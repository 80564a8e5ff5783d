"""Performance tiers and percentage formatting."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.rules import Rules


def performance_tier(cvr: Column, rules: Rules) -> Column:
    """Return the tier for an unrounded conversion rate. Null counts as 0; a rate at either threshold is "Average"."""
    rate = F.zeroifnull(cvr)
    return (
        F.when(rate > rules.high_cvr, "High")
        .when(rate < rules.low_cvr, "Low")
        .otherwise("Average")
    )


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage such as "3.13%", rounding the double's exact value half away from zero.

    `format_number` uses the exact value but rounds half to even. A double can only be an exact tie
    at the third decimal if it is a multiple of 1/8, and `round` is exact for those values.
    """
    percent = ratio * 100
    tie_rounded = F.when(percent * 8 % 1 == 0, F.round(percent, 2)).otherwise(percent)
    return F.concat(
        F.call_function("format_number", tie_rounded, F.lit("0.00")), F.lit("%")
    )


@cache
def percent_or_zero(column: str) -> Column:
    """Format a column as a percentage string, keeping its name. Null becomes "0.00%"."""
    return format_percent(F.zeroifnull(column)).alias(column)


def format_percent_or_blank(ratio: Column) -> Column:
    return F.coalesce(format_percent(ratio), F.lit(""))


def parse_percent(column: str) -> Column:
    """Parse a column of percentage strings to doubles, for sorting by the displayed value."""
    return F.replace(F.col(column), F.lit("%")).cast("double")
