"""Sketch-based estimates and model predictions, validated by error tolerance rather than exact equality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange
from staylens.models import age, forecast, propensity, segments
from staylens.operators import sketches
from staylens.queries.inputs import (
    LAST_YEAR,
    read_reporting_events,
    resolve_output_folder,
)
from staylens.sources.releases import Releases

# Training cutoff: models train on users first seen before this date and score the remaining users.
LEARN_BEFORE = date(2024, 10, 1)


def approx_conversion_rate(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Return a fast approximation of monthly users, purchasers and conversion rate."""
    return sketches.approx_conversion_rate(read_reporting_events(spark, folder, dates))


def user_sketch_rollup(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write daily user sketches for the date range, then roll up the stored sketches to estimate users per period."""
    releases = Releases(spark, f"{resolve_output_folder(spark, output)}/sketches")
    release = releases.publish(
        {
            "days": sketches.build_daily_user_sketches(
                read_reporting_events(spark, folder, dates)
            )
        }
    )
    return sketches.roll_up_user_sketches(releases.at("days", release))


def approx_top_pages(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Estimate each property's 20 most viewed pages over the date range using bounded memory."""
    return sketches.approx_top_pages(read_reporting_events(spark, folder, dates))


def approx_engagement_quantiles(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Estimate engagement time quantiles by property and device."""
    return sketches.approx_engagement_quantiles(
        read_reporting_events(spark, folder, dates)
    )


def approx_channel_overlap(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Estimate the audience overlap between each pair of traffic mediums."""
    return sketches.approx_channel_overlap(read_reporting_events(spark, folder, dates))


def purchase_propensity(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    learn_before: date = LEARN_BEFORE,
) -> DataFrame:
    """Predict each recent visitor's booking probability from their first ten minutes of activity."""
    return propensity.purchase_propensity(
        read_reporting_events(spark, folder, dates), learn_before
    )


def estimate_missing_age(
    spark: SparkSession,
    folder: str,
    dates: DateRange = LAST_YEAR,
    learn_before: date = LEARN_BEFORE,
) -> DataFrame:
    """Predict users' age groups from their browsing behaviour."""
    return age.estimate_missing_age(
        read_reporting_events(spark, folder, dates), learn_before
    )


def visitor_segments(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Assign each user to one of five behavioural segments."""
    return segments.visitor_segments(read_reporting_events(spark, folder, dates))


def forecast_daily_users(
    spark: SparkSession, folder: str, dates: DateRange = LAST_YEAR
) -> DataFrame:
    """Forecast daily users for the last four weeks of the date range from the preceding history."""
    return forecast.forecast_daily_users(
        read_reporting_events(spark, folder, dates), dates
    )
