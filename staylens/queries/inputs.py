"""Default query parameters and shared input readers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain
from staylens.operators.activity import user_activity
from staylens.operators.census import build_user_summary
from staylens.operators.scope import filter_reporting_events
from staylens.runtime import new_scratch_path
from staylens.sources.warehouse import Warehouse

# Queries default to a fixed as-of date so that their results are reproducible.
AS_OF = date(2025, 1, 24)
LAST_YEAR = DateRange.trailing(AS_OF)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new path in shared scratch space."""
    return output or new_scratch_path(spark, "output")


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).registry()


def read_reporting_events(
    spark: SparkSession, folder: str, dates: DateRange
) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    return filter_reporting_events(warehouse.events(), warehouse.registry(), dates)


def read_user_activity(spark: SparkSession, folder: str, dates: DateRange) -> DataFrame:
    return user_activity(read_reporting_events(spark, folder, dates))


def read_user_summary(
    spark: SparkSession, folder: str, dates: DateRange, grain: Grain = Grain.MONTH
) -> DataFrame:
    return build_user_summary(read_reporting_events(spark, folder, dates), Grain(grain))
