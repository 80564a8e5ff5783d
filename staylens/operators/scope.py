"""Filter events to the scope of a run and enrich results with registry metadata."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import DateRange, shard_suffix
from staylens.functions.periods import has_real_date

# Maximum number of values in an IN filter; longer lists use a semi join instead.
MAX_LISTED_VALUES = 1000


def get_enabled_entries(registry: DataFrame) -> DataFrame:
    """Return the enabled registry entries. A null flag counts as disabled."""
    return registry.filter("enabled")


def get_entries_by_name(registry: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the registry entries whose display name exactly matches one of `names`."""
    return registry.filter(F.col("dataset_name").isin(list(names)))


def get_enabled_datasets(registry: DataFrame) -> DataFrame:
    """Return the non-null datasets of enabled entries, with duplicates where entries share a dataset."""
    return get_enabled_entries(registry).select("dataset").dropna()


def collect_enabled_dataset_names(registry: DataFrame) -> list[str]:
    """Collect the sorted, distinct enabled datasets, used to record which ones a stored result covers."""
    return sorted({row.dataset for row in get_enabled_datasets(registry).collect()})


def filter_by_values(
    df: DataFrame, values: DataFrame, max_listed: int = MAX_LISTED_VALUES
) -> DataFrame:
    """Filter to rows that match the single column of `values`. Duplicate values do not duplicate rows.

    A short list becomes an IN filter, which is pushed down to the scan to skip non-matching files.
    """
    (column,) = values.columns
    collected = values.take(max_listed + 1)
    if len(collected) > max_listed:
        return df.join(values, column, "left_semi").select(*df.columns)
    return df.filter(F.col(column).isin(sorted({row[0] for row in collected})))


def filter_enabled_properties(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Filter to rows whose dataset has an enabled registry entry."""
    return filter_by_values(df, get_enabled_datasets(registry))


def filter_daily_shards(events: DataFrame, dates: DateRange) -> DataFrame:
    """Filter to the daily shards in a date range. Suffixes are compared as strings, which excludes intraday shards."""
    return events.filter(F.col("table_suffix").between(*dates.suffixes))


def filter_reporting_events(
    events: DataFrame, registry: DataFrame, dates: DateRange
) -> DataFrame:
    """Filter to reportable events: those of enabled properties, in the range's daily shards, with a valid date."""
    return filter_enabled_properties(
        filter_daily_shards(events, dates), registry
    ).filter(has_real_date(dates))


def filter_single_shard(events: DataFrame, registry: DataFrame, day: date) -> DataFrame:
    """Filter to one day's shard for each enabled property, including late-arriving rows and invalid dates."""
    return filter_enabled_properties(
        events.filter(F.col("table_suffix") == shard_suffix(day)), registry
    )


def join_enabled_entries(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Join rows to enabled registry entries on dataset, adding each entry's ordinal, name and description."""
    entries = get_enabled_entries(registry).select(
        "dataset", "ordinal", "dataset_name", "dataset_description"
    )
    return df.join(entries, "dataset")
