"""Process multiple report requests or relative periods in a single pass over the events."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain
from staylens.functions.periods import to_suffix
from staylens.operators.conversion import (
    compute_conversion_for_named_ranges,
    compute_conversion_over_ranges,
)
from staylens.operators.scope import filter_reporting_events
from staylens.plans.runs import COMMAND_GRAINS, DEFAULT_COMMAND, DEFAULT_MONTHS_BACK
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import run_concurrently
from staylens.sources.releases import REPLACED, Releases

log = logging.getLogger(__name__)

REQUEST_KEY = ("request_id",)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's `grain`, `range_start` and `range_end`, or a rejection `reason` if it is invalid.

    The date range matches `DateRange.trailing`.
    """
    command = F.coalesce(F.nullif("run_command", F.lit("")), F.lit(DEFAULT_COMMAND))
    grain = F.coalesce(
        *(
            F.when(command == name, grain.value)
            for name, grain in COMMAND_GRAINS.items()
        )
    )
    months_back = F.coalesce("months_back", F.lit(DEFAULT_MONTHS_BACK))
    reason = (
        F.when(grain.isNull(), "unknown command")
        .when(F.col("as_of").isNull(), "no as_of date")
        .when(months_back < 0, "negative months_back")
        .when(
            months_back >= (F.year("as_of") - 1) * 12 + F.month("as_of"),
            "range starts before the year 1",
        )
    )
    is_valid = F.col("reason").isNull()
    start = F.date_add(
        F.add_months(F.trunc("as_of", "month"), -months_back), F.dayofmonth("as_of") - 1
    )
    return requests.withColumns({"grain": grain, "reason": reason}).withColumns(
        {
            "range_start": F.when(is_valid, start),
            "range_end": F.when(is_valid, F.col("as_of")),
        }
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, each with its rejection `reason`."""
    return (
        validate_requests(requests)
        .filter("reason IS NOT NULL")
        .select(*requests.columns, "reason")
    )


def backfill(
    events: DataFrame,
    registry: DataFrame,
    requests: DataFrame,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
) -> Releases:
    """Compute conversion metrics for every valid request, and record the rejected ones.

    Results are partitioned by request, so replaying a request replaces only its own partition.
    Read the "results" and "rejected" tables with `current(table, REQUEST_KEY)`.
    """
    validated = validate_requests(requests)
    start, end, rejected_count = validated.agg(
        F.min("range_start"), F.max("range_end"), F.count("reason")
    ).first()
    if rejected_count:
        log.warning(
            "%d requests were rejected; the table 'rejected' says why", rejected_count
        )
    reporting_events = (
        filter_reporting_events(events, registry, DateRange(start, end))
        if start
        else events.limit(0)
    )
    ranges = validated.filter("reason IS NULL").select(
        *REQUEST_KEY,
        "range_start",
        "range_end",
        "grain",
        to_suffix(F.col("range_start")).alias("first_suffix"),
        to_suffix(F.col("range_end")).alias("last_suffix"),
    )
    results = compute_conversion_over_ranges(reporting_events, ranges, rules).drop(
        "grain", "first_suffix", "last_suffix"
    )
    write_args = (
        ("results", results.repartition(*REQUEST_KEY), "parquet", REQUEST_KEY),
        ("rejected", get_rejected_requests(requests)),
        (REPLACED, requests.select(*REQUEST_KEY)),
    )
    releases = Releases(events.sparkSession, f"{output_path}/backfill")
    with releases.draft() as draft:
        run_concurrently(releases.spark, lambda args: draft.write(*args), write_args)
    return releases


def compute_relative_period_conversion(
    events: DataFrame, registry: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute conversion metrics for the current and previous month and quarter, identified by `span`.

    Each span covers all shards of a calendar period. Late-arriving rows in those shards can add an earlier period.
    """
    named_ranges = {
        f"{label}_{grain}": (DateRange.period(as_of, grain, offset), grain)
        for grain in Grain
        for label, offset in (("current", 0), ("previous", -1))
    }
    ranges = [dates for dates, _ in named_ranges.values()]
    overall_range = DateRange(
        min(dates.start for dates in ranges), max(dates.end for dates in ranges)
    )
    return compute_conversion_for_named_ranges(
        filter_reporting_events(events, registry, overall_range), named_ranges, rules
    )
