"""Tests for date handling, percentage formatting, performance tiers and settings validation."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens import DEFAULT_RULES, DateRange, Grain, Rules
from staylens.functions.metrics import format_percent, performance_tier
from staylens.functions.periods import (
    is_real_day,
    local_day,
    period_of,
    suffix_bucket,
    time_bucket,
    to_day,
)
from tests.building import HOUR

DAYS = st.dates(date(1900, 1, 1), date(2200, 1, 1))


def evaluate(spark, values, expression):
    """Evaluate the expression with `values` as column `x` and return the results as a list."""
    return (
        spark.createDataFrame(pa.table({"x": values}))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def date_or_none(year, month, day):
    try:
        return date(year, month, day)
    except ValueError:
        return None


def test_date_validation_and_parsing_match_python_dates(spark):
    candidates = [(year, 2, 29) for year in range(10_000)]
    candidates += [
        (year, month, day)
        for year in (0, 1, 2023, 2024, 9999)
        for month in range(21)
        for day in range(41)
    ]
    date_strings = [
        f"{year:04d}{month:02d}{day:02d}" for year, month, day in candidates
    ]
    assert evaluate(spark, date_strings, is_real_day("x")) == [
        date_or_none(*parts) is not None for parts in candidates
    ]
    parsed_dates = evaluate(spark, date_strings, F.when(is_real_day("x"), to_day("x")))
    assert parsed_dates == [date_or_none(*parts) for parts in candidates]


def test_date_validation_requires_exactly_eight_ascii_digits(spark):
    date_strings = [
        "",
        "2024035",
        "202403051",
        "20240305 ",
        "20240305\n",
        "+2024035",
        "2024-03-05",
        "２０２４０３０５",
    ]
    assert not any(evaluate(spark, date_strings, is_real_day("x")))


@pytest.mark.parametrize("grain", Grain)
def test_period_labels_match_between_spark_and_python(spark, grain):
    days = [date(year, month, 1) for year in (7, 2024) for month in range(1, 13)]
    date_strings = [day.isoformat().replace("-", "") for day in days]
    assert evaluate(spark, date_strings, period_of(grain, "x")) == [
        grain.label(day) for day in days
    ]


def test_suffix_buckets_preserve_sort_order_of_arbitrary_strings(spark):
    prefixes = (
        "",
        "1",
        "199",
        "2023",
        "20231",
        "202312",
        "202313",
        "2024",
        "20240",
        "202401",
        "20240131",
        "999999",
    )
    table_suffixes = sorted(
        {
            prefix + tail
            for prefix in prefixes
            for tail in ("", " ", "-01", "0", "9", ":", "_old", "😀")
        }
    )
    buckets = evaluate(spark, table_suffixes, suffix_bucket("x"))
    assert buckets == sorted(buckets)
    assert (
        len(
            set(
                evaluate(
                    spark,
                    ["20231231", "20240101", "20240131", "20240201"],
                    suffix_bucket("x"),
                )
            )
        )
        == 3
    )


def test_time_buckets_and_local_days_are_exact_around_unix_epoch(spark):
    timestamps = [-(2**62), -HOUR - 1, -HOUR, -1, 0, HOUR - 1, HOUR, 2**63 - 1]
    assert evaluate(spark, timestamps, time_bucket(F.col("x"), timedelta(hours=1))) == [
        timestamp // HOUR for timestamp in timestamps
    ]
    days = evaluate(
        spark,
        [-9 * HOUR - 1, 15 * HOUR - 1, 15 * HOUR],
        local_day(F.col("x"), timedelta(hours=9)),
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]


def test_format_percent_examples(spark):
    actual = evaluate(
        spark,
        [0.01005, 0.03125, -0.03125, -0.00001, 12.345, 0.0, None],
        format_percent(F.col("x")),
    )
    assert actual == ["1.00%", "3.13%", "-3.13%", "-0.00%", "1234.50%", "0.00%", None]


def test_format_percent_rounds_exact_binary_value_half_up(spark):
    denominators = (32, 800, 4000, 20_000, 997)
    ratios = [
        numerator / denominator - offset
        for denominator in denominators
        for numerator in range(4000)
        for offset in (0, 1)
    ]
    expected = [
        f"{Decimal(ratio * 100).quantize(Decimal('0.01'), ROUND_HALF_UP)}%"
        for ratio in ratios
    ]
    assert evaluate(spark, ratios, format_percent(F.col("x"))) == expected


def test_average_tier_includes_both_thresholds(spark):
    tiers = evaluate(
        spark,
        [None, 0.0199, 0.02, 0.05, 0.0501],
        performance_tier(F.col("x"), DEFAULT_RULES),
    )
    assert tiers == ["Low", "Low", "Average", "Average", "High"]


@pytest.mark.parametrize(
    ("as_of", "months", "start"),
    [
        (date(2025, 1, 24), 12, date(2024, 1, 24)),
        (date(2024, 2, 29), 12, date(2023, 3, 1)),
        (date(2024, 5, 31), 3, date(2024, 3, 2)),
        (date(2024, 5, 31), 0, date(2024, 5, 31)),
    ],
)
def test_trailing_range_rolls_day_overflow_into_next_month(as_of, months, start):
    assert DateRange.trailing(as_of, months) == DateRange(start, as_of)


@given(DAYS, st.sampled_from(Grain))
def test_calendar_periods_are_contiguous_and_non_overlapping(day, grain):
    current = DateRange.period(day, grain)
    previous = DateRange.period(day, grain, -1)
    assert current.start <= day <= current.end
    assert previous.end + timedelta(days=1) == current.start
    assert previous.periods(grain) < current.periods(grain) == [grain.label(day)]


def test_rules_are_parsed_from_json():
    rules = Rules.from_json(
        '{"stage_events": [["a"], ["b"], ["c"], ["d"], ["e", "f"]], "session_gap": {"minutes": 5}}'
    )
    assert rules == Rules(
        stage_events=(("a",), ("b",), ("c",), ("d",), ("e", "f")),
        session_gap=timedelta(minutes=5),
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateRange(date(2024, 1, 2), date(2024, 1, 1)),
        lambda: DateRange.trailing(date(2024, 1, 2), -1),
        lambda: Grain("week"),
        lambda: Rules(stage_events=(("a",), ("b",))),
        lambda: Rules(stage_events=(("a",),) * 5),
        lambda: Rules(low_cvr=0.1, high_cvr=0.05),
        lambda: Rules(session_gap=timedelta(0)),
        lambda: Rules.from_json("[]"),
        lambda: Rules.from_json('{"purchase_events": "purchase"}'),
        lambda: Rules.from_json('{"session_gap": 30}'),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
