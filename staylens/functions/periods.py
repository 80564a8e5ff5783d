"""Column expressions for dates, periods and time buckets, all independent of the session time zone."""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain, to_micros, shard_suffix

MAX_LISTED_DAYS = 1000

# A regex match costs a third as much as parsing the date.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_VALID_DATE_PATTERN = (
    rf"\A(?!0000)(?:\d{{4}}(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229)\z"
)


@cache
def is_real_day(column: str = "event_date") -> Column:
    """Check whether the string is a valid eight-digit YYYYMMDD date in the years 1 to 9999."""
    return F.col(column).rlike(_VALID_DATE_PATTERN)


@cache
def has_real_date(expected: DateRange) -> Column:
    """Like `is_real_day`, with an IN-list fast path for when most events fall within the expected range."""
    num_days = min((expected.end - expected.start).days + 1, MAX_LISTED_DAYS)
    in_list = ", ".join(
        f"'{shard_suffix(expected.start + timedelta(days=offset))}'"
        for offset in range(num_days)
    )
    return F.expr(f"event_date IN ({in_list})") | is_real_day()


@cache
def to_day(column: str = "event_date") -> Column:
    """Convert a string that satisfies `is_real_day` to a date."""
    text = F.col(column)
    return F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")


def to_suffix(day: Column) -> Column:
    """Format a date as a YYYYMMDD string."""
    return F.replace(day.cast("string"), F.lit("-"))


def _format_period_label(year: Column, month: Column, grain: Grain) -> Column:
    if Grain(grain) is Grain.MONTH:
        return F.concat(year, F.lit("-"), month)
    return F.concat(year, F.lit("-Q"), F.ceil(month.try_cast("int") / 3).cast("string"))


@cache
def period_of(grain: Grain, column: str = "event_date") -> Column:
    """Return the period label (YYYY-MM or YYYY-Qn) for a YYYYMMDD string."""
    text = F.col(column)
    return _format_period_label(text.substr(1, 4), text.substr(5, 2), grain)


@cache
def month_key() -> Column:
    """Return the month of `event_date` as a YYYYMM integer, a much cheaper grouping key than a string label."""
    return F.expr("CAST(try_cast(event_date AS int) DIV 100 AS int)")


def period_key(month: Column, grain: Grain) -> Column:
    """Truncate a `month_key` to the first month of its period."""
    return (
        month
        if grain == Grain.MONTH
        else month - (month % 100 - 1) % Grain(grain).months
    )


@cache
def period_of_key(grain: Grain, column: str = "period") -> Column:
    """Convert a `period_key` to its period label."""
    text = F.lpad(F.col(column).cast("string"), 6, "0")
    return _format_period_label(text.substr(1, 4), text.substr(5, 2), grain)


def enclosing_period(day_or_month: Column, grain: Grain) -> Column:
    """Return the period label for a date or a YYYY-MM label."""
    text = day_or_month.cast("string")
    return _format_period_label(text.substr(1, 4), text.substr(6, 2), grain)


def rollup_periods(month: Column) -> Column:
    """Return an array of (grain, period) structs for a month, its quarter and the full range."""
    levels = {
        "month": month,
        "quarter": enclosing_period(month, Grain.QUARTER),
        "range": F.lit("all"),
    }
    return F.array(
        *(
            F.struct(F.lit(name).alias("grain"), label.alias("period"))
            for name, label in levels.items()
        )
    )


def is_quarter(period: Column) -> Column:
    return period.contains("Q")


def period_start(period: Column) -> Column:
    """Return the start date for a month or quarter label."""
    quarter = period.substr(7, 1).cast("int")
    month = period.substr(6, 2).cast("int")
    first_month = F.when(is_quarter(period), quarter * 3 - 2).otherwise(month)
    return F.make_date(period.substr(1, 4).cast("int"), first_month, F.lit(1))


def month_index(month: Column) -> Column:
    """Convert a YYYY-MM label to a sequential index, so that subtracting two gives the difference in months."""
    return month.substr(1, 4).try_cast("int") * 12 + month.substr(6, 2).try_cast("int")


def suffix_bucket(column: str) -> Column:
    """Map a shard suffix to a month bucket that is non-decreasing in string order, even for malformed suffixes.

    A suffix range therefore maps to a bucket range. An incomplete numeric prefix is padded with
    0s or 9s, depending on whether the remainder sorts before or after the digits.
    """
    digits = F.regexp_extract(column, "^[0-9]{0,6}", 0)
    pad_digit = F.when(F.col(column) >= F.concat(digits, F.lit("9")), "9").otherwise(
        "0"
    )
    year_month = F.rpad(digits, 6, pad_digit)
    # Each year has 14 buckets: twelve months, plus one each for values that sort before and after them.
    return year_month.substr(1, 4).cast("int") * 14 + F.least(
        year_month.substr(5, 2).cast("int"), F.lit(13)
    )


def explode_date_range(dates: DateRange) -> Column:
    """Return a generator expression that emits one row per day in the range."""
    return F.explode(F.sequence(F.lit(dates.start), F.lit(dates.end)))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. Also exact for timestamps before 1970."""
    width_micros = F.lit(to_micros(width))
    return F.call_function("div", timestamp, width_micros) - (
        timestamp % width_micros < 0
    ).cast("long")


def local_day(timestamp: Column, utc_offset: timedelta) -> Column:
    """Return the local date of a timestamp at a fixed UTC offset."""
    return F.date_from_unix_date(
        time_bucket(timestamp + to_micros(utc_offset), timedelta(days=1)).cast("int")
    )


def follows_within(later: Column, earlier: Column, max_gap: timedelta) -> Column:
    """Check whether timestamp `later` is at or after `earlier`, by at most `max_gap`."""
    return F.try_subtract(later, earlier).between(0, to_micros(max_gap))
