"""User counts over time: by period, by cohort and by day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain
from staylens.functions.events import USER_KEYS, has_user, is_purchase
from staylens.functions.periods import (
    explode_date_range,
    enclosing_period,
    is_quarter,
    month_index,
    period_of,
    period_start,
    rollup_periods,
    to_day,
)
from staylens.operators.conversion import count_conversions
from staylens.rules import DEFAULT_RULES, Rules, Stage

WEEK_DAYS = 7
FOUR_WEEK_DAYS = 28


def _count_users(user_summary: DataFrame, *keys: str) -> DataFrame:
    new_users = F.sum(F.col("users") * F.col(Stage.FIRST_VISIT.flag_column))
    counts = user_summary.groupBy(*keys).agg(
        F.sum("users").alias("active_users"), new_users.alias("new_users")
    )
    return counts.withColumn(
        "returning_users", F.col("active_users") - F.col("new_users")
    )


def count_users_per_period(user_summary: DataFrame) -> DataFrame:
    """Count active users per dataset and period, split into new (first visit in the period) and returning."""
    return _count_users(user_summary, "dataset", "period")


def active_users(monthly_activity: DataFrame) -> DataFrame:
    """Count distinct users as in `count_users_per_period`, by month, by quarter and over the whole range."""
    first_visit_col = Stage.FIRST_VISIT.flag_column
    # A user has one row per month. Repartitioning by user first shuffles those rows once rather than once per grain.
    user_periods = (
        monthly_activity.repartition(*USER_KEYS)
        .select(*USER_KEYS, first_visit_col, F.inline(rollup_periods(F.col("period"))))
        .groupBy(*USER_KEYS, "grain", "period")
        .agg(F.max(first_visit_col).alias(first_visit_col))
    )
    return _count_users(
        user_periods.withColumn("users", has_user().cast("long")),
        "dataset",
        "grain",
        "period",
    )


def build_period_calendar(events: DataFrame, dates: DateRange) -> DataFrame:
    """Count users per month and quarter, with each period's bounds, coverage and previous calendar period.

    `is_partial` flags periods that extend beyond `dates`, whose counts are not comparable with full periods.
    """
    # A month's days fit in one bitmask, so distinct days are counted without a row per user and day.
    day_bit = F.expr("shiftleft(1L, try_cast(substr(event_date, 7, 2) AS int))")
    user_months = events.groupBy(*USER_KEYS, period_of(Grain.MONTH).alias("month")).agg(
        F.bit_or(day_bit).alias("days")
    )
    quarter = enclosing_period(F.col("month"), Grain.QUARTER)
    is_first_in_quarter = (
        F.row_number().over(Window.partitionBy(*USER_KEYS, quarter).orderBy("month"))
        == 1
    )
    monthly_counts = (
        user_months.withColumn("opens_quarter", is_first_in_quarter)
        .groupBy("dataset", "month")
        .agg(
            F.bit_count(F.bit_or("days")).alias("days"),
            F.count("user_pseudo_id").alias("users"),
            F.count_if(has_user() & F.col("opens_quarter")).alias("new_to_quarter"),
        )
    )
    stacked_grains = F.stack(
        F.lit(2), "month", "users", quarter, "new_to_quarter"
    ).alias("period", "users")
    period_counts = (
        monthly_counts.select("dataset", "days", stacked_grains)
        .groupBy("dataset", "period")
        .agg(
            F.sum("days").alias("days_with_events"),
            F.sum("users").alias("active_users"),
        )
    )
    period_window = Window.partitionBy("dataset", is_quarter(F.col("period"))).orderBy(
        "period"
    )
    is_consecutive = F.lag("period").over(period_window) == F.col("previous_period")
    return with_period_bounds(period_counts).select(
        "dataset",
        "period",
        "first_day",
        "last_day",
        "previous_period",
        ((F.col("first_day") < dates.start) | (F.col("last_day") > dates.end)).alias(
            "is_partial"
        ),
        "days_with_events",
        "active_users",
        F.when(is_consecutive, F.lag("active_users").over(period_window)).alias(
            "previous_active_users"
        ),
    )


def with_period_bounds(df: DataFrame) -> DataFrame:
    """Add `first_day`, `last_day` and `previous_period` for a `period` column of either grain."""
    is_quarterly = is_quarter(F.col("period"))
    previous_period_end = F.date_sub("first_day", 1)
    previous_quarter = F.when(
        is_quarterly, enclosing_period(previous_period_end, Grain.QUARTER)
    )
    return df.withColumn("first_day", period_start(F.col("period"))).withColumns(
        {
            "last_day": F.last_day(
                F.add_months("first_day", F.when(is_quarterly, 2).otherwise(0))
            ),
            "previous_period": previous_quarter.otherwise(
                enclosing_period(previous_period_end, Grain.MONTH)
            ),
        }
    )


def compute_cohort_retention(monthly_activity: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative CVR for cohorts defined by each user's first active month."""
    user_window = Window.partitionBy(*USER_KEYS)
    cohort_activity = monthly_activity.filter(has_user()).withColumns(
        {
            "cohort": F.min("period").over(user_window),
            "first_purchase_month": F.min(
                F.when(F.col("purchased"), F.col("period"))
            ).over(user_window),
        }
    )
    cohort_age = (month_index(F.col("period")) - month_index(F.col("cohort"))).alias(
        "months_since"
    )
    new_purchasers = F.expr("count_if(period = first_purchase_month) AS new_purchasers")
    cumulative_window = Window.partitionBy("dataset", "cohort").orderBy("months_since")
    cohort_users = F.first("active_users").over(cumulative_window)
    return count_conversions(
        cohort_activity, "dataset", "cohort", cohort_age, extra=(new_purchasers,)
    ).select(
        "dataset",
        "cohort",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        "purchase_users",
        (F.col("active_users") / cohort_users).alias("retention"),
        (F.sum("new_purchasers").over(cumulative_window) / cohort_users).alias(
            "cumulative_cvr"
        ),
    )


def aggregate_user_days(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate events to one row per user and `event_date`, with an event count and a purchase flag."""
    return events.groupBy(*USER_KEYS, "event_date").agg(
        F.count("*").alias("event_count"), F.max(is_purchase(rules)).alias("purchased")
    )


def compute_daily_conversion(user_days: DataFrame) -> DataFrame:
    """Compute events, users, purchasers and CVR per dataset and day from the output of `aggregate_user_days`."""
    counts = count_conversions(
        user_days,
        "dataset",
        "event_date",
        extra=(F.sum("event_count").alias("event_count"),),
    )
    return counts.withColumn("event_date", to_day()).withColumnRenamed(
        "event_date", "report_date"
    )


def count_daily_users(events: DataFrame, dates: DateRange) -> DataFrame:
    """Count `active_users` for each dataset with events on every day of the range, filling gaps with 0.

    `first_day` is the dataset's earliest event date, which can fall outside the range.
    """
    counts = compute_daily_conversion(aggregate_user_days(events))
    in_range_entry = F.when(
        F.col("report_date").between(dates.start, dates.end),
        F.struct("report_date", "active_users"),
    )
    counts_by_dataset = counts.groupBy("dataset").agg(
        F.min("report_date").alias("first_day"),
        F.map_from_entries(F.collect_list(in_range_entry)).alias("users_by_day"),
    )
    return counts_by_dataset.withColumn(
        "report_date", explode_date_range(dates)
    ).selectExpr(
        "dataset",
        "first_day",
        "report_date",
        "zeroifnull(try_element_at(users_by_day, report_date)) AS active_users",
    )


def compute_rolling_conversion_rate(
    events: DataFrame, dates: DateRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day distinct users and 28-day CVR, omitting days with no 28-day users.

    Each active day starts an interval that ends at the user's next one. Intervals are aggregated by start and
    length before being exploded into dates, so user rows are never multiplied by the window length.
    """
    user_days = aggregate_user_days(events.filter(has_user()), rules).withColumn(
        "day", to_day()
    )
    lookahead_window = (
        Window.partitionBy(*USER_KEYS)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def days_until_next(day: Column) -> Column:
        return F.least(
            F.datediff(F.min(day).over(lookahead_window), "day"), F.lit(FOUR_WEEK_DAYS)
        )

    purchased = F.col("purchased")
    intervals = user_days.select(
        "dataset",
        "day",
        days_until_next(F.col("day")).alias("active_for"),
        F.when(purchased, days_until_next(F.when(purchased, F.col("day"))))
        .otherwise(0)
        .alias("purchaser_for"),
    )
    exploded = (
        intervals.groupBy(*intervals.columns)
        .count()
        .selectExpr(
            "*", "explode(sequence(0, greatest(active_for, purchaser_for) - 1)) AS age"
        )
        .withColumn("report_date", F.date_add("day", "age"))
        .filter(F.col("report_date").between(dates.start, dates.end))
    )
    counts = exploded.groupBy("dataset", "report_date").agg(
        *(
            F.expr(f"sum(if(age < least(active_for, {n}), count, 0)) AS users_{n}d")
            for n in (1, WEEK_DAYS, FOUR_WEEK_DAYS)
        ),
        F.expr("sum(if(age < purchaser_for, count, 0)) AS purchase_users_28d"),
    )
    return counts.withColumn("cvr_28d", F.try_divide("purchase_users_28d", "users_28d"))


def _median(values: Column, length: int) -> Column:
    sorted_values = F.sort_array(values)
    return (
        F.get(sorted_values, (length - 1) // 2) + F.get(sorted_values, length // 2)
    ) / 2


def detect_traffic_anomalies(
    events: DataFrame,
    dates: DateRange,
    history_days: int = FOUR_WEEK_DAYS,
    tolerance: float = 5,
) -> DataFrame:
    """Detect outliers in daily active users, for days with `history_days` preceding days in the range.

    A day is a "spike" or a "drop" if it differs from the trailing median by more than `tolerance` times the
    median absolute deviation, floored at 1. Using medians prevents one outage from masking the next.
    """
    trailing_window = (
        Window.partitionBy("dataset")
        .orderBy("report_date")
        .rowsBetween(-history_days, -1)
    )
    abs_deviations = F.transform(
        "history", lambda users: F.abs(users - F.col("baseline"))
    )
    daily_stats = (
        count_daily_users(events, dates)
        .withColumn("history", F.collect_list("active_users").over(trailing_window))
        .filter(F.size("history") == history_days)
        .withColumn("baseline", _median(F.col("history"), history_days))
        .withColumn("deviation", _median(abs_deviations, history_days))
    )
    residual = F.col("active_users") - F.col("baseline")
    threshold = F.greatest("deviation", F.lit(1.0)) * tolerance
    label = (
        F.when(residual > threshold, "spike")
        .when(-residual > threshold, "drop")
        .otherwise("normal")
    )
    return daily_stats.select(
        "dataset",
        "report_date",
        "active_users",
        "baseline",
        "deviation",
        label.alias("verdict"),
    )
