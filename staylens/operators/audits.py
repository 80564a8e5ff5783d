"""Data quality checks on the registry, exports and tags, to catch gaps that reports would mask.

Arguments named `exports` take the raw event table, because these checks count the rows
that `filter_reporting_events` drops.
"""

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain, to_micros
from staylens.functions.events import (
    USER_KEYS,
    has_user,
    in_stage,
    is_purchase,
    stage_number,
)
from staylens.functions.params import greatest_param, has_repeated_key, param_count
from staylens.functions.periods import is_real_day, period_of, to_day
from staylens.operators.conversion import count_conversions
from staylens.operators.scope import (
    get_enabled_datasets,
    get_enabled_entries,
    filter_daily_shards,
    filter_enabled_properties,
)
from staylens.rules import DEFAULT_RULES, Rules, Stage

REQUIRED_FIELDS = ("dataset_name", "dataset", "table_prefix")
EXPECTED_DELAY_HOURS = 48

# Thresholds for flagging a tag gap as suspect or an outage, in expected false alarms per healthy site over the range.
SUSPECT_FALSE_ALARM_RATE = 1e-2
OUTAGE_FALSE_ALARM_RATE = 1e-4


def _utc_midnight(day: Column) -> Column:
    return F.unix_date(day).cast("long") * to_micros(timedelta(days=1))


def source_audit(
    exports: DataFrame, registry: DataFrame, dates: DateRange
) -> DataFrame:
    """Report configuration issues and export quality in the date range for every registry entry, enabled or not."""
    count_conditions = {
        "event_count": F.lit(True),
        "bad_date_rows": ~F.coalesce(is_real_day(), F.lit(False)),
        "null_user_rows": ~has_user(),
        "repeated_key_rows": has_repeated_key(),
    }
    export_stats = (
        filter_daily_shards(exports, dates)
        .groupBy("dataset")
        .agg(
            F.count_distinct("table_suffix").alias("shard_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    name_count = F.count_if(F.col("dataset_name") != "").over(
        Window.partitionBy("dataset_name")
    )
    return registry.join(export_stats, "dataset", "left").select(
        "ordinal",
        "dataset_name",
        F.coalesce("enabled", F.lit(False)).alias("enabled"),
        sum(
            F.when(F.col(name) != "", 0).otherwise(1) for name in REQUIRED_FIELDS
        ).alias("missing_fields"),
        (name_count > 1).alias("duplicate_name"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("shard_count", *count_conditions)
        ),
    )


def audit_results(
    events: DataFrame,
    registry: DataFrame,
    dates: DateRange,
    grain: Grain = Grain.MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report which of the four analyses have rows for each enabled entry and period in the date range.

    Coverage can be derived from individual events, so the check takes one scan and no shuffle by user.
    """
    attribute = F.coalesce(
        "device.category", greatest_param("age"), greatest_param("gender")
    )
    coverage_checks = {
        "has_cvr": F.lit(True),
        "has_funnel": in_stage(rules, *Stage),
        "has_traffic": F.lit(True),
        "has_audience": (param_count() > 0) & attribute.isNotNull(),
    }
    actual = events.groupBy("dataset", period_of(grain).alias("period")).agg(
        *(F.max(condition).alias(name) for name, condition in coverage_checks.items())
    )
    expected = get_enabled_entries(registry).withColumn(
        "period", F.explode(F.lit(dates.periods(grain)))
    )
    flags = expected.join(actual, ["dataset", "period"], "left").fillna(False)
    return flags.select(
        "ordinal",
        "period",
        *coverage_checks,
        F.least(*coverage_checks).alias("is_complete"),
    )


def find_missing_shard_ranges(
    exports: DataFrame, registry: DataFrame, dates: DateRange
) -> DataFrame:
    """Return the ranges of consecutive days within `dates` for which an enabled dataset has no daily shard."""
    shards = (
        filter_enabled_properties(filter_daily_shards(exports, dates), registry)
        .select("dataset", "table_suffix")
        .distinct()
    )
    shard_dates = shards.where(is_real_day("table_suffix")).select(
        "dataset", to_day("table_suffix").alias("day")
    )
    # Add a sentinel date on each side of the range so that leading and trailing gaps need no special handling.
    sentinel_dates = F.explode(
        F.array(F.date_sub(F.lit(dates.start), 1), F.date_add(F.lit(dates.end), 1))
    )
    next_day = F.lead("day").over(Window.partitionBy("dataset").orderBy("day"))
    gaps = shard_dates.union(
        get_enabled_datasets(registry).select("dataset", sentinel_dates)
    ).select(
        "dataset",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub(next_day, 1).alias("gap_end"),
        (F.datediff(next_day, "day") - 1).alias("missing_days"),
    )
    return gaps.where("missing_days > 0")


def compute_export_lag(
    exports: DataFrame,
    registry: DataFrame,
    dates: DateRange,
    expected_hours: float = EXPECTED_DELAY_HOURS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise the lag from local midnight to each daily shard's first export batch, per dataset and month.

    `straggler_rows` counts rows that arrived after their shard's first batch. `late_rows` counts rows
    in a shard dated after their event date.
    """
    is_late = (F.col("event_date") < F.col("table_suffix")) & is_real_day()
    batches = (
        filter_enabled_properties(filter_daily_shards(exports, dates), registry)
        .where(is_real_day("table_suffix"))
        .groupBy("dataset", "table_suffix", "exported_at")
        .agg(F.count("*").alias("size"), F.count_if(is_late).alias("late_rows"))
    )
    day_end = _utc_midnight(F.date_add(to_day("table_suffix"), 1)) - to_micros(
        rules.utc_offset
    )
    shards = batches.groupBy("dataset", "table_suffix").agg(
        (
            (F.unix_micros(F.min("exported_at")) - day_end)
            / to_micros(timedelta(hours=1))
        ).alias("delay"),
        (F.sum("size") - F.min_by("size", "exported_at")).alias("straggler_rows"),
        F.sum("late_rows").alias("late_rows"),
    )
    return shards.groupBy(
        "dataset", period_of(Grain.MONTH, "table_suffix").alias("period")
    ).agg(
        F.count("*").alias("shard_count"),
        F.count_if(F.col("delay") > expected_hours).alias("overdue_shards"),
        F.median("delay").alias("median_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
        F.sum("straggler_rows").alias("straggler_rows"),
        F.sum("late_rows").alias("late_rows"),
    )


def compute_late_data_impact(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each month's current metrics with those as of the run at 00:00 UTC on the first of the next month."""
    scheduled_run_ts = _utc_midnight(F.date_add(F.last_day(to_day()), 1))
    flagged_events = events.select(
        *USER_KEYS,
        period_of(Grain.MONTH).alias("period"),
        is_purchase(rules).alias("purchased"),
        (F.unix_micros("exported_at") <= scheduled_run_ts).alias("in_time"),
    )
    users = flagged_events.groupBy(*USER_KEYS, "period").agg(
        F.max("purchased").alias("purchased"),
        F.expr("max(in_time) AS reported"),
        F.expr("max(in_time AND purchased) AS reported_purchase"),
        F.expr("count_if(NOT in_time) AS late_rows"),
    )
    reported_aggs = (
        F.count_if(has_user() & F.col("reported")).alias("reported_users"),
        F.count_if(has_user() & F.col("reported_purchase")).alias(
            "reported_purchase_users"
        ),
        F.sum("late_rows").alias("late_rows"),
    )
    return count_conversions(users, "dataset", "period", extra=reported_aggs).select(
        "dataset",
        "period",
        "reported_users",
        "reported_purchase_users",
        F.try_divide("reported_purchase_users", "reported_users").alias("reported_cvr"),
        "active_users",
        "purchase_users",
        "cvr",
        "late_rows",
    )


def detect_tag_outages(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find consecutive days on which a site had users but none sent a `tag` (a funnel stage, or any parameters).

    `expected_users` is how many would have sent it at the site's baseline rate. A gap can start after any day on
    which the tag fired, so `false_alarms` corrects for multiple comparisons: it multiplies the gap's probability
    by the number of possible starts and the number of tags. Days without users neither end a gap nor count in it.
    """
    tags = {
        "parameters": param_count() > 0,
        **{stage.label: in_stage(rules, stage) for stage in Stage},
    }
    sender_counts = F.array(
        *(F.count_if(F.col("sent")[index]) for index in range(len(tags)))
    )
    daily_counts = (
        events.where(has_user())
        .groupBy(*USER_KEYS, "event_date")
        .agg(F.array(*map(F.max, tags.values())).alias("sent"))
        .groupBy("dataset", to_day().alias("day"))
        .agg(
            F.count("*").alias("users"),
            F.map_from_arrays(F.lit(list(tags)), sender_counts).alias("by_tag"),
        )
        .selectExpr("dataset", "day", "users", "explode(by_tag) AS (tag, senders)")
    )
    tag_window = Window.partitionBy("dataset", "tag")
    tag_stats = {
        "usual_rate": F.sum("senders").over(tag_window)
        / F.sum("users").over(tag_window),
        "runs_tested": len(tags)
        * (F.count_if(F.col("senders") > 0).over(tag_window) + 1),
        "sent_so_far": F.sum("senders").over(tag_window.orderBy("day")),
    }
    gaps = (
        daily_counts.withColumns(tag_stats)
        .where("senders = 0")
        .groupBy("dataset", "tag", *tag_stats)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("silent_days"),
            F.expr("sum(users) * usual_rate AS expected_users"),
            F.expr("runs_tested * pow(1 - usual_rate, sum(users)) AS false_alarms"),
        )
    )
    severity = F.when(
        F.col("false_alarms") <= OUTAGE_FALSE_ALARM_RATE, "outage"
    ).otherwise("suspect")
    return (
        gaps.where(F.col("false_alarms") <= SUSPECT_FALSE_ALARM_RATE)
        .withColumn("verdict", severity)
        .drop(*tag_stats)
    )


def audit_event_names(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List every event name in use with its funnel `stage`, or its `near_stage` if it is only a near match.

    A near match differs from a stage's name only in case, character width or leading and trailing whitespace.
    """

    # Spark has no built-in Unicode normalisation. The UDF runs on each dataset's distinct names, not on every event.
    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower().str.strip()

    user_stats = events.groupBy(*USER_KEYS, "event_name").agg(
        F.count("*").alias("event_count"),
        F.min(to_day()).alias("first_date"),
        F.max(to_day()).alias("last_date"),
    )
    name_stats = user_stats.groupBy("dataset", "event_name").agg(
        F.sum("event_count").alias("event_count"),
        F.count("user_pseudo_id").alias("user_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return (
        name_stats.withColumns(
            {"stage": stage_number(rules), "tidy_name": normalize_names("event_name")}
        )
        .withColumn(
            "near_stage",
            F.when(F.col("stage").isNull(), stage_number(rules, "tidy_name")),
        )
        .drop("tidy_name")
    )
