"""Conversion rate (CVR) metrics: purchasing users divided by active users, and period-over-period changes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain
from staylens.functions.events import USER_KEYS, device_label, has_user, is_purchase
from staylens.functions.periods import period_of, suffix_bucket
from staylens.operators.census import without_ad_users
from staylens.rules import DEFAULT_RULES, Rules

CONVERSION_METRICS = ("active_users", "purchase_users", "cvr")

# Label for a rolled-up dimension in subtotal rows.
SUBTOTAL_LABEL = "(all)"


def count_conversions(
    users: DataFrame, *keys: str | Column, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """Count users and purchasers by `keys`. The input must have at most one row per user and key.

    Rows with a null user id produce a group but are not counted. `extra` specifies additional aggregates.
    """
    counts = users.groupBy(*keys).agg(
        *extra,
        F.count("user_pseudo_id").alias("active_users"),
        F.count_if(has_user() & F.col("purchased")).alias("purchase_users"),
    )
    return with_cvr(counts)


def sum_conversions(
    census: DataFrame, *keys: str, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """Compute the same metrics as `count_conversions` from pre-aggregated census counts."""
    counts = census.groupBy(*keys).agg(
        *extra,
        F.sum("users").alias("active_users"),
        F.expr("sum(if(purchased, users, 0)) AS purchase_users"),
    )
    return with_cvr(counts)


def with_cvr(counts: DataFrame) -> DataFrame:
    """Add the `cvr` column, which is null when there are no active users."""
    return counts.withColumn("cvr", F.try_divide("purchase_users", "active_users"))


def conversion_rate(census: DataFrame) -> DataFrame:
    """Compute active users, purchasers and CVR for each dataset and period with events."""
    return sum_conversions(census, "dataset", "period")


def conversion_rate_no_ads(census: DataFrame) -> DataFrame:
    """Compute conversion metrics excluding display ad users. Periods with no remaining events are omitted."""
    return conversion_rate(without_ad_users(census)).withColumnsRenamed(
        {name: f"{name}_no_ads" for name in CONVERSION_METRICS}
    )


def build_conversion_series(census: DataFrame) -> DataFrame:
    """Compute the metrics of `conversion_rate` and `conversion_rate_no_ads` in one pass, without a join.

    The `_no_ads` columns are null for periods where every event came from an ad user.
    """
    no_ads_aggregates = (
        F.expr("sum(users) FILTER (WHERE NOT is_ad_user) AS active_users_no_ads"),
        F.expr(
            "sum(if(purchased, users, 0)) FILTER (WHERE NOT is_ad_user) AS purchase_users_no_ads"
        ),
    )
    return sum_conversions(census, "dataset", "period", extra=no_ads_aggregates).select(
        "dataset",
        "period",
        *CONVERSION_METRICS,
        "active_users_no_ads",
        "purchase_users_no_ads",
        F.try_divide("purchase_users_no_ads", "active_users_no_ads").alias(
            "cvr_no_ads"
        ),
    )


def change_rate(rate_column: str, *partition_keys: str | Column) -> Column:
    """Return the ratio of a rate to its value in the previous available period, or null if either is null or zero."""
    previous_rate = F.lag(rate_column).over(
        Window.partitionBy(*partition_keys).orderBy("period")
    )
    return F.try_divide(F.nullifzero(rate_column), previous_rate)


def with_change_rates(series: DataFrame) -> DataFrame:
    """Add `change_rate` and `no_ads_change_rate` to the output of `build_conversion_series`.

    Periods with only ad users are not part of the no-ads series, so `no_ads_change_rate` skips them.
    """
    has_organic_events = F.col("active_users_no_ads").isNotNull()
    return series.withColumns(
        {
            "change_rate": change_rate("cvr", "dataset"),
            "no_ads_change_rate": change_rate(
                "cvr_no_ads", "dataset", has_organic_events
            ),
        }
    )


def compute_ad_conversion_gap(census: DataFrame) -> DataFrame:
    """Compare the CVR of ad and non-ad users per period, using a pooled two-proportion z-test."""
    series = build_conversion_series(census).filter("active_users > 0")
    segment_counts = series.selectExpr(
        "dataset",
        "period",
        "active_users - zeroifnull(active_users_no_ads) AS ad_users",
        "purchase_users - zeroifnull(purchase_users_no_ads) AS ad_purchase_users",
        "zeroifnull(active_users_no_ads) AS other_users",
        "zeroifnull(purchase_users_no_ads) AS other_purchase_users",
        "cvr",
    )
    ad_cvr = F.try_divide("ad_purchase_users", "ad_users")
    other_cvr = F.try_divide("other_purchase_users", "other_users")
    standard_error = F.expr(
        "sqrt(cvr * (1 - cvr) * (try_divide(1, ad_users) + try_divide(1, other_users)))"
    )
    z_score = F.try_divide(ad_cvr - other_cvr, standard_error)
    return segment_counts.withColumns(
        {"ad_cvr": ad_cvr, "other_cvr": other_cvr, "z_score": z_score}
    ).drop("cvr")


def compute_bot_filtered_conversion(
    events: DataFrame,
    grain: Grain = Grain.MONTH,
    max_daily_events: int = 100,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute conversion metrics excluding bots, along with the bot share of traffic.

    A user who exceeds `max_daily_events` on any single day is flagged as a bot in every period.
    """
    user_days = events.groupBy(*USER_KEYS, "event_date").agg(
        F.count("*").alias("events"), F.max(is_purchase(rules)).alias("purchased")
    )
    peak_daily_events = F.max("events").over(Window.partitionBy(*USER_KEYS))
    user_periods = (
        user_days.withColumn(
            "is_bot", has_user() & (peak_daily_events > max_daily_events)
        )
        .groupBy(*USER_KEYS, "is_bot", period_of(grain).alias("period"))
        .agg(F.sum("events").alias("events"), F.max("purchased").alias("purchased"))
    )
    is_human = has_user() & ~F.col("is_bot")
    bot_rows = F.sum(F.when(F.col("is_bot"), F.col("events")).otherwise(0))
    counts = user_periods.groupBy("dataset", "period").agg(
        F.count_if("is_bot").alias("bot_users"),
        bot_rows.alias("bot_rows"),
        F.try_divide(bot_rows, F.sum("events")).alias("bot_row_share"),
        F.count_if(is_human).alias("human_users"),
        F.count_if(is_human & F.col("purchased")).alias("human_purchase_users"),
    )
    return counts.withColumn(
        "human_cvr", F.try_divide("human_purchase_users", "human_users")
    )


def build_portfolio_cube(
    events: DataFrame, grain: Grain = Grain.MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of exact user counts and CVR over dataset, period and device, including all subtotals.

    `rollup_level` is a bitmask of the "(all)" dimensions: dataset = 4, period = 2, device = 1. A user can
    span periods and devices, so those are rolled up per user to avoid double counting. Users never span
    datasets, so counts are additive across datasets.
    """
    visits = (
        events.filter(has_user())
        .groupBy(
            *USER_KEYS,
            period_of(grain).alias("period"),
            device_label().alias("device_category"),
        )
        .agg(F.max(is_purchase(rules)).alias("purchased"))
    )
    grouping_sets = (
        ("period", "device_category"),
        ("period",),
        ("device_category",),
        (),
    )
    user_rollups = visits.groupingSets(
        [[*USER_KEYS, *dims] for dims in grouping_sets],
        *USER_KEYS,
        "period",
        "device_category",
    ).agg(
        F.grouping_id().cast("int").alias("level"),
        F.max("purchased").alias("purchased"),
    )
    group_keys = ["level", "period", "device_category"]
    cube = (
        count_conversions(user_rollups, "dataset", *group_keys)
        .groupingSets([["dataset", *group_keys], group_keys], "dataset", *group_keys)
        .agg(
            F.grouping("dataset").alias("all_datasets"),
            F.sum("active_users").alias("active_users"),
            F.sum("purchase_users").alias("purchase_users"),
        )
    )
    labelled = cube.select(
        F.expr("level + 4 * all_datasets AS rollup_level"),
        *(
            F.coalesce(name, F.lit(SUBTOTAL_LABEL)).alias(name)
            for name in ("dataset", "period", "device_category")
        ),
        "active_users",
        "purchase_users",
    )
    return with_cvr(labelled)


def compute_conversion_for_named_ranges(
    events: DataFrame,
    named_ranges: Mapping[str, tuple[DateRange, Grain]],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute conversion metrics for a few named shard ranges, each at its own grain, in one pass over the events."""
    range_structs = (
        F.when(
            F.col("table_suffix").between(*date_range.suffixes),
            F.struct(F.lit(name).alias("span"), period_of(grain).alias("period")),
        )
        for name, (date_range, grain) in named_ranges.items()
    )
    users = (
        events.select(*USER_KEYS, "event_name", F.inline(F.array(*range_structs)))
        .filter("span IS NOT NULL")
        .groupBy(*USER_KEYS, "span", "period")
        .agg(F.max(is_purchase(rules)).alias("purchased"))
    )
    return count_conversions(users, "span", "dataset", "period")


def compute_conversion_over_ranges(
    events: DataFrame, ranges: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact conversion metrics for any number of shard ranges in one pass over the events.

    Args:
        ranges: Distinct rows with `grain`, `first_suffix`, `last_suffix` and any columns that
            identify the range. All columns are preserved in the result.

    Each user is counted once per range, at their first shard in it: the only one whose previous shard
    precedes the range. Pre-aggregating users by (shard, previous shard) gives a table bounded by the number
    of dates, which is range-joined on month buckets. This avoids fanning out user rows for each range.
    """
    user_shards = events.groupBy(*USER_KEYS, "table_suffix", "event_date").agg(
        F.max(is_purchase(rules)).alias("purchased")
    )
    periods = (
        F.struct(F.lit(grain.value).alias("grain"), period_of(grain).alias("period"))
        for grain in Grain
    )
    preceding_window = (
        Window.partitionBy(*USER_KEYS, "period")
        .orderBy("table_suffix", "event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    purchased = F.col("purchased")
    shards_with_previous = (
        user_shards.repartition(*USER_KEYS)
        .select("*", F.inline(F.array(*periods)))
        .withColumns(
            {
                "seen_before": F.max("table_suffix").over(preceding_window),
                "bought_before": F.when(
                    purchased,
                    F.max(F.when(purchased, F.col("table_suffix"))).over(
                        preceding_window
                    ),
                ),
            }
        )
    )
    shard_counts = count_conversions(
        shards_with_previous,
        "dataset",
        "grain",
        "period",
        "table_suffix",
        "seen_before",
        "bought_before",
    )
    buckets = F.explode(
        F.sequence(suffix_bucket("first_suffix"), suffix_bucket("last_suffix"))
    )
    in_range = (
        shard_counts.withColumn("bucket", suffix_bucket("table_suffix"))
        .join(ranges.withColumn("bucket", buckets), ["grain", "bucket"])
        .filter("table_suffix BETWEEN first_suffix AND last_suffix")
    )
    counts = in_range.groupBy(*ranges.columns, "dataset", "period").agg(
        F.expr("sum(if(seen_before >= first_suffix, 0, active_users)) AS active_users"),
        F.expr(
            "sum(if(bought_before >= first_suffix, 0, purchase_users)) AS purchase_users"
        ),
    )
    return with_cvr(counts)
