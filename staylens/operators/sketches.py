"""Approximate metrics from fixed-size sketches, for dashboards where shuffling all users would be too slow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.events import (
    USER_KEYS,
    device_label,
    has_user,
    is_purchase,
    lookup_by_dataset,
)
from staylens.functions.params import integer_param, param
from staylens.functions.periods import period_of, rollup_periods
from staylens.operators.conversion import SUBTOTAL_LABEL, with_cvr
from staylens.operators.pages import TOP_PAGES, rank_top_pages, get_web_page_views
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import stored

# Distinct-count sketches have 2^14 buckets, for a standard error of about 0.8%.
SKETCH_BITS = 14
# The error in a page's count is at most 3.5 / TRACKED_PAGES of its dataset's views.
TRACKED_PAGES = 2000
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MEDIA_PER_BLOCK = 32


def _user_hash() -> Column:
    """Hash the user key, because sketches ignore the empty string, which is a valid user ID."""
    return F.when(has_user(), F.xxhash64(*USER_KEYS))


def _user_sketches(rules: Rules) -> tuple[Column, Column]:
    users = F.hll_sketch_agg(_user_hash(), SKETCH_BITS)
    purchasers = F.hll_sketch_agg(F.when(is_purchase(rules), _user_hash()), SKETCH_BITS)
    return users, purchasers


def approx_conversion_rate(
    events: DataFrame, grain: Grain = Grain.MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate users, purchasers and CVR per dataset and period, alongside the exact event count."""
    users, purchasers = _user_sketches(rules)
    estimates = events.groupBy("dataset", period_of(grain).alias("period")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(users).alias("active_users"),
        F.hll_sketch_estimate(purchasers).alias("purchase_users"),
    )
    return with_cvr(estimates)


def build_daily_user_sketches(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build HyperLogLog sketches of users and purchasers per dataset and day, at most 16 KB each."""
    users, purchasers = _user_sketches(rules)
    by_day = events.filter(has_user()).groupBy("dataset", "event_date")
    return by_day.agg(users.alias("users"), purchasers.alias("purchasers"))


def roll_up_user_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate users by month, quarter and in total, per dataset and for the portfolio, from daily sketches.

    Sketch union is idempotent, so duplicate days are counted once.
    """
    periods = sketches.select(
        "*", F.explode(rollup_periods(period_of(Grain.MONTH))["period"]).alias("period")
    )
    rollup = periods.groupingSets(
        [["dataset", "period"], ["period"]], "dataset", "period"
    ).agg(
        (F.grouping("dataset") == 1).alias("is_portfolio"),
        F.size(F.collect_set("event_date")).cast("long").alias("days_covered"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        F.hll_sketch_estimate(F.hll_union_agg("purchasers")).alias("purchase_users"),
    )
    return rollup.fillna({"dataset": SUBTOTAL_LABEL}).select(
        "is_portfolio",
        "dataset",
        "period",
        "days_covered",
        "active_users",
        "purchase_users",
    )


def approx_top_pages(
    events: DataFrame,
    limit: int = TOP_PAGES,
    max_items_tracked: int = TRACKED_PAGES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each dataset's most viewed pages with frequent-items sketches, alongside its exact `total_views`.

    Paths are hash-bucketed into about 1.5 * `limit` sketches. A saturated sketch reports only pages whose counts
    exceed its error bound, so each also emits its minimum path as a fallback with a count of 1. Any unreported
    page is within the error bound of that count, so the result is filled without an exact per-path aggregation.
    """
    top_k = F.call_function(
        "approx_top_k", F.col("page_path"), F.lit(limit), F.lit(max_items_tracked)
    )
    fallback = F.struct(
        F.min("page_path").alias("item"), F.lit(1).cast("long").alias("count")
    )
    sketches = (
        get_web_page_views(events, rules)
        .groupBy("dataset", F.pmod(F.xxhash64("page_path"), limit + limit // 2))
        .agg(
            F.count("*").alias("views"),
            F.array_append(top_k, fallback).alias("candidates"),
        )
    )
    pages = (
        sketches.withColumn(
            "total_views", F.sum("views").over(Window.partitionBy("dataset"))
        )
        .selectExpr(
            "dataset", "total_views", "inline(candidates) AS (page_path, page_views)"
        )
        .groupBy("dataset", "page_path", "total_views")
        .agg(F.max("page_views").alias("page_views"))
    )
    ranked = rank_top_pages(pages, "dataset", limit=limit)
    return ranked.select(
        "dataset", "page_rank", "page_path", "page_views", "total_views"
    )


def approx_engagement_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of engagement time per dataset and device."""
    percentiles = (50, 90, 99)
    engagement_times = events.select(
        "dataset",
        device_label().alias("device_category"),
        integer_param("engagement_time_msec").alias("msec"),
    )
    quantiles = F.percentile_approx(
        "msec", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        engagement_times.filter("msec IS NOT NULL")
        .groupBy("dataset", "device_category")
        .agg(
            F.count("*").alias("reading_count"),
            *(
                quantiles[index].alias(f"p{percentile}_msec")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection user counts for each pair of media in a dataset.

    Self-joins one theta sketch per medium rather than user-level rows. Each output row is a cell of the overlap
    matrix, which is computed in square blocks to distribute datasets with many media across tasks.
    """
    sketches = stored(
        events.select(
            "dataset", param("medium").alias("medium"), _user_hash().alias("user")
        )
        .dropna()
        .groupBy("dataset", "medium")
        .agg(F.theta_sketch_agg("user", SKETCH_BITS).alias("users")),
        "media-sketches",
    )
    # Assign blocks by hashing only the medium name, so no single task has to gather all of a dataset's sketches.
    last_blocks = {
        dataset: count // MEDIA_PER_BLOCK
        for dataset, count in sketches.groupBy("dataset").count().collect()
    }
    sketches = sketches.withColumn("last_block", lookup_by_dataset(last_blocks, "long"))
    sketches = sketches.withColumn(
        "block", F.pmod(F.xxhash64("medium"), F.col("last_block") + 1)
    )
    row_blocks = sketches.selectExpr(
        "dataset",
        "medium AS medium_a",
        "users AS a",
        "block AS row",
        "explode(sequence(block, last_block)) AS col",
    )
    col_blocks = sketches.selectExpr(
        "dataset",
        "medium AS medium_b",
        "users AS b",
        "explode(sequence(0, block)) AS row",
        "block AS col",
    )
    union_count = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_count = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        row_blocks.join(col_blocks, ["dataset", "row", "col"])
        .filter("row < col OR medium_a < medium_b")
        .withColumns(
            {
                "medium_a": F.least("medium_a", "medium_b"),
                "medium_b": F.greatest("medium_a", "medium_b"),
            }
        )
        .withColumns(
            {
                "either_users": union_count,
                "both_users": F.least(intersection_count, union_count),
            }
        )
        .select("dataset", "medium_a", "medium_b", "either_users", "both_users")
    )
