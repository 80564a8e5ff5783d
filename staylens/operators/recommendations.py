"""Dashboard recommendations: prioritized findings for each property, with their estimated impact.

Each finding compares a rate with a benchmark. It is reported only if the shortfall is statistically
significant, which avoids false alarms on small sites. Findings are ranked by the additional bookings
that closing the gap would bring in one period.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain
from staylens.functions.metrics import format_percent
from staylens.operators.funnel import STAGE_COUNTS, STEP_RATES
from staylens.operators.scope import get_enabled_entries
from staylens.operators.trends import compute_latest_performance, latest_period
from staylens.rules import DEFAULT_RULES, Rules, Stage

MIN_Z_SCORE = 2.0
# Exports arrive late, so a period that starts within this interval of the range's end may still be empty.
EXPORT_GRACE = timedelta(days=7)

# Message templates by topic. The format arguments are the subject, the observed rate and the benchmark.
ADVICE = {
    "tier": "CVR in %1$s is %2$s, under the %3$s floor: review prices, availability and the booking path.",
    "trend": "CVR fell to %2$s in %1$s from %3$s: check what changed on the site and in its campaigns.",
    "funnel": "%2$s get from %1$s, against %3$s at the other properties: simplify this step and check its tag.",
    "channel": "%1$s converts at %2$s against %3$s for the other channels: review its targeting and landing pages.",
    "stale": "No events have arrived since %1$s: check the export.",
    "no_data": "No events arrived in the range: check the dataset and its export.",
    "watch": "CVR is in the Low tier, but on too few users to be sure: look again next period.",
    "on_track": "Nothing lags by more than chance explains: keep the current course.",
}


def _with_leave_one_out_benchmark(
    df: DataFrame, total_successes: Column, total_trials: Column
) -> DataFrame:
    """Add a benchmark rate computed from the rest of each row's group."""
    other_trials = total_trials - F.col("trials")
    benchmark = F.try_divide(total_successes - F.col("successes"), other_trials)
    return df.withColumns({"benchmark": benchmark, "benchmark_trials": other_trials})


def _compare_latest_period(conversion: DataFrame, rules: Rules) -> list[DataFrame]:
    period_window = Window.partitionBy("dataset").orderBy("period")
    latest = latest_period(
        conversion.select(
            "dataset",
            "period",
            F.col("purchase_users").alias("successes"),
            F.col("active_users").alias("trials"),
            F.lag("cvr").over(period_window).alias("benchmark"),
            F.lag("active_users").over(period_window).alias("benchmark_trials"),
            F.lit(1.0).alias("bookings_per_success"),
        )
    ).withColumnRenamed("period", "subject")
    tier_benchmark = {
        "benchmark": F.lit(rules.low_cvr),
        "benchmark_trials": F.lit(None).cast("long"),
    }
    return [
        latest.withColumn("topic", F.lit("trend")),
        latest.withColumns({**tier_benchmark, "topic": F.lit("tier")}),
    ]


def _compare_funnel_steps(funnel: DataFrame) -> DataFrame:
    totals = funnel.groupBy("dataset").agg(
        *(F.sum(name).alias(name) for name in STAGE_COUNTS),
        F.count("*").alias("periods"),
    )
    steps = (
        F.struct(
            F.lit(f"{stage.previous.label} to {stage.label}").alias("subject"),
            F.least(stage.count_column, stage.previous.count_column).alias("successes"),
            F.col(stage.previous.count_column).alias("trials"),
        )
        for stage in STEP_RATES.values()
    )
    completion_col = Stage.COMPLETION.count_column
    step_window = Window.partitionBy("subject")
    total_successes = F.sum("successes").over(step_window)
    total_trials = F.sum("trials").over(step_window)
    completion_rate = F.least(
        F.try_divide(F.sum(completion_col).over(step_window), total_successes),
        F.lit(1.0),
    )
    per_step = totals.select(
        "dataset",
        completion_col,
        "periods",
        F.lit("funnel").alias("topic"),
        F.inline(F.array(*steps)),
    )
    benchmarked = _with_leave_one_out_benchmark(per_step, total_successes, total_trials)
    return benchmarked.withColumn(
        "bookings_per_success", completion_rate / F.col("periods")
    ).drop(completion_col, "periods")


def _compare_channels(traffic: DataFrame, conversion: DataFrame) -> DataFrame:
    channels = traffic.groupBy("dataset", F.col("source_medium").alias("subject")).agg(
        F.sum("purchase_users").alias("successes"), F.sum("total_users").alias("trials")
    )
    totals = conversion.groupBy("dataset").agg(
        F.sum("purchase_users").alias("purchasers"),
        F.sum("active_users").alias("users"),
        F.count("*").alias("periods"),
    )
    benchmarked = _with_leave_one_out_benchmark(
        channels.join(totals, "dataset"), F.col("purchasers"), F.col("users")
    )
    per_period = benchmarked.selectExpr(
        "*", "'channel' AS topic", "1 / periods AS bookings_per_success"
    )
    return per_period.drop("purchasers", "users", "periods")


def _select_top_findings(comparisons: DataFrame, min_z_score: float) -> DataFrame:
    """Select the highest-impact significant shortfall per dataset and topic.

    A benchmark with null `benchmark_trials` is treated as a fixed target.
    """
    two_sample_rate = F.expr(
        "try_divide(successes + benchmark * benchmark_trials, trials + benchmark_trials)"
    )
    pooled_rate = F.coalesce(two_sample_rate, "benchmark")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.expr("try_divide(1, trials) + zeroifnull(try_divide(1, benchmark_trials))")
    )
    shortfall = F.col("benchmark") - F.col("observed")
    impact_window = Window.partitionBy("dataset", "topic").orderBy(
        F.desc("bookings_at_stake"), "subject"
    )
    return (
        comparisons.withColumn("observed", F.try_divide("successes", "trials"))
        .filter(F.try_divide(shortfall, F.sqrt(variance)) >= min_z_score)
        .withColumn(
            "bookings_at_stake",
            shortfall * F.col("trials") * F.col("bookings_per_success"),
        )
        .withColumn("place", F.row_number().over(impact_window))
        .filter("place = 1")
        .select(
            "dataset", "topic", "subject", "observed", "benchmark", "bookings_at_stake"
        )
    )


def _find_stale_exports(
    conversion: DataFrame, dates: DateRange, grain: Grain
) -> DataFrame:
    """Find datasets whose latest period precedes the one expected at the range's end, regardless of other datasets."""
    in_range = conversion.filter(F.col("period") <= grain.label(dates.end))
    latest = in_range.groupBy("dataset").agg(F.max("period").alias("subject"))
    expected_period = grain.label(dates.end - EXPORT_GRACE)
    return latest.filter(F.col("subject") < expected_period).select(
        "dataset", F.lit("stale").alias("topic"), "subject"
    )


def build_recommendations(
    conversion: DataFrame,
    funnel: DataFrame,
    traffic: DataFrame,
    registry: DataFrame,
    dates: DateRange,
    grain: Grain = Grain.MONTH,
    min_z_score: float = MIN_Z_SCORE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build at least one recommendation per enabled registry entry, at most one per topic, ranked by `priority`.

    The topics are "tier" (latest CVR vs. the low threshold), "trend" (vs. the previous period),
    "funnel" (a step vs. the other properties) and "channel" (a channel vs. the property's other
    channels). The last two are evaluated over all of `dates`, with impact averaged per period. A
    "stale" export ranks first because it makes the other findings unreliable. Entries without
    findings fall back to "no_data", "watch" or "on_track".
    """
    comparisons = [
        *_compare_latest_period(conversion, rules),
        _compare_funnel_steps(funnel),
        _compare_channels(traffic, conversion),
    ]
    findings = _select_top_findings(
        reduce(DataFrame.unionByName, comparisons), min_z_score
    )
    findings = findings.unionByName(
        _find_stale_exports(conversion, dates, grain), allowMissingColumns=True
    )
    tier = F.col("performance_rank")
    fallback_topic = (
        F.when(tier.isNull(), "no_data")
        .when(tier == "Low", "watch")
        .otherwise("on_track")
    )
    entry_findings = (
        get_enabled_entries(registry)
        .join(compute_latest_performance(conversion, rules), "dataset", "left")
        .join(findings, "dataset", "left")
        .withColumn("topic", F.coalesce("topic", fallback_topic))
    )
    template = F.map_from_arrays(F.lit(list(ADVICE)), F.lit(list(ADVICE.values())))[
        F.col("topic")
    ]
    message = F.printf(
        template,
        F.col("subject"),
        format_percent(F.col("observed")),
        format_percent(F.col("benchmark")),
    )
    priority_window = Window.partitionBy("ordinal").orderBy(
        F.desc_nulls_first("bookings_at_stake"), "topic"
    )
    return entry_findings.select(
        "ordinal",
        "dataset_name",
        "latest_period",
        "performance_rank",
        F.row_number().over(priority_window).alias("priority"),
        "topic",
        "subject",
        "observed",
        "benchmark",
        "bookings_at_stake",
        message.alias("recommendation"),
    )
