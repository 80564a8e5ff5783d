"""Resolve which version of a day's export to use: intraday, daily or restated.

Arguments named `exports` take raw events, before `scope.filter_reporting_events` is applied.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain
from staylens.functions.events import SHARD_KEYS, USER_KEYS, has_user, is_purchase
from staylens.functions.periods import period_of
from staylens.operators.scope import filter_by_values
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import stored

# An intraday shard's table suffix is this prefix followed by the date.
INTRADAY_PREFIX = "intraday_"


def union_exports(*sources: DataFrame) -> DataFrame:
    """Union events from multiple sources by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def with_intraday_fallback(exports: DataFrame) -> DataFrame:
    """Use each intraday shard in place of a missing daily shard, and drop it once the daily shard exists."""
    suffix = F.col("table_suffix")
    is_intraday = suffix.startswith(INTRADAY_PREFIX)
    # Materialize the shard list so that Spark knows it is small enough to broadcast and does not shuffle the events.
    superseded = exports.filter(~is_intraday).select(
        "dataset", F.concat(F.lit(INTRADAY_PREFIX), suffix).alias("table_suffix")
    )
    current = exports.join(
        stored(superseded.distinct(), "daily-shards"), list(SHARD_KEYS), "left_anti"
    )
    daily_suffix = F.when(
        is_intraday, F.substr(suffix, F.lit(len(INTRADAY_PREFIX) + 1))
    ).otherwise(suffix)
    return current.withColumn("table_suffix", daily_suffix).select(*exports.columns)


def filter_daily_and_intraday_shards(exports: DataFrame, dates: DateRange) -> DataFrame:
    """Filter to the daily and intraday shards in a date range."""
    suffix, (start, end) = F.col("table_suffix"), dates.suffixes
    return exports.filter(
        suffix.between(start, end)
        | suffix.between(INTRADAY_PREFIX + start, INTRADAY_PREFIX + end)
    )


def get_latest_export_times(restated: DataFrame) -> DataFrame:
    """Return the latest `exported_at` for each shard. All rows of a re-export share the same timestamp."""
    return restated.groupBy(*SHARD_KEYS).agg(F.max("exported_at").alias("exported_at"))


def build_merge_versions(exports: DataFrame, restated: DataFrame) -> DataFrame:
    """Union the existing events with each shard's latest re-export.

    `counts_before` and `counts_after` flag whether a row is included before and after the merge.
    """
    latest_exports = stored(get_latest_export_times(restated), "newest-exports")
    replaced_shards = latest_exports.select(
        *SHARD_KEYS, F.lit(False).alias("counts_after")
    )
    existing = exports.join(replaced_shards, list(SHARD_KEYS), "left").fillna(
        {"counts_after": True}
    )
    updates = restated.join(
        latest_exports, [*SHARD_KEYS, "exported_at"], "left_semi"
    ).withColumn("counts_after", F.lit(True))
    return existing.withColumn("counts_before", F.lit(True)).unionByName(
        updates.withColumn("counts_before", F.lit(False))
    )


def compute_restatement_impact(
    versions: DataFrame, grain: Grain = Grain.MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute users, purchasers and CVR before and after a merge, for each affected dataset and period.

    Args:
        versions: The output of `build_merge_versions`, filtered to reporting events.
    """
    metrics = {
        "active_users": has_user(),
        "purchase_users": has_user() & is_purchase(rules),
    }
    conditions = {
        f"{name}_{phase}": cond & F.col(f"counts_{phase}")
        for phase in ("before", "after")
        for name, cond in metrics.items()
    }
    period_keys = ["dataset", "period"]
    events = versions.withColumn("period", period_of(grain))
    changed = stored(
        events.filter("counts_before != counts_after").select(*period_keys).distinct(),
        "touched-periods",
    )
    affected = filter_by_values(events, changed.select("dataset").distinct()).join(
        changed, period_keys, "left_semi"
    )
    users = affected.groupBy(*USER_KEYS, "period").agg(
        *(F.max(cond).alias(name) for name, cond in conditions.items())
    )
    period_counts = users.groupBy(*period_keys).agg(
        *(F.count_if(name).alias(name) for name in conditions)
    )
    return period_counts.select(
        "dataset",
        "period",
        *conditions,
        F.try_divide("purchase_users_before", "active_users_before").alias(
            "cvr_before"
        ),
        F.try_divide("purchase_users_after", "active_users_after").alias("cvr_after"),
    )
