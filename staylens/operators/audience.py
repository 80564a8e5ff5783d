"""Audience demographics by age, gender, device and city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.skew import with_share_low_cardinality

# Maps each demographic type to its profile column.
DIMENSIONS = {
    "age": "age_group",
    "gender": "gender",
    "city": "city",
    "device": "device_category",
}
STANDARD_DIMENSIONS = ("age", "gender", "device")


def user_profiles(activity: DataFrame) -> DataFrame:
    """Return each user's attributes and purchase flag per period, based on events with parameters.

    Conflicting values resolve to the lexicographic maximum rather than the latest, e.g. "tablet" over "mobile".
    """
    profiles = activity.filter("profile_purchased IS NOT NULL").withColumnRenamed(
        "profile_purchased", "has_purchase"
    )
    return profiles.select(
        "dataset", "period", "user_pseudo_id", *DIMENSIONS.values(), "has_purchase"
    )


def select_dimensions(
    census: DataFrame, dimensions: Sequence[str] = STANDARD_DIMENSIONS
) -> DataFrame:
    """Drop the profile columns that the given demographic types do not need."""
    return census.drop(
        *(column for name, column in DIMENSIONS.items() if name not in dimensions)
    )


def audience_counts(
    census: DataFrame, dimensions: Sequence[str] = STANDARD_DIMENSIONS
) -> DataFrame:
    """Compute users, purchasers and CVR for each value of each demographic type.

    Profiles with a null value are excluded from that type's counts and shares. The profile built from
    events without a user id does not count as a user, but its purchase is counted.
    """
    unpivoted = census.withColumn(
        "purchasers", F.col("profile_purchased") * F.col("visitors")
    ).unpivot(
        ["dataset", "period", "users", "purchasers"],
        [F.col(DIMENSIONS[name]).alias(name) for name in dimensions],
        "demographic_type",
        "demographic_value",
    )
    return (
        unpivoted.filter("demographic_value IS NOT NULL")
        .groupBy("dataset", "period", "demographic_type", "demographic_value")
        .agg(
            F.sum("users").alias("total_users"),
            F.sum("purchasers").alias("purchase_users"),
        )
        .withColumn("cvr", F.try_divide("purchase_users", "total_users"))
    )


def audience_breakdown(
    census: DataFrame,
    dimensions: Sequence[str] = STANDARD_DIMENSIONS,
    is_small: bool = False,
) -> DataFrame:
    """Return `audience_counts` with each value's share of users within its dataset, period and demographic type."""
    group_keys = ["dataset", "period", "demographic_type"]
    return with_share_low_cardinality(
        audience_counts(census, dimensions),
        group_keys,
        "total_users",
        "percentage",
        is_small,
    )


def audience_by_city(census: DataFrame) -> DataFrame:
    """Return the `audience_breakdown` metrics for each city."""
    return (
        audience_breakdown(census, ["city"])
        .drop("demographic_type")
        .withColumnRenamed("demographic_value", "city")
    )
