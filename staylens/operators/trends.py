"""Latest performance metrics and conversion trends for each property."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.metrics import performance_tier
from staylens.functions.periods import month_index
from staylens.operators.conversion import change_rate
from staylens.rules import DEFAULT_RULES, Rules

MIN_TREND_MONTHS = 3


def latest_period(df: DataFrame) -> DataFrame:
    """Return the row for each dataset's own latest period, even if its data ends earlier than the others'."""
    value_cols = [name for name in df.columns if name != "dataset"]
    latest = df.groupBy("dataset").agg(
        F.max_by(F.struct(*value_cols), "period").alias("latest")
    )
    return latest.select("dataset", "latest.*")


def compute_latest_performance(
    conversion: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each dataset's latest conversion metrics, performance tier and period-over-period change."""
    return latest_period(
        conversion.withColumn("change_rate", change_rate("cvr", "dataset"))
    ).select(
        "dataset",
        F.col("period").alias("latest_period"),
        F.zeroifnull("cvr").alias("latest_cvr"),
        F.col("active_users").alias("latest_users"),
        F.col("purchase_users").alias("latest_conversions"),
        performance_tier(F.col("cvr"), rules).alias("performance_rank"),
        "change_rate",
    )


def build_comparison_summary(conversion: DataFrame, funnel: DataFrame) -> DataFrame:
    """Join each dataset's latest conversion metrics to its latest funnel's final step rate, defaulting to 0.

    If the latest period has no funnel events, the funnel rate comes from an earlier period.
    """
    completion_rates = latest_period(
        funnel.select("dataset", "period", "personal_to_completion_rate")
    )
    return (
        compute_latest_performance(conversion)
        .join(completion_rates, "dataset", "left")
        .select(
            "dataset",
            "latest_cvr",
            "latest_users",
            "latest_conversions",
            F.zeroifnull("personal_to_completion_rate").alias("funnel_completion_rate"),
        )
    )


def fit_cvr_trend(monthly_conversion: DataFrame, target_month: date) -> DataFrame:
    """Fit a linear regression to each dataset's monthly CVR, weighted by active users, and project it.

    `slope` is the change per month, and `projected_cvr` is the fitted value for `target_month`, clamped
    to [0, 1]. Datasets with users in fewer than three months are excluded.
    """
    target_index = month_index(F.lit(Grain.MONTH.label(target_month)))
    points = monthly_conversion.filter("active_users > 0").withColumn(
        "x", month_index(F.col("period")) - target_index
    )
    dataset_window = Window.partitionBy("dataset")
    total_users = F.sum("active_users").over(dataset_window)
    points_with_means = points.withColumns(
        {
            "mean_x": F.sum(F.col("x") * F.col("active_users")).over(dataset_window)
            / total_users,
            "mean_cvr": F.sum("purchase_users").over(dataset_window) / total_users,
        }
    )
    covariance = F.expr("sum(active_users * (x - mean_x) * (cvr - mean_cvr))")
    variance = F.expr("sum(active_users * (x - mean_x) * (x - mean_x))")
    trends = points_with_means.groupBy("dataset", "mean_x", "mean_cvr").agg(
        F.count("*").alias("month_count"),
        F.try_divide(covariance, variance).alias("slope"),
    )
    return trends.filter(F.col("month_count") >= MIN_TREND_MONTHS).selectExpr(
        "dataset",
        "month_count",
        "slope",
        "mean_cvr",
        "least(1, greatest(0, mean_cvr - slope * mean_x)) AS projected_cvr",
    )
