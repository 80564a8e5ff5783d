"""Forecast daily users as weekday factor x yearly seasonality x recent level.

The model is fitted with window functions over one row per dataset and day. The `known` column holds the
user count on training days and is null otherwise, so later events cannot leak into a forecast.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import DateRange
from staylens.operators.users import FOUR_WEEK_DAYS, count_daily_users

DAYS_PER_YEAR = 365.25
LEVEL_HALF_LIFE_DAYS = 10
# Prior strength: a site's own pattern outweighs the prior once it is based on more users than this.
PRIOR_USERS = 50
MIN_SEASON = 0.2


def _with_weekday_factor(daily_users: DataFrame) -> DataFrame:
    """Add the ratio of each weekday's users to the site mean, shrunk towards the portfolio ratio for small sites."""
    weekday_window = Window.partitionBy(F.dayofweek("report_date"))
    site_weekday_window = Window.partitionBy("dataset", F.dayofweek("report_date"))
    train_mean = F.when(
        F.col("known").isNotNull(), F.avg("known").over(Window.partitionBy("dataset"))
    )
    portfolio_factor = (F.sum("known").over(weekday_window) + PRIOR_USERS) / (
        F.sum("mean").over(weekday_window) + PRIOR_USERS
    )
    observed_users = F.sum("known").over(site_weekday_window)
    expected_users = F.sum("mean").over(site_weekday_window)
    site_factor = (observed_users + F.col("portfolio") * PRIOR_USERS) / (
        expected_users + PRIOR_USERS
    )
    return (
        daily_users.withColumn("mean", train_mean)
        .withColumn("portfolio", portfolio_factor)
        .withColumn("weekday", F.coalesce(site_factor, "portfolio", F.lit(1.0)))
    )


def _with_season_factor(daily_users: DataFrame) -> DataFrame:
    """Add a yearly sinusoid fitted per site by ridge regression, which dampens it when history is sparse."""
    site_window = Window.partitionBy("dataset")
    is_train = F.col("known").isNotNull()
    angle = F.unix_date("report_date") * (2 * math.pi / DAYS_PER_YEAR)

    def demean(feature: Column) -> Column:
        return feature - F.avg(F.when(is_train, feature)).over(site_window)

    def sum_over_site(expression: str) -> Column:
        return F.sum(F.expr(expression)).over(site_window)

    ridge_penalty = F.sum("mean").over(site_window) * 0.02 + PRIOR_USERS
    moments = daily_users.withColumns(
        {"s": demean(F.sin(angle)), "c": demean(F.cos(angle))}
    ).withColumns(
        {
            "ss": sum_over_site("mean * s * s") + ridge_penalty,
            "cc": sum_over_site("mean * c * c") + ridge_penalty,
            "sc": sum_over_site("mean * s * c"),
            "sy": sum_over_site("(known / weekday - mean) * s"),
            "cy": sum_over_site("(known / weekday - mean) * c"),
        }
    )
    seasonal_effect = F.expr(
        "((sy * cc - cy * sc) * s + (cy * ss - sy * sc) * c) / (ss * cc - sc * sc)"
    )
    return moments.select(
        *daily_users.columns,
        F.greatest(seasonal_effect + 1, F.lit(MIN_SEASON)).alias("season")
    )


def forecast_daily_users(
    events: DataFrame, dates: DateRange, horizon_days: int = FOUR_WEEK_DAYS
) -> DataFrame:
    """Forecast the last `horizon_days` of the range from earlier days, for each dataset with events by the cutoff.

    Each forecast row also includes `actual_users`. End the range in the future for a live forecast,
    or today for a backtest.
    """
    cutoff = dates.end - timedelta(days=horizon_days)
    is_train = F.col("report_date").between(F.col("first_day"), F.lit(cutoff))
    daily_users = count_daily_users(events, dates).filter(F.col("first_day") <= cutoff)
    history = daily_users.withColumn("known", F.when(is_train, F.col("active_users")))
    with_factors = _with_season_factor(_with_weekday_factor(history))

    site_window = Window.partitionBy("dataset")
    factor = F.col("weekday") * F.col("season")
    decay = F.when(
        is_train,
        F.pow(0.5, F.datediff(F.lit(cutoff), "report_date") / LEVEL_HALF_LIFE_DAYS),
    )
    level = F.zeroifnull(
        F.try_divide(
            F.sum(decay * F.col("known")).over(site_window),
            F.sum(decay * factor).over(site_window),
        )
    )
    forecasts = with_factors.select(
        "dataset",
        F.col("report_date").alias("forecast_date"),
        F.col("active_users").alias("actual_users"),
        (level * factor).alias("forecast_users"),
    )
    return forecasts.filter(F.col("forecast_date") > cutoff)
