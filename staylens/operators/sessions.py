"""Sessionization: group each user's events into sessions, split by inactivity longer than the session gap.

Events are pre-aggregated per user and time bucket, with buckets one session gap wide. A bucket cannot contain
a longer gap, so it belongs to a single session, and the window that merges a user's buckets sees at most 48
rows per day regardless of event volume. Events without a user ID are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import to_micros
from staylens.functions.events import (
    USER_KEYS,
    has_user,
    is_page_view,
    is_purchase,
    page_paths,
)
from staylens.functions.periods import time_bucket
from staylens.rules import DEFAULT_RULES, Rules

# Aggregate function applied to each column when activity spans are merged.
_SPAN_AGGREGATIONS = {
    "start_timestamp": F.min,
    "end_timestamp": F.max,
    "event_count": F.sum,
    "page_views": F.sum,
    "has_purchase": F.max,
    "first_view": F.min,
    "last_view": F.max,
}


def _span_agg_exprs(spans: DataFrame) -> list[Column]:
    return [
        agg_func(name).alias(name)
        for name, agg_func in _SPAN_AGGREGATIONS.items()
        if name in spans.columns
    ]


def build_activity_spans(
    events: DataFrame, rules: Rules = DEFAULT_RULES, **extra_cols: Column
) -> DataFrame:
    """Aggregate events per user and time bucket into time bounds, event count, purchase flag and any `extra_cols`."""
    event_spans = events.filter(has_user()).select(
        *USER_KEYS,
        time_bucket(F.col("event_timestamp"), rules.session_gap).alias("slot"),
        F.col("event_timestamp").alias("start_timestamp"),
        F.col("event_timestamp").alias("end_timestamp"),
        F.lit(1).alias("event_count"),
        is_purchase(rules).alias("has_purchase"),
        *(expr.alias(name) for name, expr in extra_cols.items()),
    )
    return (
        event_spans.groupBy(*USER_KEYS, "slot")
        .agg(*_span_agg_exprs(event_spans))
        .drop("slot")
    )


def merge_spans(spans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge each user's possibly overlapping spans into sessions with a 1-based `session_no`."""
    user_window = Window.partitionBy(*USER_KEYS).orderBy("start_timestamp")
    prev_max_end = F.max("end_timestamp").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.try_subtract("start_timestamp", prev_max_end) <= to_micros(
        rules.session_gap
    )
    sessionized = spans.withColumn(
        "opens_visit", F.when(is_same_session, 0).otherwise(1)
    ).withColumn("session_no", F.sum("opens_visit").over(user_window).cast("int"))
    return sessionized.groupBy("dataset", "user_pseudo_id", "session_no").agg(
        *_span_agg_exprs(spans)
    )


def sessionize_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per session with its time bounds, event count, page views and purchase flag."""
    return merge_spans(
        build_activity_spans(events, rules, page_views=is_page_view(rules).cast("int")),
        rules,
    )


def compute_landing_page_conversion(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute sessions, bounces and conversions per landing page. A bounce is a session with one distinct view."""
    events_with_path = events.withColumn(
        "path", F.explode_outer(F.when(is_page_view(rules), page_paths()))
    )
    view = F.when(F.col("path").isNotNull(), F.struct("event_timestamp", "path"))
    sessions = merge_spans(
        build_activity_spans(events_with_path, rules, first_view=view, last_view=view),
        rules,
    )
    counts = (
        sessions.filter("first_view IS NOT NULL")
        .groupBy("dataset", F.col("first_view.path").alias("landing_path"))
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("first_view") == F.col("last_view")).alias(
                "bounce_sessions"
            ),
            F.count_if("has_purchase").alias("purchase_sessions"),
        )
    )
    return counts.selectExpr(
        "*",
        "bounce_sessions / session_count AS bounce_rate",
        "purchase_sessions / session_count AS session_cvr",
    )
