"""Column expressions that derive an event's user, funnel stage, channel and page."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.params import param
from staylens.rules import Rules, Stage

# A browser id is only unique within its dataset. It comes first because sorts compare a
# prefix of the leading key, and ids differ in their first bytes while dataset names do not.
USER_KEYS = ("user_pseudo_id", "dataset")

# Bucket count for persisted user tables, small enough to list every bucket in a filter.
USER_BUCKETS = 512

# A shard is one dataset's export for one day.
SHARD_KEYS = ("dataset", "table_suffix")

# Labels for a missing source, medium and device.
DIRECT_SOURCE = "(direct)"
NO_MEDIUM = "(none)"
NOT_SET = "(not set)"
DIRECT_CHANNEL = f"{DIRECT_SOURCE} / {NO_MEDIUM}"


@cache
def has_user() -> Column:
    return F.col("user_pseudo_id").isNotNull()


def lookup_by_dataset(
    values: Mapping[str, float], value_type: str = "double"
) -> Column:
    """Look up each row's dataset in a driver-side mapping with one value per registered dataset."""
    lookup_map = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return lookup_map.cast(f"map<string, {value_type}>")[F.col("dataset")]


@cache
def user_bucket() -> Column:
    return F.pmod(F.hash(*USER_KEYS), USER_BUCKETS).alias("bucket")


@cache
def is_purchase(rules: Rules) -> Column:
    return F.col("event_name").isin(*rules.purchase_events)


@cache
def is_page_view(rules: Rules) -> Column:
    return F.col("event_name") == rules.page_view_event


@cache
def in_stage(rules: Rules, *stages: Stage) -> Column:
    """Check whether the event belongs to any of the given funnel stages. Event names must match exactly."""
    return F.col("event_name").isin(*rules.events_of(*stages))


@cache
def stage_number(rules: Rules, column: str = "event_name") -> Column:
    """Return the 1-based funnel stage for an event name, or null if it has none."""
    return F.coalesce(
        *(
            F.when(F.col(column).isin(*rules.events_of(stage)), stage.value)
            for stage in Stage
        )
    )


@cache
def acquisition(rules: Rules) -> Column:
    """Return a (timestamp, medium) struct for a first visit, else null. The per-user minimum is the acquisition."""
    first_visit = F.struct(
        F.col("event_timestamp").alias("timestamp"), param("medium").alias("medium")
    )
    return F.when(in_stage(rules, Stage.FIRST_VISIT), first_visit)


@cache
def origin() -> Column:
    """Return a (timestamp, source, medium) struct for any event. The per-user minimum is the first touch.

    Source and medium are each read from the event parameters, falling back to `traffic_source`.
    """
    fields = (
        F.coalesce(param(name), f"traffic_source.{name}").alias(name)
        for name in ("source", "medium")
    )
    return F.struct(F.col("event_timestamp").alias("timestamp"), *fields)


def is_ad_medium(medium: Column, rules: Rules) -> Column:
    """Check whether a medium indicates display advertising; false for null."""
    return F.coalesce(medium.contains(rules.ad_marker), F.lit(False))


def channel_label(source: Column, medium: Column) -> Column:
    return F.concat(
        F.coalesce(source, F.lit(DIRECT_SOURCE)),
        F.lit(" / "),
        F.coalesce(medium, F.lit(NO_MEDIUM)),
    )


@cache
def first_touch_channel() -> Column:
    """Return the channel label for the `origin` struct in the `first_touch` column. Null maps to direct."""
    return channel_label(F.col("first_touch.source"), F.col("first_touch.medium"))


@cache
def is_touch() -> Column:
    """Check whether the event's own parameters specify a non-direct source."""
    return param("source") != DIRECT_SOURCE


@cache
def touch_channel() -> Column:
    """Return the channel label for an event that satisfies `is_touch`."""
    return channel_label(param("source"), param("medium"))


@cache
def page_paths() -> Column:
    """Return an array containing the path of `page_location` if it is an absolute HTTP(S) URL.

    The path is not decoded or trimmed. Exploding the array filters rows and extracts the path
    with a single regex match.
    """
    return F.regexp_extract_all(
        param("page_location"), F.lit("^https?://[^/?#]*([^?#]*)"), 1
    )


@cache
def viewed_path(rules: Rules) -> Column:
    """Return the URL path of a page view; null for other events or if no path can be extracted."""
    return F.when(is_page_view(rules), F.get(page_paths(), 0))


@cache
def device_label() -> Column:
    return F.coalesce("device.category", F.lit(NOT_SET))
