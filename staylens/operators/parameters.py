"""Flatten nested event parameters into tables for ad-hoc analysis and site tag validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.params import PARAM_KEYS, PARAMS, param
from staylens.functions.periods import period_of
from staylens.operators.scope import join_enabled_entries
from staylens.operators.skew import with_totals

ANALYSED_PARAMS = ("source", "medium", "age", "gender", "page_location")


def extract_event_params(
    events: DataFrame, registry: DataFrame, keys: Sequence[str] = ANALYSED_PARAMS
) -> DataFrame:
    """Return one wide row per event and enabled registry entry, with a string column for each parameter."""
    flat_cols = {
        **{f"{grain}_period": period_of(grain) for grain in Grain},
        **{
            name: F.col(name)
            for name in ("event_timestamp", "event_name", "user_pseudo_id")
        },
        **{key: param(key) for key in keys},
        "city": F.col("geo.city"),
        "device_category": F.col("device.category"),
    }
    flattened = events.select(
        "dataset", *(expr.alias(name) for name, expr in flat_cols.items())
    )
    return join_enabled_entries(flattened, registry).select(
        "ordinal", "dataset_name", *flat_cols
    )


def explode_event_params(events: DataFrame) -> DataFrame:
    """Explode events into one row per parameter entry, dropping events without parameters."""
    event_cols = ("dataset", "event_timestamp", "event_name", "user_pseudo_id")
    entries = events.select(
        *event_cols, F.posexplode(PARAMS).alias("param_index", "entry")
    )
    return entries.select(
        *event_cols,
        "param_index",
        F.col("entry.key").alias("param_key"),
        "entry.value.*",
    )


def build_event_param_catalog(events: DataFrame) -> DataFrame:
    """Profile parameter frequency and value types per dataset, event name and parameter key."""
    entries = events.select(
        "dataset",
        "event_name",
        F.col(PARAM_KEYS).alias("keys"),
        F.posexplode_outer(PARAMS).alias("index", "entry"),
    )
    key = F.col("entry.key")
    # Each event has exactly one row with index 0 (null without parameters), so the same pass also counts events.
    count_conditions: dict[str, Column] = {
        "opened_events": F.zeroifnull("index") == 0,
        "entry_count": key.isNotNull(),
        "event_count": F.array_position("keys", key) == F.col("index") + 1,
        **{
            f"{dtype}_entries": F.col(f"entry.value.{dtype}_value").isNotNull()
            for dtype in ("string", "int", "double")
        },
    }
    value_counts = entries.groupBy(
        "dataset",
        "event_name",
        key.alias("param_key"),
        F.col("entry.value.string_value").alias("text"),
    ).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    key_counts = value_counts.groupBy("dataset", "event_name", "param_key").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.count("text").alias("distinct_strings"),
    )
    counts_with_totals = with_totals(
        key_counts, ["dataset", "event_name"], "opened_events"
    )
    return counts_with_totals.filter("param_key IS NOT NULL").select(
        "dataset",
        "event_name",
        "param_key",
        "entry_count",
        "event_count",
        F.expr("event_count / total_opened_events AS coverage"),
        "string_entries",
        "int_entries",
        "double_entries",
        "distinct_strings",
    )
