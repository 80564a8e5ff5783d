"""Streaming tables for events and users."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import (
    USER_KEYS,
    first_touch_channel,
    has_user,
    is_purchase,
    origin,
)
from staylens.functions.periods import time_bucket
from staylens.operators.screening import screened
from staylens.runtime import stored
from staylens.sources.releases import Draft, newest_rows
from staylens.streaming.deliveries import AppendOnlyTable, StreamingTable

# Export metadata, not part of the event itself.
DELIVERY_COLUMNS = ("table_suffix", "exported_at")

EVENTS = AppendOnlyTable("events", ("dataset", "day"))
USERS = AppendOnlyTable(
    "users", ("dataset",), partial(newest_rows, keys=("dataset", "user_pseudo_id"))
)


def _find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    return stored(
        rows.groupBy("row_hash").count().filter("count > 1").select("row_hash"),
        "repeated-hashes",
    )


class CleanEvents(StreamingTable):
    """Events with resent rows and intraday duplicates removed, however far apart they arrive.

    Rows are duplicates if they match on all columns except `DELIVERY_COLUMNS`, so they share a dataset,
    day and hash. Each batch matches on that key first and compares full rows only for the candidates.
    All other rows are written without a shuffle.
    """

    name = "clean-events"
    ledgers = (EVENTS,)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.drop(*DELIVERY_COLUMNS)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        day = time_bucket(F.col("event_timestamp"), timedelta(days=1))
        hashed_df = batch_df.withColumns(
            {"day": day, "row_hash": F.xxhash64(*batch_df.columns)}
        )
        if self.releases.ids():
            join_keys = [*EVENTS.layout, "row_hash"]
            batch_keys_df = stored(hashed_df.select(*join_keys), "offered-rows")
            existing_keys_df = EVENTS.near(self.releases, batch_keys_df).select(
                *join_keys
            )
            matches_df = stored(
                existing_keys_df.join(batch_keys_df.distinct(), join_keys, "left_semi"),
                "matches",
            )
            candidates_df, unique_df = screened(
                hashed_df,
                _find_duplicate_hashes(batch_keys_df).union(
                    matches_df.select("row_hash")
                ),
            )
            existing_df = EVENTS.near(self.releases, matches_df).join(
                matches_df, join_keys, "left_semi"
            )
            # Apply distinct() first so duplicates are dropped map-side, before the shuffle for the comparison.
            new_df = candidates_df.distinct().subtract(existing_df[hashed_df.columns])
        else:
            candidates_df, unique_df = screened(
                hashed_df, _find_duplicate_hashes(hashed_df)
            )
            new_df = candidates_df.distinct()
        EVENTS.add(draft, unique_df.union(new_df))

    def read(self) -> DataFrame:
        return EVENTS.read(self.releases).drop("day", "row_hash")


class UserTable(StreamingTable):
    """One row per user with their first touch and activity, updated when an earlier event arrives late.

    Running aggregates live in Spark's state store, so the cost of a batch scales only with the users in it.
    """

    name = "users"
    output_mode = "update"
    ledgers = (USERS,)

    def prepare(self, events: DataFrame) -> DataFrame:
        users_df = (
            events.filter(has_user())
            .select(
                *USER_KEYS,
                origin().alias("origin"),
                is_purchase(self.rules).alias("purchased"),
            )
            .groupBy(*USER_KEYS)
            .agg(
                F.min("origin").alias("first_touch"),
                F.max("origin.timestamp").alias("last_timestamp"),
                F.count("*").alias("event_count"),
                F.max("purchased").alias("has_purchase"),
            )
        )
        return users_df.select(
            *USER_KEYS,
            first_touch_channel().alias("source_medium"),
            F.col("first_touch.timestamp").alias("first_timestamp"),
            "last_timestamp",
            "event_count",
            "has_purchase",
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        USERS.add(draft, batch_df)

    def read(self) -> DataFrame:
        return USERS.read(self.releases)
