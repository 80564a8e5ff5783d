"""Streaming tables that feed the conversion metrics and reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import USER_KEYS, user_bucket
from staylens.operators.activity import event_facts, merge_activity
from staylens.operators.users import compute_daily_conversion, aggregate_user_days
from staylens.sources.releases import Draft, newest_rows
from staylens.streaming.deliveries import AppendOnlyTable, StreamingTable


def _merge_user_days(days: DataFrame) -> DataFrame:
    agg_exprs = F.sum("event_count").alias("event_count"), F.max("purchased").alias(
        "purchased"
    )
    return days.groupBy(*USER_KEYS, "event_date").agg(*agg_exprs)


USER_DAYS = AppendOnlyTable("user_days", ("dataset", "event_date"), _merge_user_days)
DAYS = AppendOnlyTable(
    "days",
    ("dataset", "report_date"),
    partial(newest_rows, keys=("dataset", "report_date")),
)
ACTIVITY = AppendOnlyTable("activity", ("dataset", "bucket"))


class DailyConversion(StreamingTable):
    """Daily event, user and purchaser counts and CVR per dataset. A late row updates only its own date."""

    name = "daily-conversion"
    ledgers = (USER_DAYS, DAYS)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*USER_KEYS, "event_date", "event_name")

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        user_days = self.extend(
            draft, USER_DAYS, aggregate_user_days(batch_df, self.rules)
        )
        DAYS.add(draft, compute_daily_conversion(_merge_user_days(user_days)))

    def read(self) -> DataFrame:
        return DAYS.read(self.releases)


class ShardActivity(StreamingTable):
    """Monthly user activity, stored per shard and `delivery` so it can be rolled up to any date range and grain.

    Rows are clustered by dataset and user `bucket`, so looking up a few users' history avoids a full scan.
    """

    name = "activity"
    ledgers = (ACTIVITY,)

    def prepare(self, events: DataFrame) -> DataFrame:
        return event_facts(events, self.rules)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        delivery = F.lit(self.releases.next_number()).alias("delivery")
        ACTIVITY.add(
            draft,
            merge_activity(batch_df, "table_suffix").select(
                "*", user_bucket(), delivery
            ),
        )

    def read(self) -> DataFrame:
        return ACTIVITY.read(self.releases)

    def of_users(self, users: DataFrame) -> DataFrame:
        """Return all activity for `users`, which must be materialized and include `bucket`. The join is null-safe."""
        keys_match = [
            F.col(f"activity.{key}").eqNullSafe(F.col(f"users.{key}"))
            for key in USER_KEYS
        ]
        return (
            ACTIVITY.near(self.releases, users)
            .alias("activity")
            .join(users.alias("users"), keys_match, "left_semi")
        )
