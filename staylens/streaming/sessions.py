"""Streaming daily session metrics."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import USER_KEYS
from staylens.functions.periods import local_day, time_bucket
from staylens.operators.sessions import build_activity_spans, merge_spans
from staylens.runtime import stored
from staylens.sources.releases import Draft
from staylens.streaming.deliveries import AppendOnlyTable, StreamingTable

# SQL expressions for one session's contribution to each daily metric.
_METRIC_EXPRESSIONS = {
    "session_count": "1L",
    "purchase_sessions": "CAST(has_purchase AS bigint)",
    "event_count": "event_count",
    "total_micros": "end_timestamp - start_timestamp",
}

# Sessions are partitioned by UTC start day. Those that cross two or more midnights go to this sentinel partition.
_LONG_SESSION_PARTITION = -(2**62)


def _day_index(timestamp_col: str) -> Column:
    return time_bucket(F.col(timestamp_col), timedelta(days=1))


def _partition_day() -> Column:
    return F.when(
        _day_index("end_timestamp") - _day_index("start_timestamp") <= 1,
        _day_index("start_timestamp"),
    ).otherwise(_LONG_SESSION_PARTITION)


def _get_current_sessions(entries: DataFrame) -> DataFrame:
    session_cols = [name for name in entries.columns if name not in ("sign", "release")]
    return (
        entries.groupBy(*session_cols)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign > 0")
    )


SESSIONS = AppendOnlyTable("visits", ("dataset", "day"), _get_current_sessions)


class DailySessions(StreamingTable):
    """Session count, purchase session count, event count and total duration by local start date.

    Sessions are stored as a changelog. When new events extend a stored session or merge two, the old rows
    are retracted with `sign` -1, the result is appended with +1, and the delta is applied to the daily
    totals. Sessions are never finalized.
    """

    name = "daily-sessions"
    ledgers = (SESSIONS,)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*USER_KEYS, "event_timestamp", "event_name")

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        spans_df = stored(build_activity_spans(batch_df, self.rules), "spans")
        existing_df = self._stored_visits_near(spans_df)
        merged_df = merge_spans(spans_df.unionByName(existing_df), self.rules).select(
            *spans_df.columns
        )
        changelog_df = merged_df.withColumn("sign", F.lit(1)).unionByName(
            existing_df.withColumn("sign", F.lit(-1))
        )

        metrics_df = SESSIONS.add(
            draft, changelog_df.withColumn("day", _partition_day())
        ).select(
            "dataset",
            local_day(F.col("start_timestamp"), self.rules.utc_offset).alias(
                "start_date"
            ),
            *(
                F.expr(f"sign * ({expression})").alias(name)
                for name, expression in _METRIC_EXPRESSIONS.items()
            ),
        )
        if self.releases.ids():
            metrics_df = metrics_df.unionByName(self.read())
        daily_df = metrics_df.groupBy("dataset", "start_date").agg(
            *(F.sum(name).alias(name) for name in _METRIC_EXPRESSIONS)
        )
        draft.write("days", daily_df.filter("session_count > 0"))

    def _stored_visits_near(self, spans_df: DataFrame) -> DataFrame:
        """Return current sessions for the batch's users, from partitions whose sessions could merge with it."""
        if not self.releases.ids():
            return spans_df.limit(0)
        gap_days = math.ceil(self.rules.session_gap / timedelta(days=1))
        candidate_days = F.sequence(
            _day_index("start_timestamp") - gap_days - 1,
            _day_index("end_timestamp") + gap_days,
        )
        partitions_df = spans_df.select(
            "dataset",
            F.explode(F.array_append(candidate_days, _LONG_SESSION_PARTITION)).alias(
                "day"
            ),
        )
        changelog_df = SESSIONS.near(self.releases, partitions_df).join(
            spans_df.select(*USER_KEYS), list(USER_KEYS), "left_semi"
        )
        return _get_current_sessions(changelog_df).select(*spans_df.columns)

    def read(self) -> DataFrame:
        return self.releases.latest("days")
