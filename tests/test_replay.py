"""Tests for replaying a stored table in batches."""

from datetime import UTC, datetime

import pytest

from staylens.streaming.deliveries import replay
from tests.building import make_event, events_of
from tests.comparing import assert_rows_equal, recording_plans


@pytest.mark.parametrize(
    ("days", "arrived"),
    [(range(1, 11), [4, 7, 10]), ([1] * 4 + [2] * 6, [4, 10]), ([1], [1])],
)
def test_replay_delivers_each_row_once_without_sorting(unusual_spark, days, arrived):
    rows = [
        make_event(at=ts, exported_at=datetime(2025, 1, day, tzinfo=UTC))
        for ts, day in enumerate(days)
    ]

    def replay_all_batches():
        for inbox, expected_count in zip(
            replay(events_of(unusual_spark, rows[::-1])), arrived, strict=True
        ):
            delivered_df = unusual_spark.read.parquet(inbox).select("event_timestamp")
            assert_rows_equal(delivered_df, [(ts,) for ts in range(expected_count)])
        return delivered_df

    with recording_plans() as capture_plans:
        assert not [
            plan
            for plan in capture_plans(replay_all_batches)[1]
            if "instalment#" in plan or "Sort" in plan
        ]
