"""Tests that partition sizes stay bounded as the table grows, since each task sorts the events it reads."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staylens.operators import activity, skew
from staylens.plans.runs import ReportRun
from staylens.queries import runs
from staylens.runtime import (
    EVENT_SPLIT_SETTING,
    SPLIT_SETTING,
    configure_event_split_size,
)
from tests.building import make_registry_entry, make_event, write_warehouse
from tests.comparing import assert_matches_sql

REPORT_JOBS = [
    runs.publish_current_reports,
    runs.comparison_refresh,
    runs.monthly_refresh,
    runs.quarterly_refresh,
]


@pytest.mark.parametrize(
    ("given", "used"),
    [("134217728b", "8388608"), ("1GB", "8388608"), ("1m", "1m"), ("9", "9")],
)
def test_split_size_is_capped_but_never_increased(spark, given, used):
    session = spark.newSession()
    session.conf.set(SPLIT_SETTING, given)
    configure_event_split_size(session)
    assert session.conf.get(SPLIT_SETTING) == used


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_user_summary_splits_large_file_across_partitions(
    spark, tmp_path, monkeypatch, job
):
    rows = [make_event(f"u{i}", at=i) for i in range(2000)]
    folder = write_warehouse(
        tmp_path, web_events=rows, property_registry=[make_registry_entry(0, "a")]
    )
    events_path = tmp_path / "web_events.parquet"
    pq.write_table(pq.read_table(events_path), events_path, row_group_size=100)
    session = spark.newSession()
    session.conf.set(EVENT_SPLIT_SETTING, str(events_path.stat().st_size // 20))

    def check_partitions_and_abort(report_run):
        partition_sizes_df = report_run.scoped_events.groupBy(
            F.spark_partition_id()
        ).count()
        max_rows, total_rows = partition_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
        assert max_rows <= 300 and total_rows == len(rows)
        raise OSError("stopped")

    monkeypatch.setattr(ReportRun, "census", check_partitions_and_abort)
    with pytest.raises(OSError, match="stopped"):
        job(session, folder)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            runs.comparison_refresh, runs.COMPARISON_REFRESH_SQL, id="comparison"
        ),
        pytest.param(runs.monthly_refresh, runs.MONTHLY_REFRESH_SQL, id="monthly"),
        pytest.param(
            runs.quarterly_refresh, runs.QUARTERLY_REFRESH_SQL, id="quarterly"
        ),
    ],
)
def test_user_summary_repartitions_large_row_group_before_sorting(
    spark, tmp_path, monkeypatch, job, sql
):
    event_names = ("first_visit", "purchase", *["page_view"] * 5)
    mediums = ("cpm", "organic", None, "email")
    users = [user for i in range(1000) for user in ("crawler", None, f"u{i % 401}")]
    rows = [
        make_event(
            users[i],
            event_names[i % 7],
            f"20240{i % 5 + 2}01",
            i,
            medium=mediums[i % 4],
        )
        for i in range(3000)
    ]
    folder = write_warehouse(
        tmp_path, web_events=rows, property_registry=[make_registry_entry(0, "a")]
    )
    assert pq.read_metadata(tmp_path / "web_events.parquet").num_row_groups == 1
    session = spark.newSession()
    original_rolled_up = activity.rolled_up
    partition_sizes = []
    session.conf.set(skew.ROWS_PER_SALT_SETTING, "50")

    def record_sizes_and_roll_up(facts_df, grain):
        partition_sizes.extend(
            row["count"]
            for row in facts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_rolled_up(facts_df, grain)

    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 250)
    monkeypatch.setattr(activity, "rolled_up", record_sizes_and_roll_up)
    assert assert_matches_sql(job(session, folder), sql, folder)
    assert max(partition_sizes) < 500 and sum(partition_sizes) == len(rows)
