"""Tests that the event store computes row counts once per release and reuses them for shard queries."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.functions.events import SHARD_KEYS
from staylens.operators import skew
from staylens.plans import delivery, loading
from staylens.plans.runs import ReportRun
from staylens.sources.event_store import EVENTS, EventStore
from tests.building import (
    YEAR_2024,
    make_registry_entry,
    make_event,
    events_of,
    make_registry_df,
)
from tests.comparing import assert_rows_equal, get_query_plan, recording_plans

DAYS = [f"2024{month:02d}{day:02d}" for month in range(1, 13) for day in range(1, 29)]


def test_seeding_small_shards_avoids_range_partitioning(spark, tmp_path):
    store = EventStore(spark, str(tmp_path), partition_by=["dataset"])

    def seed_and_read():
        store.seed(events_of(spark, [make_event(day=day) for day in DAYS]))
        return store.read()

    with recording_plans() as capture_plans:
        seeded_df, plans = capture_plans(seed_and_read)
    assert not [plan for plan in plans if "rangepartitioning" in plan]
    assert_rows_equal(seeded_df.select("table_suffix"), [(day,) for day in DAYS])


def test_merge_and_reconciliation_do_not_scan_stored_events(spark, tmp_path):
    events_df = events_of(
        spark,
        [
            make_event(),
            make_event(),
            make_event(day="20240302"),
            make_event(event_date="20240230"),
        ],
    )
    store = EventStore(spark, str(tmp_path))
    store.seed(events_df)
    for file in (tmp_path / EVENTS).rglob("*.parquet"):
        file.write_text("made unreadable for this test")
    loading.merge_restated_shards(
        store,
        events_of(spark, [make_event(day="20240302"), make_event(day="20240401")]),
    )
    run = ReportRun(
        events_df,
        make_registry_df(spark, make_registry_entry(0, "a")),
        str(tmp_path / "output"),
        YEAR_2024,
    )
    assert_rows_equal(
        delivery.count_rows_by_origin(run, store),
        [("a", "2024-03", 2, 0, 1), ("a", "2024-04", 0, 0, 1)],
    )


@pytest.mark.parametrize("partition_by", [SHARD_KEYS, ("dataset",)])
def test_row_counts_match_events_with_nulls_duplicates_and_empty_releases(
    spark, tmp_path, partition_by
):
    edge_cases = [
        make_event(dataset=None),
        make_event(dataset=""),
        make_event(day=None),
        make_event(day=""),
        make_event(event_date="x"),
        make_event(None),
    ]
    store = EventStore(spark, str(tmp_path), partition_by)
    store.seed(events_of(spark, edge_cases * 2))
    store.append(events_of(spark, []))
    store.append(
        events_of(spark, edge_cases).withColumn("line_id", F.lit(7).cast("long"))
    )
    loading.merge_restated_shards(
        store, events_of(spark, [make_event(dataset=""), make_event(day="")])
    )
    group_keys = (*SHARD_KEYS, "event_date", "is_loaded")
    expected_df = (
        store.read()
        .withColumn("is_loaded", F.col("line_id").isNotNull())
        .groupBy(*group_keys)
        .count()
    )
    assert_rows_equal(
        store.row_counts().groupBy(*group_keys).sum("size"), expected_df.collect()
    )


def test_row_counts_include_releases_without_stored_counts(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    with store.releases.draft() as draft:
        events_df = events_of(spark, [make_event()] * 2).withColumn(
            "line_id", F.lit(None).cast("long")
        )
        draft.write(EVENTS, events_df, partition_by=SHARD_KEYS)
    store.append(events_of(spark, [make_event(day="20240302")]))
    assert_rows_equal(
        store.row_counts().select("table_suffix", "size"),
        [("20240301", 2), ("20240302", 1)],
    )


@pytest.mark.parametrize(
    ("key", "max_listed", "is_listed"),
    [
        ("nullif(id % 3000, 7)", 3000, True),
        ("id % 3000", 2999, False),
        ("if(id % 5 = 0, 0, id % 3000)", 3000, False),
    ],
)
def test_key_counts_give_balanced_ranges_regardless_of_cardinality_or_skew(
    unusual_spark, monkeypatch, key, max_listed, is_listed
):
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 1000)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    df = unusual_spark.range(20_000).selectExpr(f"{key} AS key", "id")
    repartitioned_df = skew.repartition_by_balanced_ranges(
        df, "key", "id", sizes=df.groupBy("key").agg(F.count("*").alias("size"))
    )
    rows = repartitioned_df.withColumn("task", F.spark_partition_id()).collect()
    assert ("BroadcastExchange" in get_query_plan(repartitioned_df)) == is_listed
    assert sorted(row.id for row in rows) == list(range(20_000))
    assert max(Counter(row.task for row in rows).values()) <= (
        1000 if is_listed else 1500
    )
