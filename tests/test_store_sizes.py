"""Tests that the event store writes files of bounded size regardless of the number of input files."""

import pyarrow.parquet as pq

from staylens.operators import skew
from staylens.queries import runs
from tests.building import make_registry_entry, make_event, write_warehouse
from tests.comparing import assert_rows_equal


def test_large_shard_load_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 100)
    num_events = 400 * spark.sparkContext.defaultParallelism
    rows = [make_event(at=timestamp) for timestamp in range(num_events)]
    folder = write_warehouse(
        tmp_path / "tables",
        web_events=rows,
        property_registry=[make_registry_entry(0, "a")],
    )
    result_df = runs.load_and_refresh(spark, folder, output=str(tmp_path / "output"))
    assert_rows_equal(result_df, [(0, "2024-03", num_events, 0, 0, 1, 0)])
    files = (tmp_path / "output/all_events/events").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 200
