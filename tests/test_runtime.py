"""Tests for checkpoint locations and the durability of intermediate results after executor loss."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from staylens.queries.catalog import discover_queries
from staylens.runtime import (
    CHECKPOINT_SETTING,
    get_checkpoint_folder,
    checkpointed,
    run_concurrently,
    stored,
)
from tests.comparing import assert_rows_equal


def make_cluster_session(settings):
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_folder():
    session = make_cluster_session({CHECKPOINT_SETTING: "hdfs:///scratch"})
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_setting_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_cluster_session({}))


@pytest.mark.parametrize("keep", [checkpointed, partial(stored, purpose="rows")])
def test_materialized_rows_depend_only_on_shared_storage(spark, tmp_path, keep):
    source = tmp_path / "rows.txt"
    source.write_text("old")
    checkpoint_folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_folder.iterdir())
    materialized_df = keep(spark.read.text(str(source)))
    source.write_text("new")
    assert materialized_df.first().value == "old"
    assert set(checkpoint_folder.iterdir()) - existing_paths


@pytest.mark.parametrize(
    "name", ["last_touch_attribution", "ordered_funnel", "stitch_identities"]
)
def test_results_are_unchanged_after_shuffle_and_cache_loss(
    unusual_spark, odd_folder, name
):
    result_df = discover_queries()[name].run(unusual_spark, odd_folder)
    expected_rows = result_df.collect()
    java_context = unusual_spark.sparkContext._jsc
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(result_df, expected_rows)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
