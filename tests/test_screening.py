"""Tests that screening limits full-row comparison to duplicate candidates without losing rows."""

import pytest
from pyspark.sql import functions as F

from staylens.operators import screening
from staylens.streaming import events
from tests.building import make_event, events_of
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("max_words", "most_doubtful"), [(screening.MAX_WORDS, 800), (1, 5000)]
)
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_doubtful
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    df = spark.range(5000).withColumn("row_hash", F.xxhash64("id"))
    candidates_df, unique_df = screening.screened(
        df, df.filter("id < 500").select("row_hash")
    )
    assert_rows_equal(candidates_df.union(unique_df), df.collect())
    assert (
        unique_df.filter("id < 500").isEmpty()
        and candidates_df.count() <= most_doubtful
    )


def test_unique_events_skip_full_row_comparison(spark, tmp_path, monkeypatch):
    candidate_counts = []

    def screened_spy(rows, hashes):
        candidates_df, unique_df = screening.screened(rows, hashes)
        candidate_counts.append(candidates_df.count())
        return candidates_df, unique_df

    monkeypatch.setattr(events, "screened", screened_spy)
    table = events.CleanEvents(spark, str(tmp_path))
    for batch_id, timestamps in enumerate(
        ([*range(1000), *range(10)], [*range(990, 2000), 1999])
    ):
        table.apply_once(
            table.prepare(events_of(spark, [make_event(at=ts) for ts in timestamps])),
            batch_id,
        )
    assert_rows_equal(
        table.read().select("event_timestamp"), [(ts,) for ts in range(2000)]
    )
    assert len(candidate_counts) == 2 and max(candidate_counts) < 100
