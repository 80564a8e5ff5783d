"""Tests for live tables with late, out-of-order and duplicate deliveries, and across restarts."""

import os
from contextlib import contextmanager
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from staylens.operators.scope import filter_reporting_events
from staylens.queries import live
from staylens.queries.exports import select_event_columns
from staylens.queries.inputs import LAST_YEAR, read_registry
from staylens.runtime import run_concurrently
from staylens.sources.files import Folder
from staylens.sources.releases import Releases
from staylens.streaming import deliveries
from staylens.streaming.bookings import CheckoutOutcomes, FurthestStages
from staylens.streaming.conversion import DailyConversion
from staylens.streaming.deliveries import read_event_stream
from staylens.streaming.events import CleanEvents, UserTable
from staylens.streaming.sessions import DailySessions
from tests.building import (
    HOUR,
    MINUTE,
    YEAR_2024,
    write_export_file,
    make_registry_entry,
    make_event,
    events_of,
    make_event_param,
    make_registry_df,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_warehouse import generate_edge_case_tables

REFERENCE_SQL = {
    DailyConversion: live.STREAM_DAILY_CONVERSION_SQL,
    CleanEvents: live.STREAM_DEDUP_EVENTS_SQL,
    UserTable: live.STREAM_FIRST_TOUCH_UPSERT_SQL,
    FurthestStages: live.STREAM_BOOKING_FUNNEL_SQL,
    DailySessions: live.STREAM_SESSION_COUNTS_SQL,
    CheckoutOutcomes: live.STREAM_CHECKOUT_OUTCOMES_SQL,
}


@contextmanager
def stopping(monkeypatch, after_release):
    """Inject a stream failure just before or just after the release is committed."""
    original_create_text = Folder.create_text

    def fail_on_marker(folder, name, text):
        is_marker = name.startswith("_releases/")
        if after_release or not is_marker:
            original_create_text(folder, name, text)
        if is_marker:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "create_text", fail_on_marker)
        yield


@pytest.fixture
def feed(spark, tmp_path):
    def ingest_and_read(kind, *rows):
        write_export_file(tmp_path / "inbox", rows)
        table = kind(spark, str(tmp_path / "table"))
        table.catch_up(read_event_stream(spark, str(tmp_path / "inbox")))
        return table.read()

    return ingest_and_read


@pytest.mark.parametrize("kind", REFERENCE_SQL, ids=lambda kind: kind.__name__)
def test_stream_matches_batch_with_out_of_order_events_and_restarts(
    spark, odd_folder, tmp_path, monkeypatch, kind
):
    registry = read_registry(spark, odd_folder)
    inbox = tmp_path / "inbox"
    table = kind(spark, str(tmp_path / "table"))
    rows = generate_edge_case_tables()["web_events"]
    Random(1).shuffle(rows)

    def catch_up():
        stream_df = read_event_stream(spark, str(inbox))
        table.catch_up(
            stream_df
            if kind is CleanEvents
            else filter_reporting_events(stream_df, registry, LAST_YEAR)
        )

    write_export_file(inbox, rows[0::3])
    with stopping(monkeypatch, after_release=True):
        catch_up()
    write_export_file(inbox, rows[1::3])
    with stopping(monkeypatch, after_release=False):
        catch_up()
    backdated_file = write_export_file(inbox, rows[2::3])
    os.utime(backdated_file, (0, backdated_file.stat().st_mtime - 30 * 24 * 3600))
    catch_up()
    catch_up()

    assert len(table.releases.ids()) == 3
    result_df = (
        select_event_columns(table.read()) if kind is CleanEvents else table.read()
    )
    assert_matches_sql(result_df, REFERENCE_SQL[kind], odd_folder)


def test_open_release_count_stays_bounded_as_history_grows(
    spark, odd_folder, tmp_path, monkeypatch
):
    registry = read_registry(spark, odd_folder)
    rows = generate_edge_case_tables()["web_events"]
    Random(2).shuffle(rows)
    for batch in (*(rows[start:-1:6] for start in range(6)), rows[-1:]):
        write_export_file(tmp_path / "inbox", batch)
    release_counts, original_read = [], Releases.read

    def read_spy(releases, table, ids, description):
        release_counts.append(len(ids))
        return original_read(releases, table, ids, description)

    def run_and_verify_stream(kind):
        table = kind(spark, str(tmp_path / kind.name))
        stream_df = read_event_stream(spark, str(tmp_path / "inbox"), 1)
        table.catch_up(
            stream_df
            if kind is CleanEvents
            else filter_reporting_events(stream_df, registry, LAST_YEAR)
        )
        assert len(table.releases.ids()) == 7
        result_df = (
            select_event_columns(table.read()) if kind is CleanEvents else table.read()
        )
        assert_matches_sql(result_df, REFERENCE_SQL[kind], odd_folder)

    monkeypatch.setattr(deliveries, "MAX_OPEN_RELEASES", 3)
    monkeypatch.setattr(Releases, "read", read_spy)
    run_concurrently(spark, run_and_verify_stream, REFERENCE_SQL)
    assert max(release_counts) == 3


def test_read_after_thirty_batches_stays_within_max_open_releases(spark, tmp_path):
    for index in range(30):
        write_export_file(tmp_path / "inbox", [make_event(f"u{index % 20}", at=-index)])
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    table = UserTable(session, str(tmp_path / "table"))
    table.catch_up(
        read_event_stream(session, str(tmp_path / "inbox"), max_bytes_per_batch=1)
    )
    assert (
        len({os.path.dirname(path) for path in table.read().inputFiles()})
        <= deliveries.MAX_OPEN_RELEASES
    )
    assert_rows_equal(
        table.read().select("user_pseudo_id", "event_count"),
        [(f"u{n}", 1 + (n < 10)) for n in range(20)],
    )


def test_late_event_merges_into_middle_of_multi_day_session(feed):
    feed(DailySessions, *(make_event(at=step * 20 * MINUTE) for step in range(600)))
    sessions_df = feed(DailySessions, make_event(name="purchase", at=150 * HOUR + 1))
    assert_rows_equal(
        sessions_df, [("a", date(1970, 1, 1), 1, 1, 601, 599 * 20 * MINUTE)]
    )


def test_late_event_merges_two_sessions_across_midnight(feed):
    evening_ts = 15 * HOUR - 10 * MINUTE
    unmerged_df = feed(
        DailySessions,
        make_event(at=evening_ts),
        make_event(name="purchase", at=evening_ts + HOUR),
    )
    assert_rows_equal(
        unmerged_df,
        [("a", date(1970, 1, 1), 1, 0, 1, 0), ("a", date(1970, 1, 2), 1, 1, 1, 0)],
    )
    assert_rows_equal(
        feed(DailySessions, make_event(at=evening_ts + 30 * MINUTE)),
        [("a", date(1970, 1, 1), 1, 1, 3, HOUR)],
    )


def test_user_is_counted_only_at_furthest_funnel_stage(feed):
    assert_rows_equal(
        feed(FurthestStages, make_event(name="view_item")), [("a", "2024-03", 2, 1)]
    )
    assert_rows_equal(
        feed(
            FurthestStages, make_event(name="purchase"), make_event(name="first_visit")
        ),
        [("a", "2024-03", 5, 1)],
    )


def test_completions_match_checkouts_regardless_of_arrival_order(feed):
    unmatched_df = feed(
        CheckoutOutcomes,
        make_event(name="begin_checkout", at=0),
        make_event(name="begin_checkout", at=1),
    )
    assert_rows_equal(unmatched_df.select("outcome"), [("abandoned",)] * 2)
    feed(CheckoutOutcomes, make_event(name="purchase", at=HOUR + 1))
    assert_rows_equal(
        feed(CheckoutOutcomes, make_event(name="予約内容入力", at=HOUR + 1)).drop(
            "dataset", "user_pseudo_id"
        ),
        [
            (0, None, "abandoned"),
            (1, HOUR + 1, "completed"),
            (HOUR + 1, HOUR + 1, "completed"),
        ],
    )


def test_late_event_with_earlier_timestamp_updates_first_touch(feed):
    feed(UserTable, make_event(name="purchase", at=9, source="mail"))
    assert_rows_equal(
        feed(UserTable, make_event(at=2, medium="cpc")),
        [("a", "u1", "(direct) / cpc", 2, 9, 2, True)],
    )


def test_deduplication_compares_all_fields_except_delivery_metadata(feed):
    str_param = make_event_param("a", "1")
    int_param = make_event_param("a", 1)
    variants = [
        *(
            make_event(event_params=params)
            for params in (
                None,
                [],
                [None],
                [{}],
                [str_param, int_param],
                [int_param, str_param],
            )
        ),
        make_event(geo={"city": None}),
        make_event(geo={"city": ""}),
    ]
    assert feed(CleanEvents, *variants[::2], *variants[::2]).count() == 4
    assert (
        feed(
            CleanEvents,
            *(row | {"table_suffix": "intraday_20240301"} for row in variants),
        ).count()
        == 8
    )


def test_live_query_resumes_from_existing_output_folder(spark, tmp_path):
    for user in ("u1", "u2", "u1"):
        write_export_file(tmp_path / "web_events.parquet", [make_event(user)])
        result_df = live.stream_dedup_events(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
    assert_rows_equal(result_df.select("user_pseudo_id"), [("u1",), ("u2",)])
    assert (
        len(
            CleanEvents(
                spark, f"{tmp_path}/output/live/{CleanEvents.name}"
            ).releases.ids()
        )
        == 3
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for user in ("u1", "u2", "u1"):
        write_export_file(tmp_path / "inbox", [make_event(user)])
    table = DailyConversion(spark, str(tmp_path / "table"))
    table.catch_up(
        read_event_stream(spark, str(tmp_path / "inbox"), max_bytes_per_batch=1)
    )
    assert len(table.releases.ids()) == 3
    assert_rows_equal(table.read(), [("a", date(2024, 3, 1), 3, 2, 0, 0.0)])


def test_table_rejects_changed_settings_on_restart(spark, tmp_path):
    inbox = str(
        write_export_file(tmp_path / "inbox", [make_event(), make_event(dataset="b")])
    )
    folder = str(tmp_path / "table")
    DailyConversion(spark, folder).follow(
        inbox, make_registry_df(spark, make_registry_entry(0, "a")), LAST_YEAR
    )
    DailyConversion(spark, folder).follow(
        inbox,
        make_registry_df(spark, make_registry_entry(5, "a", dataset_name="Renamed")),
        LAST_YEAR,
    )
    with pytest.raises(ValueError, match=r"\(enabled datasets\)"):
        DailyConversion(spark, folder).follow(
            inbox,
            make_registry_df(
                spark, make_registry_entry(0, "a"), make_registry_entry(1, "b")
            ),
            LAST_YEAR,
        )
    with pytest.raises(ValueError, match=r"\(table, range\)"):
        UserTable(spark, folder).follow(
            inbox, make_registry_df(spark, make_registry_entry(0, "a")), YEAR_2024
        )


def test_table_rejects_out_of_sequence_batch_ids(spark, tmp_path):
    with pytest.raises(RuntimeError, match="does not follow"):
        DailyConversion(spark, str(tmp_path)).apply_once(events_of(spark, []), 5)
