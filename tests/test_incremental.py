"""Test that incremental reports match a full refresh, regardless of what changed since the last run."""

from dataclasses import replace
from datetime import date
from random import Random

import pytest

from staylens import DateRange, Grain
from staylens.plans import incremental
from staylens.plans.incremental import load_current_analyses, refresh_incrementally
from staylens.plans.runs import ReportRun
from staylens.queries import reports
from staylens.queries.inputs import LAST_YEAR
from staylens.runtime import stored
from staylens.sources.releases import Draft
from staylens.sources.warehouse import EVENT_TABLE, Warehouse
from staylens.streaming import deliveries
from staylens.streaming.deliveries import read_event_stream
from tests.building import (
    write_export_file,
    make_registry_entry,
    make_event,
    make_registry_df,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, get_query_plan
from tests.odd_warehouse import generate_edge_case_tables


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, tmp_path, inbox):
    registry_df = make_registry_df(spark, make_registry_entry(0, "a"))
    return ReportRun(
        read_event_stream(spark, str(inbox)),
        registry_df,
        str(tmp_path / "output"),
        LAST_YEAR,
    )


def test_reports_match_full_refresh_after_out_of_order_batches_and_failure(
    spark, run, inbox, odd_folder, monkeypatch
):
    run = replace(run, registry=Warehouse(spark, odd_folder).registry())
    rows = generate_edge_case_tables()["web_events"]
    Random(1).shuffle(rows)
    # Lower the threshold so the third batch coincides with a snapshot of the first two.
    monkeypatch.setattr(deliveries, "MAX_OPEN_RELEASES", 2)

    def failing_write(*args):
        raise OSError("stopped")

    write_export_file(inbox, rows[0::3])
    refresh_incrementally(run)
    write_export_file(inbox, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "write_text", failing_write)
        refresh_incrementally(run)
    write_export_file(inbox, rows[2::3] + rows[:100])
    result = refresh_incrementally(run)

    for name in ("cvr", "funnel", "traffic", "audience"):
        assert_matches_sql(
            result.read(name),
            getattr(reports, f"REPORT_{name.upper()}_SQL"),
            odd_folder,
        )
    assert refresh_incrementally(run).release is None
    assert len(result.releases.ids()) == 2


def test_late_arriving_first_visit_updates_all_periods_without_rereading_old_files(
    run, inbox
):
    on_time_events = [
        make_event("u1", "first_visit", at=5),
        make_event("u1", "purchase", "20240401", 9),
        make_event("u2"),
        make_event(None),
    ]
    first_file = write_export_file(inbox, on_time_events)
    refresh_incrementally(run)
    first_file.write_text("made unreadable for this test")
    write_export_file(
        inbox, [make_event("u1", "first_open", at=1, medium="cpm"), make_event(None)]
    )
    refresh_incrementally(run)
    assert_rows_equal(
        load_current_analyses(run).conversion,
        [
            ("a", "2024-03", 2, 0, 0.0, 1, 0, 0.0),
            ("a", "2024-04", 1, 1, 1.0, None, None, None),
        ],
    )


def test_history_is_read_and_materialized_only_for_users_in_batch(
    run, inbox, monkeypatch
):
    write_export_file(inbox, [make_event("returning"), make_event("gone")])
    refresh_incrementally(run)
    write_export_file(
        inbox,
        [
            make_event("returning", day="20240401"),
            *(make_event(f"new{i}") for i in range(20)),
        ],
    )
    materialized_dfs = []

    def stored_spy(df, purpose):
        materialized_dfs.append(df)
        return stored(df, purpose)

    monkeypatch.setattr(incremental, "stored", stored_spy)
    refresh_incrementally(run)
    users_df, history_df = materialized_dfs
    assert_rows_equal(
        history_df.select("user_pseudo_id", "delivery"), [("returning", 0)]
    )
    (pushed_filters,) = (
        line
        for line in get_query_plan(users_df).splitlines()
        if line.startswith("PushedFilters")
    )
    assert "GreaterThan(delivery,0)" in pushed_filters and "Or(" not in pushed_filters


def test_edge_case_batches_match_full_refresh_across_scope_changes(spark, run, inbox):
    edge_cases = [
        make_event(None, "purchase"),
        make_event(""),
        make_event(dataset=None),
        make_event(dataset="b"),
        make_event(event_date=None),
    ]
    registry_df = make_registry_df(
        spark, make_registry_entry(0, "a"), make_registry_entry(1, "b")
    )
    rescoped_run = replace(
        run, registry=registry_df, dates=DateRange.trailing(date(2025, 3, 1))
    )
    for current_run, rows in (
        (
            run,
            [
                *edge_cases,
                make_event("u1", "first_visit", "20240201", medium="cpm"),
                make_event("u2", day="20250201"),
            ],
        ),
        (run, [*edge_cases, *edge_cases, make_event("u1", "purchase", at=5)]),
        (run, []),
        (
            rescoped_run,
            [
                *edge_cases,
                make_event("u1", day="20240202"),
                make_event("u2", "purchase", "20250202"),
                make_event("u3", day="20240203"),
            ],
        ),
    ):
        write_export_file(inbox, rows)
        refresh_incrementally(current_run)
        full_refresh = replace(
            current_run, events=spark.read.parquet(str(inbox))
        ).analyses()
        assert_rows_equal(
            load_current_analyses(current_run).census, full_refresh.census.collect()
        )


def test_matches_full_refresh_after_date_range_and_registry_changes(
    spark, odd_folder, tmp_path
):
    warehouse = Warehouse(spark, odd_folder)
    stream_df = read_event_stream(spark, warehouse.location(EVENT_TABLE))
    initial_run = ReportRun(
        stream_df,
        warehouse.registry(),
        str(tmp_path),
        DateRange.trailing(date(2024, 8, 1)),
        Grain.QUARTER,
    )
    new_dates_run = replace(initial_run, dates=DateRange.trailing(date(2025, 3, 15)))
    new_registry_run = replace(
        new_dates_run,
        registry=make_registry_df(
            spark, make_registry_entry(0, "site_101"), make_registry_entry(1, "off")
        ),
    )
    for run in (initial_run, new_dates_run, new_registry_run):
        refresh_incrementally(run)
        full_refresh = replace(run, events=warehouse.events()).analyses()
        assert_rows_equal(
            load_current_analyses(run).census, full_refresh.census.collect()
        )


def test_renamed_property_is_republished_without_new_data(spark, run, inbox):
    write_export_file(inbox, [make_event()])
    refresh_incrementally(run)
    result = refresh_incrementally(
        replace(
            run,
            registry=make_registry_df(
                spark, make_registry_entry(0, "a", dataset_name="Renamed")
            ),
        )
    )
    assert_rows_equal(
        result.read("cvr").select("dataset_name", "active_users"), [("Renamed", 1)]
    )


def test_run_without_events_preserves_previous_reports(run, inbox):
    assert refresh_incrementally(run).problems == ["nothing has been delivered yet"]
    write_export_file(inbox, [make_event()])
    published = refresh_incrementally(run)
    assert (
        refresh_incrementally(
            replace(run, dates=DateRange.trailing(date(2020, 1, 1)))
        ).release
        is None
    )
    assert published.releases.ids("cvr") == [published.release]
