"""Tests for which outputs the report jobs publish, overwrite and preserve."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staylens import DateRange, Grain
from staylens.plans import backfill, delivery, properties, refresh
from staylens.plans.runs import ReportRun, get_command_grain
from staylens.queries import estimates, runs
from staylens.sources.event_store import EventStore
from staylens.sources.registry import load_registry
from staylens.sources.releases import Draft
from tests.building import (
    YEAR_2024,
    make_registry_entry,
    make_event,
    events_of,
    make_df,
    make_registry_df,
    view,
    write_warehouse,
)
from tests.comparing import assert_rows_equal

STANDARD_REPORTS = [
    "audience",
    "cvr",
    "cvr_pivot",
    "funnel",
    "funnel_pivot",
    "properties",
    "scorecard",
    "traffic",
]
MOBILE = {"category": "mobile"}
SAMPLE_EVENTS = [
    make_event(
        "u1",
        "first_visit",
        "20240110",
        medium="cpc",
        age="25-34",
        geo={"city": "Nara"},
        device=MOBILE,
    ),
    make_event("u1", "purchase", "20240111"),
    view("u2", "/rooms", day="20240112", gender="f"),
    make_event("u3", "purchase", "20240405"),
    make_event("u1", "view_item", "20240120", dataset="b"),
]
DUPLICATE_NAME = '宿 "24/7" 100%'


@pytest.fixture
def run(spark, tmp_path):
    same_name_entries = make_registry_entry(
        0, "a", dataset_name=DUPLICATE_NAME
    ), make_registry_entry(4, "b", dataset_name=DUPLICATE_NAME)
    entries = (
        *same_name_entries,
        make_registry_entry(1, "b"),
        make_registry_entry(2, "c", False),
        make_registry_entry(3, "d"),
    )
    return ReportRun(
        events_of(spark, SAMPLE_EVENTS),
        make_registry_df(spark, *entries),
        str(tmp_path),
        YEAR_2024,
    )


def collect_latest_reports(releases):
    return {name: releases.latest(name).collect() for name in STANDARD_REPORTS}


def read_csv_lines(folder):
    return [
        line
        for path in sorted(Path(folder).glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def test_scheduled_run_publishes_eight_reports_per_grain(run):
    monthly = refresh.refresh_reports(run)
    published = collect_latest_reports(monthly.releases)
    assert sorted(monthly.reports) == STANDARD_REPORTS
    assert all(published.values())
    assert monthly.problems == [
        "property 3 (D) has no events in the range and was skipped"
    ]
    assert read_csv_lines(monthly.releases.location("cvr_pivot", monthly.release)) == [
        "row_no,ordinal,dataset_name,p2024_01,p2024_04",
        '1,1,B,0.00%,""',
        '2,0,"宿 ""24/7"" 100%",50.00%,100.00%',
        '3,4,"宿 ""24/7"" 100%",0.00%,""',
    ]
    quarterly = refresh.refresh_reports(replace(run, grain=Grain.QUARTER))
    assert quarterly.read("funnel_pivot").columns[-2:] == ["p2024_Q1", "p2024_Q2"]
    assert collect_latest_reports(monthly.releases) == published


def test_rerun_after_failure_produces_same_reports(run, monkeypatch):
    expected = collect_latest_reports(
        refresh.refresh_reports(
            replace(run, output=f"{run.output}/undisturbed")
        ).releases
    )
    original_write = Draft.write

    def fail_on_scorecard(draft, table, *args):
        if table == "scorecard":
            raise OSError("storage went away")
        original_write(draft, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "write", fail_on_scorecard)
        refresh.refresh_reports(run)
    assert run.releases("standard").ids() == []
    assert collect_latest_reports(refresh.refresh_reports(run).releases) == expected


def test_new_run_overwrites_report_and_empty_run_publishes_nothing(run):
    refresh.refresh_trends(run)
    refresh.refresh_trends(replace(run, events=run.events.filter("dataset = 'a'")))
    outcome = refresh.refresh_trends(
        replace(run, dates=DateRange(date(2020, 1, 1), date(2020, 1, 1)))
    )
    assert outcome.release is None and outcome.problems
    assert_rows_equal(
        outcome.releases.latest("trends"),
        [(0, DUPLICATE_NAME, "2024-04", "100.00%", "High", "100.00%", 1)],
    )


def test_reports_use_custom_column_headings(run):
    run = replace(
        run,
        headings={
            "period": "月",
            "latest_period": "月",
            "cvr": "予約率 (approx.)",
            "ordinal": "No.",
        },
    )
    assert refresh.refresh_trends(run).read("trends").columns[:3] == [
        "ordinal",
        "dataset_name",
        "月",
    ]
    assert read_csv_lines(properties.write_per_property(run).location("cvr", 0)) == [
        "月,active_users,purchase_users,予約率 (approx.)",
        "2024-01,2,1,50.00%",
        "2024-04,1,1,100.00%",
    ]


def test_empty_scheduled_run_writes_no_files(run):
    assert (
        refresh.refresh_reports(replace(run, events=run.events.limit(0))).release
        is None
    )
    assert not list(Path(run.output).iterdir())


def test_unknown_commands_grains_and_formats_fail_fast(run):
    assert [get_command_grain(name) for name in (None, "all", "quarterly")] == [
        "month",
        "month",
        "quarter",
    ]
    with pytest.raises(ValueError, match="unknown command"):
        get_command_grain("weekly")
    with pytest.raises(ValueError):
        replace(run, grain="week")
    with pytest.raises(ValueError, match="unknown file format"):
        replace(run, file_format="xlsx")


def test_comparison_populates_cvr_excluding_ads(run):
    outcome = refresh.refresh_comparison(run)
    assert sorted(outcome.reports) == [
        "audience",
        "cvr",
        "funnel",
        "summary",
        "traffic",
    ]
    assert outcome.read("cvr").first()[2:] == (
        "2024-01",
        DUPLICATE_NAME,
        2,
        1,
        "50.00%",
        "50.00%",
        "",
    )
    assert outcome.read("funnel").first()[4:13] == (
        1,
        0,
        0,
        0,
        1,
        "0.00%",
        "0.00%",
        "0.00%",
        "0.00%",
    )


def test_single_site_run_needs_no_registry(spark, run):
    outcome = refresh.refresh_site_reports(
        replace(run, registry=load_registry(spark, dataset="a"))
    )
    assert sorted(outcome.reports) == [
        "audience",
        "cvr",
        "funnel",
        "top_pages",
        "traffic",
        "users",
    ]
    assert {row.demographic_type for row in outcome.read("audience").collect()} == {
        "age",
        "gender",
        "device",
        "city",
    }
    assert_rows_equal(
        outcome.read("top_pages"),
        [(0, "2024-01", "Default", 1, "/rooms", 1, 1, "Default dataset")],
    )
    assert [row[4:7] for row in outcome.read("users").collect()] == [
        (2, 1, 1),
        (1, 0, 1),
    ]


def test_named_run_overwrites_only_named_properties_in_standard_reports(spark, run):
    releases = refresh.refresh_reports(run).releases
    monthly_reports = collect_latest_reports(releases)
    properties.refresh_named_properties(run, [DUPLICATE_NAME])
    assert collect_latest_reports(releases) == monthly_reports
    updated_run = replace(
        run, events=events_of(spark, [make_event("u9", day="20240601", dataset="b")])
    )
    outcome = properties.refresh_named_properties(updated_run, ["B", "B", "C", "b"])
    assert outcome.problems == ["property 'C' is disabled", "property 'b' is unknown"]
    unchanged_rows = [(0, "2024-01"), (0, "2024-04"), (4, "2024-01")]
    assert_rows_equal(
        releases.latest("cvr").select("ordinal", "period"),
        [*unchanged_rows, (1, "2024-06")],
    )
    assert_rows_equal(
        releases.latest("funnel").select("ordinal", "period"), unchanged_rows * 2
    )


def test_reused_output_folder_matches_fresh_output_folder(spark, tmp_path):
    entries = [make_registry_entry(0, "a"), make_registry_entry(1, "b")]
    folder = write_warehouse(
        tmp_path / "tables", web_events=SAMPLE_EVENTS, property_registry=entries
    )

    def run_all_jobs(as_of, output):
        dates, output = DateRange.trailing(as_of), str(tmp_path / output)
        jobs = (
            lambda: runs.monthly_refresh(spark, folder, as_of, output=output),
            lambda: runs.named_properties_refresh(spark, folder, ["A"], dates, output),
            lambda: runs.write_per_property(spark, folder, dates, output),
            lambda: estimates.user_sketch_rollup(spark, folder, dates, output),
        )
        results = [set(job().collect()) for job in jobs]
        return results, [
            read_csv_lines(f"{output}/standard/month/current/{name}")
            for name in STANDARD_REPORTS
        ]

    earlier = run_all_jobs(date(2024, 12, 31), "used")
    later = run_all_jobs(date(2025, 3, 1), "used")
    assert earlier != later == run_all_jobs(date(2025, 3, 1), "new")
    assert read_csv_lines(tmp_path / "used/standard/month/current")[1].startswith(
        "counts,Users at first visit,"
    )


def test_load_publishes_no_reports_on_failure_and_reruns_are_idempotent(
    spark, run, monkeypatch
):
    store = EventStore(spark, f"{run.output}/store")
    payload = '{"event_date":"20240601","event_timestamp":1,"event_name":"purchase","user_pseudo_id":"raw"}'
    lines_df = make_df(
        spark,
        "export_lines",
        [(1, "a", "events_20240601", payload), (2, "a", "events_20240601", "{")],
    )
    restated_df = events_of(spark, [make_event("corrected", day="20240111")])

    def failing_merge(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(delivery, "merge_restated_shards", failing_merge)
        delivery.load_and_refresh(run, store, lines_df, restated_df)
    assert run.report_folder("standard").ids() == []
    first, second = (
        collect_latest_reports(
            delivery.load_and_refresh(run, store, lines_df, restated_df).releases
        )
        for _ in range(2)
    )
    assert first == second and len(store.releases.ids()) == 3
    expected_counts = [
        ("a", "2024-01", 2, 0, 1),
        ("a", "2024-04", 1, 0, 0),
        ("a", "2024-06", 0, 1, 0),
    ]
    expected_counts += [("b", "2024-01", 1, 0, 0)]
    assert_rows_equal(delivery.count_rows_by_origin(run, store), expected_counts)


def test_property_partitions_are_overwritten_independently(spark, run):
    original_location = properties.write_per_property(run).location("cvr", 4)
    june_df = events_of(spark, [make_event("u9", day="20240601")])
    updated_run = replace(
        run, events=june_df, registry=run.registry.filter("ordinal = 0")
    )
    published = properties.write_per_property(updated_run)
    header = "period,active_users,purchase_users,cvr"
    assert read_csv_lines(published.location("cvr", 0)) == [header, "2024-06,1,0,0.00%"]
    assert read_csv_lines(published.location("cvr", 4)) == [header, "2024-01,1,0,0.00%"]
    assert published.location("cvr", 4) == original_location
    assert len(read_csv_lines(published.location("funnel", 0))) == 1
    assert_rows_equal(published.read("cvr").select("ordinal"), [(0,)])
    assert_rows_equal(
        spark.read.csv(f"{published.folder}/funnel", header=True).select("ordinal"),
        [(1,), (4,)],
    )


def test_property_write_failure_does_not_block_other_properties(spark, run):
    failing_col = F.when(
        F.col("id") == 2, F.raise_error("cannot be written").cast("string")
    ).otherwise("fine")
    report_df = spark.range(4).select(
        F.col("id").alias("ordinal"),
        F.lit("2024-01").alias("period"),
        failing_col.alias("cell"),
    )
    published = properties.publish_each_property(run, {"cvr": report_df})
    assert (
        list(published.failures) == [2] and "cannot be written" in published.problems[0]
    )
    assert_rows_equal(published.read("cvr").select("ordinal"), [(0,), (1,), (3,)])


def test_backfill_records_rejection_reasons_and_reruns_requests_independently(
    spark, run
):
    end_date = date(2024, 12, 31)
    requests = [
        (1, "quarterly", end_date, None),
        (2, "", date(2024, 4, 5), 0),
        (3, "weekly", end_date, 1),
        (4, None, None, 1),
    ]
    requests += [(5, "all", end_date, -1), (6, "all", end_date, 2**31 - 1)]
    backfill.backfill(
        run.events, run.registry, make_df(spark, "run_requests", requests), run.output
    )
    rerun_requests_df = make_df(spark, "run_requests", requests[:1])
    releases = backfill.backfill(
        run.events.filter("dataset = 'b'"), run.registry, rerun_requests_df, run.output
    )
    assert_rows_equal(
        releases.current("results", backfill.REQUEST_KEY),
        [
            (1, date(2023, 12, 31), end_date, "b", "2024-Q1", 1, 0, 0.0),
            (2, date(2024, 4, 5), date(2024, 4, 5), "a", "2024-04", 1, 1, 1.0),
        ],
    )
    assert_rows_equal(
        releases.current("rejected", backfill.REQUEST_KEY).select(
            "request_id", "reason"
        ),
        [
            (3, "unknown command"),
            (4, "no as_of date"),
            (5, "negative months_back"),
            (6, "range starts before the year 1"),
        ],
    )


def test_relative_periods_are_based_on_as_of_date(run):
    conversion_df = backfill.compute_relative_period_conversion(
        run.events.filter("dataset = 'a'"), run.registry, date(2024, 4, 1)
    )
    assert_rows_equal(
        conversion_df.select("span", "period"),
        [
            ("current_month", "2024-04"),
            ("current_quarter", "2024-Q2"),
            ("previous_quarter", "2024-Q1"),
        ],
    )
