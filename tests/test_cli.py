"""End-to-end CLI tests, from argument parsing to published files."""

import json
from datetime import date
from pathlib import Path

import pytest

from staylens.cli import main
from staylens.queries.catalog import discover_queries
from staylens.sources.event_store import EventStore
from staylens.sources.releases import Releases
from staylens.streaming.events import UserTable
from tests.building import (
    write_export_file,
    make_registry_entry,
    make_event,
    write_warehouse,
)
from tests.comparing import assert_rows_equal

AS_OF_ARGS = ("--as-of", "2024-12-31")
EXPORT_PAYLOAD = {
    "event_date": "20240601",
    "event_timestamp": "1",
    "event_name": "purchase",
    "user_pseudo_id": "raw",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command against a small warehouse and returns its parsed JSON status."""
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        web_events=[
            make_event("u1", "purchase"),
            make_event("u2", "予約完了"),
            make_event("u3", day="20240501", dataset="b"),
        ],
        restated_events=[make_event("corrected", day="20240501", dataset="b")],
        export_lines=[(1, "a", "events_20240601", json.dumps(EXPORT_PAYLOAD))],
        property_registry=[make_registry_entry(0, "a"), make_registry_entry(1, "b")],
        run_requests=[(1, "quarterly", date(2024, 3, 31), 3)],
    )

    def run_command(*args):
        exit_code = main(
            [
                "--warehouse",
                warehouse,
                "--output",
                str(tmp_path / "output"),
                *map(str, args),
            ]
        )
        status = json.loads(capsys.readouterr().out)
        assert exit_code == (0 if status["success"] else 1)
        return status

    return run_command


def read_published_report(spark, status, report, *columns):
    return spark.read.csv(status["reports"][report], header=True).select(*columns)


def test_default_command_publishes_monthly_reports(spark, run):
    status = run(*AS_OF_ARGS)
    assert (status["command"], len(status["reports"]), status["problems"]) == (
        "monthly",
        8,
        [],
    )
    assert_rows_equal(
        read_published_report(spark, status, "cvr", "period", "cvr"),
        [("2024-03", "50.00%"), ("2024-05", "0.00%")],
    )


def test_reports_apply_rules_date_range_and_grain_options(spark, run):
    rules = json.dumps({"purchase_events": ["purchase", "予約完了"], "high_cvr": 1})
    status = run(
        "summary",
        "--start",
        "2024-03-01",
        "--end",
        "2024-03-01",
        "--grain",
        "quarter",
        "--rules",
        rules,
    )
    trends_df = read_published_report(
        spark, status, "trends", "latest_period", "latest_cvr", "performance_rank"
    )
    assert_rows_equal(trends_df, [("2024-Q1", "100.00%", "Average")])


def test_reports_can_read_raw_export_folders(spark, run, tmp_path):
    shard_dir = tmp_path / "exports" / "dataset=inn" / "shard_name=hits_20240601"
    shard_dir.mkdir(parents=True)
    (shard_dir / "part.jsonl").write_text(json.dumps(EXPORT_PAYLOAD))
    status = run(
        "single",
        *AS_OF_ARGS,
        "--exports",
        tmp_path / "exports",
        "--dataset",
        "inn",
        "--table-prefix",
        "hits_",
    )
    assert_rows_equal(
        read_published_report(spark, status, "cvr", "dataset_name", "period", "cvr"),
        [("Default", "2024-06", "100.00%")],
    )


def test_unknown_property_names_are_reported_without_failing(run):
    status = run("specific", "B", "Nowhere Inn", *AS_OF_ARGS)
    assert status["success"] and status["problems"] == [
        "property 'Nowhere Inn' is unknown"
    ]


def test_event_store_seed_ingest_merge_and_report(spark, run, tmp_path):
    store_args = ("--event-store", tmp_path / "store")
    assert [
        run(command, *store_args)["success"]
        for command in ("seed", "ingest", "merge", "seed")
    ] == [*[True] * 3, False]
    users_df = (
        EventStore(spark, str(tmp_path / "store")).read().select("user_pseudo_id")
    )
    assert_rows_equal(users_df, [("u1",), ("u2",), ("raw",), ("corrected",)])
    trends_df = read_published_report(
        spark,
        run("summary", *AS_OF_ARGS, *store_args),
        "trends",
        "dataset_name",
        "latest_period",
    )
    assert_rows_equal(trends_df, [("A", "2024-06"), ("B", "2024-05")])


def test_load_command_ingests_merges_and_publishes(spark, run, tmp_path):
    status = run("load", *AS_OF_ARGS, "--event-store", tmp_path / "store")
    users_df = read_published_report(spark, status, "cvr", "period", "active_users")
    assert_rows_equal(users_df, [("2024-03", "2"), ("2024-05", "1"), ("2024-06", "1")])


@pytest.mark.parametrize(
    "name",
    ["conversion_rate", "conversion_rate_no_ads", "booking_funnel", "traffic_sources"],
)
def test_query_command_supports_quarterly_grain(spark, run, name):
    status = run("query", name, *AS_OF_ARGS, "--grain", "quarter")
    assert_rows_equal(
        spark.read.csv(status["folder"], header=True)
        .filter("dataset = 'a'")
        .select("period"),
        [("2024-Q1",)],
    )


def test_backfill_processes_stored_requests(spark, run):
    results_df = Releases(spark, run("backfill")["folder"]).latest("results")
    assert_rows_equal(
        results_df.select("request_id", "period", "cvr"), [(1, "2024-Q1", 0.5)]
    )


def test_streaming_commands_process_only_new_files(spark, run, tmp_path):
    inbox_args = ("--inbox", tmp_path / "inbox", "--start", "2024-01-01")
    for name in ("page_view", "purchase"):
        write_export_file(
            tmp_path / "inbox",
            [make_event(name=name), make_event(dataset="unregistered")],
        )
        status = run("live", "users", *inbox_args)
    assert_rows_equal(
        UserTable(spark, status["folder"]).read().select("event_count", "has_purchase"),
        [(2, True)],
    )
    first_status = run("incremental", *inbox_args, *AS_OF_ARGS)
    second_status = run("incremental", *inbox_args, *AS_OF_ARGS)
    assert (len(first_status["reports"]), len(second_status["reports"])) == (8, 0)
    assert_rows_equal(
        read_published_report(spark, first_status, "cvr", "cvr"), [("100.00%",)]
    )


def test_audit_reports_finding_counts(run):
    status = run("audit", "--start", "2024-03-01", "--end", "2024-03-02")
    assert len(status["reports"]) == 6
    assert status["problems"] == [
        "findings in sources: 1",
        "findings in results: 2",
        "findings in shard_gaps: 2",
        "findings in export_lag: 1",
    ]


def test_query_command_applies_date_range(spark, run):
    status = run(
        "query",
        "conversion_rate",
        "--as-of",
        "2024-05-31",
        "--months",
        "1",
        "--format",
        "parquet",
    )
    assert_rows_equal(
        spark.read.parquet(status["folder"]), [("b", "2024-05", 1, 0, 0.0)]
    )


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        (["single"], "needs --dataset"),
        (["specific"], "at least one property name"),
        (["query", "first_touch", "--grain", "quarter"], "does not take --grain"),
        (["query", "nonsense"], "needs one of these names"),
        (
            ["comparison", "--start", "2024-02-01", "--end", "2024-01-01"],
            "after its end",
        ),
        (["monthly", "--registry-json", "[{"], "not a JSON array"),
        (["incremental"], "needs --inbox"),
        (["live", "users", "--inbox", "deliveries"], "needs --start"),
    ],
)
def test_failed_job_reports_error_message(run, arguments, error):
    assert error in run(*arguments)["error"]


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        (["weekly"], "invalid choice"),
        (["--grain", "week"], "--grain"),
        (["--rules", '{"colour": "red"}'], "any of these keys"),
        (["--headings", "[]"], "must be a JSON object"),
        (["monthly", "Harbour Inn"], "takes no names"),
        (["query", "conversion_rate", "--dataset", "a"], "does not take --dataset"),
    ],
)
def test_unknown_commands_and_settings_are_rejected(arguments, error, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert error in capsys.readouterr().err


def test_list_queries_prints_every_query_with_summary(capsys):
    assert main(["--list-queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in discover_queries().items()
        if f"| `{name}` | {query.summary} |" not in docs_text
    ] == []
