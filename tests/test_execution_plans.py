"""Tests for the scans and shuffles in core query plans, which determine their cost on large tables."""

import re

import pytest

from staylens.operators.audience import audience_counts
from staylens.operators.channels import channel_counts
from staylens.operators.scope import filter_reporting_events
from staylens.queries import (
    attribution,
    audits,
    browsing,
    channels,
    conversion,
    estimates,
    exports,
    funnel,
    live,
    reports,
)
from staylens.queries.inputs import LAST_YEAR, read_user_activity, read_user_summary
from staylens.sources.warehouse import EVENT_TABLE, Warehouse
from tests.building import make_registry_entry, make_event, events_of, make_registry_df
from tests.comparing import assert_rows_equal, get_query_plan, recording_plans

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


def make_census_query(analysis):
    return lambda spark, folder: analysis(read_user_summary(spark, folder, LAST_YEAR))


def find_event_scans(df):
    return [
        node
        for node in get_query_plan(df).split("\n\n")
        if "ReadSchema" in node and "event_date" in node
    ]


def count_user_shuffles(df):
    return len(
        re.findall(
            r"Arguments: hashpartitioning\([^)]*user_pseudo_id", get_query_plan(df)
        )
    )


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (conversion.conversion_rate, {"event_name"}, 1),
        (funnel.booking_funnel, {"event_name"}, 1),
        (browsing.page_views, {"event_name", "event_params"}, 1),
        (
            make_census_query(audience_counts),
            {"event_name", "event_params", "device"},
            1,
        ),
        (reports.report_cvr, {"event_name", "event_params", "event_timestamp"}, 2),
        (
            make_census_query(channel_counts),
            {"event_name", "event_params", "event_timestamp", "traffic_source"},
            2,
        ),
        (browsing.visit_sessions, {"event_name", "event_timestamp"}, 2),
    ],
)
def test_events_are_scanned_once_with_column_pruning(
    spark, odd_folder, query, columns, shuffles
):
    result_df = query(spark, odd_folder)
    (scan,) = find_event_scans(result_df)
    scanned_columns = set(re.findall(r"(\w+)#\d+", scan))
    assert scanned_columns == {
        "dataset",
        "table_suffix",
        "event_date",
        "user_pseudo_id",
        *columns,
    }
    assert "GreaterThanOrEqual(table_suffix,20240124)" in scan and "In(dataset" in scan
    assert count_user_shuffles(result_df) == shuffles


@pytest.fixture
def all_plans(spark, odd_folder):
    """Yield a function listing the plan nodes of a query and its materialized intermediates, with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with recording_plans() as capture_plans:
        yield lambda query: "\n\n".join(
            capture_plans(lambda: query(session, odd_folder))[1]
        ).split("\n\n")


def filter_plan_nodes(nodes, *substrings):
    return [
        node for node in nodes if all(substring in node for substring in substrings)
    ]


@pytest.mark.parametrize(
    ("query", "table", "scans", "shuffles"),
    [
        (channels.exclude_ad_users, "web_events", 2, 3),
        (channels.attach_first_touch, "web_events", 2, 3),
        (conversion.conversion_rate_no_ads, "web_events", 2, 4),
        (exports.provisional_conversion, "export_lines", 1, 9),
        (audits.restatement_impact, "web_events", 2, 14),
        (estimates.approx_channel_overlap, "web_events", 1, 3),
        (estimates.approx_top_pages, "web_events", 1, 2),
        (attribution.conversion_paths, "web_events", 1, 4),
    ],
)
def test_scans_and_shuffles_are_bounded_including_intermediate_plans(
    all_plans, query, table, scans, shuffles
):
    nodes = all_plans(query)
    assert len(filter_plan_nodes(nodes, "ReadSchema", f"/{table}.parquet")) == scans
    assert len(filter_plan_nodes(nodes, "Arguments: hashpartitioning")) <= shuffles


@pytest.mark.parametrize(
    "query", [channels.exclude_ad_users, conversion.conversion_rate_no_ads]
)
def test_ad_user_detection_reads_event_params_only_for_first_visits(all_plans, query):
    (scan,) = filter_plan_nodes(all_plans(query), "ReadSchema", "event_params")
    assert "In(event_name" in scan


def test_approx_queries_avoid_page_path_shuffle_and_sketch_window(all_plans):
    assert not filter_plan_nodes(
        all_plans(estimates.approx_top_pages),
        "Arguments: hashpartitioning",
        "page_path#",
    )
    assert not filter_plan_nodes(all_plans(estimates.approx_channel_overlap), "Window")


def test_ordered_funnel_joins_once_per_step(all_plans):
    assert len(filter_plan_nodes(all_plans(funnel.ordered_funnel), "Join type")) == 4


def test_funnel_pushes_down_event_name_filter(spark, odd_folder):
    (scan,) = find_event_scans(funnel.booking_funnel(spark, odd_folder))
    assert "In(event_name" in scan


def test_widest_scan_uses_whole_stage_codegen_within_jit_limit(spark, odd_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    activity_df = read_user_activity(session, odd_folder, LAST_YEAR)
    assert "+- Project" not in get_query_plan(activity_df, "simple")
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(activity_df, "codegen")
                ),
            )
        )
        < JIT_LIMIT_BYTES
    )


def test_top_pages_applies_partial_limit_before_shuffle(spark, odd_folder):
    assert "row_number(), 20, Partial" in get_query_plan(
        reports.top_pages(spark, odd_folder)
    )


def test_partition_pruning_skips_out_of_scope_shards(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [make_event(), make_event(day="20230101"), make_event(dataset="off")]
    events_of(spark, rows).write.partitionBy("dataset", "table_suffix").parquet(
        warehouse.location(EVENT_TABLE)
    )
    make_registry_df(
        spark, make_registry_entry(0, "a"), make_registry_entry(1, "off", False)
    ).write.parquet(warehouse.location("property_registry"))
    # Add corrupt files so the read fails unless these partitions are pruned.
    for shard in (
        "dataset=a/table_suffix=20230101",
        "dataset=off/table_suffix=20240301",
    ):
        (tmp_path / f"{EVENT_TABLE}.parquet" / shard / "unreadable.parquet").write_text(
            "opening this fails"
        )
    assert (
        filter_reporting_events(
            warehouse.events(), warehouse.registry(), LAST_YEAR
        ).count()
        == 1
    )
    assert_rows_equal(
        live.stream_daily_conversion(spark, str(tmp_path)).select(
            "dataset", "event_count"
        ),
        [("a", 1)],
    )
