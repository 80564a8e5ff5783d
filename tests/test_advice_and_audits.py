"""Tests that recommendations and audits detect injected problems without flagging noise."""

import unicodedata
from datetime import UTC, date, datetime, timedelta
from random import Random

import pytest

from staylens import DateRange
from staylens.operators.audits import audit_event_names, detect_tag_outages
from staylens.operators.census import build_user_summary
from staylens.operators.recommendations import build_recommendations
from staylens.operators.shards import (
    build_merge_versions,
    compute_restatement_impact,
    union_exports,
    with_intraday_fallback,
)
from staylens.plans.runs import Analyses
from staylens.queries import audits
from staylens.queries.shared_sql import SCOPED, USERS
from staylens.rules import STAGE_EVENTS
from tests.building import make_registry_entry, make_event, events_of, make_registry_df
from tests.comparing import assert_rows_equal, connect_duckdb

STAGE_BY_EVENT = {
    name: stage for stage, names in enumerate(STAGE_EVENTS, 1) for name in names
}


def make_monthly_events(dataset, day, users_per_stage, source="search"):
    """Build one month's events with the given number of users at each funnel stage."""
    return [
        make_event(f"{day}-{source}-{i}", names[1], day, dataset=dataset, source=source)
        for names, user_count in zip(STAGE_EVENTS, users_per_stage, strict=True)
        for i in range(user_count)
    ]


def collect_advice(spark, events_by_site, end_date):
    analyses = Analyses.of(
        build_user_summary(
            events_of(spark, [row for rows in events_by_site.values() for row in rows])
        )
    )
    registry_df = make_registry_df(
        spark,
        *(make_registry_entry(i, site) for i, site in enumerate(events_by_site)),
        make_registry_entry(9, "off", False),
    )
    recommendations_df = build_recommendations(
        analyses.conversion,
        analyses.funnel,
        analyses.traffic,
        registry_df,
        DateRange.trailing(end_date),
    )
    advice_by_site = {}
    for row in recommendations_df.orderBy("priority").collect():
        advice_by_site.setdefault(row.dataset_name.lower(), []).append(row)
    return advice_by_site


@pytest.fixture(scope="module")
def advice(spark):
    healthy_funnel = (200, 100, 50, 25, 20)
    events_by_site = {
        "fine": make_monthly_events("fine", "20240201", healthy_funnel)
        + make_monthly_events("fine", "20240301", healthy_funnel),
        "broken": make_monthly_events("broken", "20240201", healthy_funnel)
        + make_monthly_events("broken", "20240301", (400, 200, 100, 50, 0)),
        "wasteful": make_monthly_events("wasteful", "20240301", (200, 160, 80, 40, 32))
        + make_monthly_events("wasteful", "20240301", (100, 0, 0, 0, 0), "banner"),
        "stopped": make_monthly_events("stopped", "20240101", healthy_funnel),
        "tiny": make_monthly_events("tiny", "20240301", (4, 2, 1, 0, 0)),
        "unborn": [],
    }
    return collect_advice(spark, events_by_site, date(2024, 3, 31))


def test_recommendation_topics_match_each_property(advice):
    assert {site: [row.topic for row in rows] for site, rows in advice.items()} == {
        "fine": ["on_track"],
        "broken": ["trend", "funnel", "tier"],
        "wasteful": ["channel"],
        "stopped": ["stale"],
        "tiny": ["watch"],
        "unborn": ["no_data"],
    }


def test_recommendations_report_conversion_gap_and_bookings_at_stake(advice):
    funnel_advice = advice["broken"][1]
    channel_advice = advice["wasteful"][0]
    assert funnel_advice.recommendation.startswith(
        "26.67% get from personal info to completion, against 80.00%"
    )
    assert funnel_advice.bookings_at_stake == pytest.approx((0.8 * 75 - 20) / 2)
    assert (channel_advice.subject, channel_advice.bookings_at_stake) == (
        "banner / (none)",
        pytest.approx(0.16 * 100),
    )


def test_flags_stale_exports_even_when_most_properties_are_stale(spark):
    last_days = {"one": "20240301", "two": "20240301", "live": "20241201"}
    events_by_site = {
        site: make_monthly_events(site, day, (20, 10, 5, 3, 2))
        for site, day in last_days.items()
    }
    advice_by_site = collect_advice(spark, events_by_site, date(2025, 1, 1))
    assert {site: rows[0].topic for site, rows in advice_by_site.items()} == {
        "one": "stale",
        "two": "stale",
        "live": "on_track",
    }


def test_conversion_drop_outranks_channel_with_lower_monthly_loss(spark):
    rows = []
    for month in range(1, 13):
        rows += make_monthly_events(
            "inn", f"2024{month:02d}01", (200, 0, 0, 0, 20 if month < 12 else 5)
        )
        rows += make_monthly_events(
            "inn", f"2024{month:02d}01", (32, 0, 0, 0, 0), "banner"
        )
    recommendations = collect_advice(spark, {"inn": rows}, date(2024, 12, 31))["inn"]
    assert [(row.topic, round(row.bookings_at_stake)) for row in recommendations] == [
        ("trend", 15),
        ("channel", 3),
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_event_name_audit_counts_unnormalized_names(spark, request, tables):
    folder = request.getfixturevalue(tables)
    statement = f"SELECT dataset, event_name, count(*), {USERS}, min(day), max(day), stage FROM scoped GROUP BY ALL"
    expected = [
        (
            *row,
            (
                None
                if row[1] in STAGE_BY_EVENT
                else STAGE_BY_EVENT.get(
                    unicodedata.normalize("NFKC", row[1]).lower().strip()
                )
            ),
        )
        for row in connect_duckdb(folder).sql(f"WITH {SCOPED} {statement}").fetchall()
    ]
    assert_rows_equal(audits.event_name_audit(spark, folder), expected)


def test_near_matches_differ_only_in_case_width_or_surrounding_whitespace(spark):
    near_stages = {
        "ｐｕｒｃｈａｓｅ": 5,
        "　View_Item\n": 2,
        "ﾌﾟﾗﾝ選択": 2,
        "view item": None,
        "purchase": None,
    }
    audit_df = audit_event_names(
        events_of(spark, [make_event(name=name) for name in near_stages])
    )
    assert_rows_equal(audit_df.select("event_name", "near_stage"), near_stages.items())


def test_missing_tag_is_an_outage_only_when_expected_user_count_is_high(spark):
    users_by_day = {1: 30, 2: 1, 3: 30, 4: 12, 7: 12, 8: 15}
    rows = [
        make_event(
            f"u{i}", "page_view" if day in (2, 4, 7) else "view_item", f"2024030{day}"
        )
        for day, user_count in users_by_day.items()
        for i in range(user_count)
    ]
    expected_outage = date(2024, 3, 4), date(2024, 3, 7), 2, 18.0, 6 * 4 * 0.25**24
    assert_rows_equal(
        detect_tag_outages(events_of(spark, rows)),
        [("a", "plan selection", *expected_outage, "outage")],
    )


def test_detects_week_of_missing_parameters_without_false_positives(spark):
    rng, rows = Random(1), []
    for site, day_offset in (
        (site, day_offset) for site in "abcdef" for day_offset in range(360)
    ):
        day = f"{date(2024, 1, 1) + timedelta(days=day_offset):%Y%m%d}"
        params = {} if site == "a" and 60 <= day_offset < 67 else {"source": "search"}
        for user, funnel_depth in (
            (f"u{i}", int(rng.expovariate(0.7))) for i in range(rng.randrange(6))
        ):
            rows += [
                make_event(user, names[0], day, dataset=site, **params)
                for names in STAGE_EVENTS[: funnel_depth + 1]
            ]
    outages_df = detect_tag_outages(events_of(spark, rows))
    assert_rows_equal(
        outages_df.select("dataset", "tag", "verdict"), [("a", "parameters", "outage")]
    )


def test_daily_shard_from_any_source_supersedes_intraday_shard(spark):
    intraday_rows = [
        make_event(f"early {site}", dataset=site, table_suffix="intraday_20240301")
        for site in "ab"
    ]
    exports_df = union_exports(
        events_of(spark, intraday_rows),
        events_of(spark, [make_event("final")]).drop("geo"),
    )
    result_df = with_intraday_fallback(exports_df).select(
        "user_pseudo_id", "table_suffix"
    )
    assert_rows_equal(result_df, [("final", "20240301"), ("early b", "20240301")])


def test_restatement_impact_includes_only_affected_months(spark):
    stored_rows = [
        make_event("kept", day="20240302"),
        make_event("kept"),
        make_event("test", "purchase"),
        make_event(day="20240401"),
    ]
    restated_rows = [
        make_event("outdated", exported_at=datetime(2024, 3, 5, tzinfo=UTC)),
        make_event(None),
    ]
    versions = build_merge_versions(
        events_of(spark, stored_rows), events_of(spark, restated_rows)
    )
    assert_rows_equal(
        compute_restatement_impact(versions), [("a", "2024-03", 2, 1, 1, 0, 0.5, 0.0)]
    )
