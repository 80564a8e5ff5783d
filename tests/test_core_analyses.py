"""Tests for the five core analyses against hand-computed results for a small set of events."""

from datetime import date

import pytest

from staylens import DateRange, Grain, Rules
from staylens.operators.activity import merge_activity, user_activity
from staylens.operators.audience import DIMENSIONS, audience_breakdown
from staylens.operators.census import (
    compact_user_summary,
    apply_user_summary_updates,
    build_user_summary,
)
from staylens.operators.channels import exclude_ad_users, first_medium, traffic_sources
from staylens.operators.conversion import (
    conversion_rate,
    conversion_rate_no_ads,
    build_conversion_series,
    with_change_rates,
)
from staylens.operators.funnel import STAGE_COUNTS, booking_funnel
from staylens.operators.scope import filter_reporting_events, filter_by_values
from staylens.operators.trends import build_comparison_summary
from tests.building import (
    make_registry_entry,
    make_event,
    events_of,
    make_event_param,
    make_registry_df,
)
from tests.comparing import assert_rows_equal

MOBILE, DESKTOP, TABLET = (
    {"category": name} for name in ("mobile", "desktop", "tablet")
)
MAIL = {"source": "mail", "medium": "email"}
ADS = {"source": "ads", "medium": "cpm"}

SAMPLE_EVENTS = [
    make_event("u1", "first_visit", "20231231", medium="cpm"),
    make_event(
        "u1",
        day="20240101",
        source="search",
        medium="organic",
        age="35-44",
        geo={"city": "Kyoto"},
        device=MOBILE,
    ),
    make_event(
        "u1",
        "purchase",
        "20240102",
        age="25-34",
        gender="f",
        geo={"city": "Osaka"},
        device=DESKTOP,
    ),
    make_event("u1", "purchase", "20240103", gender="f"),
    make_event(
        "u2",
        "first_visit",
        "20240105",
        source="social",
        medium="display_cpm",
        traffic_source=MAIL,
        device=MOBILE,
    ),
    make_event("u2", "view_item", "20240106"),
    make_event(
        "u3",
        "first_open",
        "20240107",
        source="search",
        traffic_source=ADS,
        device=TABLET,
    ),
    make_event("u3", "first_visit", "20240108", medium="cpm"),
    make_event("u3", "予約完了", "20240109"),
    make_event("u4", "first_visit", "20240110", medium="CPM", device=DESKTOP),
    make_event("u4", "purchase", "20240111", device=TABLET),
    make_event(None, "purchase", "20240112", gender="m"),
    make_event("u2", "purchase", "20240301"),
    make_event("u1", "begin_checkout", "20240401"),
    make_event("u1", "purchase", "20240531"),
    make_event("u5", "purchase", "20240601"),
    make_event("u2", "first_visit", "20240115", dataset="b", medium="cpc"),
    make_event("u2", "プラン選択", "20240116", dataset="b"),
    make_event("u6", "view_item", "20240117", dataset="b"),
    make_event("u6", "予約内容入力", "20240118", dataset="b"),
    make_event("u6", "個人情報入力", "20240119", dataset="b"),
    make_event("u2", "add_payment_info", "20240120", dataset="b"),
    make_event("u6", "page_view", "20240201", dataset="b"),
    make_event("u7", "purchase", "20240115", dataset="c"),
    make_event("u8", "purchase", "20240115", table_suffix="intraday_20240115"),
    make_event("u9", "purchase", "20240230", table_suffix="20240301"),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        row | {"event_timestamp": position}
        for position, row in enumerate(SAMPLE_EVENTS)
    ]
    registry_df = make_registry_df(
        spark,
        make_registry_entry(0, "a"),
        make_registry_entry(1, "b"),
        make_registry_entry(2, "c", False),
        make_registry_entry(3, "d"),
        make_registry_entry(4, "a"),
    )
    return filter_reporting_events(
        events_of(spark, rows),
        registry_df,
        DateRange(date(2024, 1, 1), date(2024, 5, 31)),
    )


@pytest.fixture(scope="module", params=["one row per user", "condensed"])
def census(events, request):
    return (
        compact_user_summary(build_user_summary(events))
        if request.param == "condensed"
        else build_user_summary(events)
    )


def test_conversion_with_and_without_ads(census):
    assert_rows_equal(
        with_change_rates(build_conversion_series(census)),
        [
            ("a", "2024-01", 4, 2, 0.5, 3, 2, 2 / 3, None, None),
            ("a", "2024-03", 1, 1, 1.0, None, None, None, 2.0, None),
            ("a", "2024-04", 1, 0, 0.0, 1, 0, 0.0, None, None),
            ("a", "2024-05", 1, 1, 1.0, 1, 1, 1.0, None, None),
            ("b", "2024-01", 2, 0, 0.0, 2, 0, 0.0, None, None),
            ("b", "2024-02", 1, 0, 0.0, 1, 0, 0.0, None, None),
        ],
    )


def test_quarterly_conversion_counts_distinct_users_across_months(events):
    assert_rows_equal(
        conversion_rate(build_user_summary(events, Grain.QUARTER)),
        [
            ("a", "2024-Q1", 4, 3, 0.75),
            ("a", "2024-Q2", 1, 1, 1.0),
            ("b", "2024-Q1", 2, 0, 0.0),
        ],
    )


def test_funnel_stages_are_independent(census):
    assert_rows_equal(
        booking_funnel(census).select(
            "dataset",
            "period",
            *STAGE_COUNTS,
            "hp_to_plan_rate",
            "overall_conversion_rate"
        ),
        [
            ("a", "2024-01", 3, 1, 0, 0, 4, 1 / 3, 4 / 3),
            ("a", "2024-03", 0, 0, 0, 0, 1, None, None),
            ("a", "2024-04", 0, 0, 1, 0, 0, None, None),
            ("a", "2024-05", 0, 0, 0, 0, 1, None, None),
            ("b", "2024-01", 1, 2, 1, 2, 0, 2.0, 0.0),
        ],
    )


def test_first_touch_attribution_applies_to_every_period(census):
    assert_rows_equal(
        traffic_sources(census).drop("cvr_by_source"),
        [
            ("a", "2024-01", "search / organic", 1, 1, 0.25),
            ("a", "2024-01", "social / display_cpm", 1, 0, 0.25),
            ("a", "2024-01", "search / cpm", 1, 0, 0.25),
            ("a", "2024-01", "(direct) / CPM", 1, 1, 0.25),
            ("a", "2024-01", "(direct) / (none)", 0, 0, 0.0),
            ("a", "2024-03", "social / display_cpm", 1, 1, 1.0),
            ("a", "2024-04", "search / organic", 1, 0, 1.0),
            ("a", "2024-05", "search / organic", 1, 1, 1.0),
            ("b", "2024-01", "(direct) / cpc", 1, 0, 0.5),
            ("b", "2024-01", "(direct) / (none)", 1, 0, 0.5),
            ("b", "2024-02", "(direct) / (none)", 1, 0, 1.0),
        ],
    )


def test_audience_uses_max_value_from_events_with_parameters(census):
    assert_rows_equal(
        audience_breakdown(census, list(DIMENSIONS)).drop(
            "dataset", "period", "cvr", "percentage"
        ),
        [
            ("age", "35-44", 1, 1),
            ("gender", "f", 1, 1),
            ("gender", "m", 0, 1),
            ("device", "mobile", 2, 1),
            ("device", "tablet", 1, 0),
            ("device", "desktop", 1, 0),
            ("city", "Osaka", 1, 1),
        ],
    )


def test_summary_uses_latest_period_of_each_series(spark):
    rows = [
        make_event("u1", "add_payment_info", "20240101"),
        make_event("u2", "add_payment_info", "20240101"),
    ]
    user_summary_df = build_user_summary(
        events_of(
            spark,
            [
                *rows,
                make_event("u1", "purchase", "20240101"),
                make_event("u3", day="20240201"),
            ],
        )
    )
    assert_rows_equal(
        build_comparison_summary(
            conversion_rate(user_summary_df), booking_funnel(user_summary_df)
        ),
        [("a", 0.0, 1, 0, 0.5)],
    )


def test_no_ads_change_rate_skips_periods_with_only_ad_users(spark):
    rows = [
        make_event("u1", "purchase", "20240101"),
        make_event("u2", day="20240101"),
        make_event("ad", "first_visit", "20240201", medium="cpm"),
        make_event("u1", "purchase", "20240301"),
    ]
    change_rates_df = with_change_rates(
        build_conversion_series(build_user_summary(events_of(spark, rows)))
    )
    assert_rows_equal(
        change_rates_df.select("period", "change_rate", "no_ads_change_rate"),
        [("2024-01", None, None), ("2024-02", None, None), ("2024-03", None, 2.0)],
    )


def test_ties_use_min_medium_and_duplicate_keys_use_first_entry(spark):
    rows = [
        make_event("tie", "first_visit", medium="cpm"),
        make_event("tie", "first_open", medium="cpc"),
        make_event("null tie", "first_visit", medium="cpm"),
        make_event("null tie", "first_visit"),
        make_event(
            "repeat",
            "first_visit",
            event_params=[
                make_event_param("medium", "video-cpm"),
                make_event_param("medium", "email"),
            ],
        ),
        make_event(
            "hidden",
            "first_visit",
            event_params=[
                make_event_param("medium", 1),
                make_event_param("medium", "cpm"),
            ],
        ),
    ]
    assert_rows_equal(
        first_medium(events_of(spark, rows)).select(
            "user_pseudo_id", "first_medium", "is_ad_user"
        ),
        [
            ("tie", "cpc", False),
            ("null tie", None, False),
            ("repeat", "video-cpm", True),
            ("hidden", None, False),
        ],
    )


def test_custom_rules_override_purchase_events_and_ad_marker(events):
    rules = Rules(purchase_events=("purchase", "予約完了"), ad_marker="CPM")
    january_df = build_conversion_series(
        build_user_summary(events, rules=rules)
    ).filter("dataset = 'a' AND period = '2024-01'")
    assert_rows_equal(january_df, [("a", "2024-01", 4, 3, 0.75, 3, 2, 2 / 3)])


def test_merging_overlapping_activity_matches_full_recompute(events):
    overlapping_df = user_activity(events.filter("event_timestamp < 8")).union(
        user_activity(events.filter("event_timestamp > 2"))
    )
    assert_rows_equal(merge_activity(overlapping_df), user_activity(events).collect())


def test_user_summary_update_for_late_events_matches_full_recompute(events):
    on_time_df = events.filter("event_timestamp != 4")
    before_df, after_df = (
        build_user_summary(df.filter("user_pseudo_id = 'u2'"))
        for df in (on_time_df, events)
    )
    assert_rows_equal(
        apply_user_summary_updates(build_user_summary(on_time_df), before_df, after_df),
        compact_user_summary(build_user_summary(events)).collect(),
    )


def test_excluding_ad_users_matches_no_ads_conversion_rate(events, census):
    assert_rows_equal(
        conversion_rate(build_user_summary(exclude_ad_users(events))),
        conversion_rate_no_ads(census).collect(),
    )


def test_filter_by_values_returns_same_rows_above_and_below_max_listed(spark, events):
    datasets_df = make_registry_df(
        spark,
        make_registry_entry(0, "b"),
        make_registry_entry(1, "b"),
        make_registry_entry(2, "z"),
    ).select("dataset")
    expected = events.filter("dataset = 'b'").collect()
    assert_rows_equal(filter_by_values(events, datasets_df), expected)
    assert_rows_equal(filter_by_values(events, datasets_df, max_listed=1), expected)
