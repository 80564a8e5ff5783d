"""Operator tests with hand-calculated expected results, covering both sides of each boundary."""

import math
from datetime import UTC, date, datetime, timedelta

from staylens import DateRange
from staylens.operators import (
    attribution,
    audits,
    channels,
    conversion,
    funnel,
    pages,
    parameters,
    sessions,
    users,
)
from staylens.operators.activity import user_activity
from staylens.operators.census import build_user_summary, without_ad_users
from staylens.operators.identities import compute_member_overlap
from staylens.operators.trends import fit_cvr_trend
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    make_event,
    events_of,
    make_event_param,
    view,
)
from tests.comparing import assert_rows_equal

WINDOW = 720 * HOUR
SESSION_GAP = 30 * MINUTE
DIRECT = "(direct) / (none)"
FUNNEL_STEPS = (
    "first_visit",
    "view_item",
    "begin_checkout",
    "add_payment_info",
    "purchase",
)


def make_funnel_events(user, *timestamps, **fields):
    """Build one event per funnel step at the given timestamps, skipping steps whose timestamp is None."""
    return [
        make_event(user, name, at=ts, **fields)
        for name, ts in zip(FUNNEL_STEPS, timestamps)
        if ts is not None
    ]


def test_ordered_funnel_allows_ties_and_exactly_30_days_but_not_skipped_steps(spark):
    rows = make_funnel_events("tied", 0, 0, 0, 0, 0) + make_funnel_events(
        "just in time", 0, 1, 2, 3, WINDOW
    )
    rows += make_funnel_events("late", 0, 1, 2, 3, WINDOW + 1) + make_funnel_events(
        "skips", 0, 1, None, 3, 4
    )
    rows += make_funnel_events("backwards", 5, 4, 6, 7, 8) + make_funnel_events(
        "never entered", None, 1, 2, 3, 4
    )
    assert_rows_equal(
        funnel.ordered_funnel(events_of(spark, rows)),
        [("a", "2024-03", 5, 4, 3, 3, 2, 0.4)],
    )


def test_booking_is_abandoned_without_purchase_at_or_after_last_checkout(spark):
    rows = make_funnel_events(
        "same instant", None, None, 5, None, 5
    ) + make_funnel_events("before", None, None, 5, 5, 4)
    rows += [
        make_event("plans", "view_item", at=ts, item_id=plan)
        for ts, plan in ((1, "old"), (5, "tied"), (6, "later"))
    ]
    rows += make_funnel_events("plans", None, None, 5)
    expected = [("a", "before", 5, 4, None, True), ("a", "plans", 5, 3, "tied", False)]
    assert_rows_equal(funnel.find_abandoned_bookings(events_of(spark, rows)), expected)


def test_last_touch_30_day_lookback_includes_both_boundaries(spark):
    rows = [
        make_event("u1", at=0, source="mail"),
        make_event("u1", at=1, source="(direct)"),
    ]
    rows += [make_event("u1", "purchase", at=ts) for ts in (WINDOW, WINDOW, WINDOW + 1)]
    rows += [
        make_event("u2", at=ts, source=source)
        for ts, source in ((5, "c"), (5, "b"), (6, "a"))
    ]
    rows += [make_event("u2", "purchase", at=5)]
    assert_rows_equal(
        attribution.last_touch_attribution(events_of(spark, rows)),
        [
            ("a", "u1", WINDOW, "mail / (none)", 0),
            ("a", "u1", WINDOW + 1, DIRECT, None),
            ("a", "u2", 5, "b / (none)", 5),
        ],
    )


def test_time_decay_attribution_has_7_day_half_life(spark):
    rows = [make_event("u1", at=0, source="old")] * 2 + [
        make_event("u1", "purchase", at=7 * DAY, source="new")
    ]
    rows += [
        make_event("u1", at=8 * DAY, source="afterwards"),
        make_event("u3", "purchase"),
    ]
    rows += [
        make_event("u2", at=-1, source="too old"),
        make_event("u2", at=0, source="old"),
        make_event("u2", "purchase", at=WINDOW),
    ]
    assert_rows_equal(
        attribution.multi_touch_attribution(events_of(spark, rows)),
        [
            ("a", "old / (none)", 2, 1.5, 4 / 3),
            ("a", "new / (none)", 1, 0.5, 2 / 3),
            ("a", DIRECT, 1, 1.0, 1.0),
        ],
    )


def test_purchase_is_attributed_to_last_viewed_plan_within_30_days(spark):
    rows = [
        make_event("u1", "view_item", at=-5, item_id="spa"),
        make_event("u1", "purchase", at=WINDOW),
    ]
    rows += [make_event(user, "view_item", item_id="hut") for user in ("u1", "u2")]
    rows += [make_event("u2", "purchase", at=WINDOW + 1)]
    expected = [("a", "spa", 1, 0, 0.0), ("a", "hut", 2, 1, 0.5)]
    assert_rows_equal(attribution.plan_performance(events_of(spark, rows)), expected)


def test_conversion_path_deduplicates_channels_and_ends_at_first_purchase(spark):
    touches = ((0, "y"), (1, "x"), (2, "y"), (3, "w"), (4, "z"))
    rows = [
        make_event(user, at=ts, source=source, medium="m")
        for user in ("u1", "u2")
        for ts, source in touches
    ]
    rows += [
        make_event("u1", "purchase", at=3),
        make_event("u1", "purchase", at=9),
        make_event("u3"),
        make_event("u4", "purchase"),
    ]
    assert_rows_equal(
        attribution.conversion_paths(
            events_of(spark, [*rows, make_event("u4", at=1, source="later")])
        ),
        [
            ("a", "y / m > x / m > w / m", 1, 1, 1.0),
            ("a", "y / m > x / m > w / m > z / m", 1, 0, 0.0),
            ("a", DIRECT, 2, 1, 0.5),
        ],
    )


def test_revenue_counts_duplicate_transaction_once_in_earliest_month(spark):
    rows = [
        make_event("u1", at=-1, source="mail"),
        make_event("u1", "purchase", "20240331", transaction_id="t1", value=100),
        make_event("u1", "purchase", "20240401", transaction_id="t1", value=120.5),
        make_event("u1", "purchase", transaction_id="t2"),
        make_event("u1", "purchase", value=999),
        make_event("u2", "purchase", transaction_id="t1", value=30),
    ]
    expected = [
        ("a", "2024-03", "mail / (none)", 2, 120.5, 60.25),
        ("a", "2024-03", DIRECT, 1, 30.0, 30.0),
    ]
    assert_rows_equal(
        channels.compute_revenue_by_channel(events_of(spark, rows)), expected
    )


def test_time_to_purchase_uses_first_purchase_and_interpolates_percentiles(spark):
    rows = [make_event(f"u{hours}", at=0) for hours in (0, 1, 2, 13, 99)] + [
        make_event("u1", "purchase", at=50 * HOUR)
    ]
    rows += [
        make_event(f"u{hours}", "purchase", at=hours * HOUR) for hours in (0, 1, 2, 13)
    ]
    assert_rows_equal(
        channels.compute_time_to_purchase(events_of(spark, rows)),
        [("a", DIRECT, 4, 4.0, 1.5, 9.7)],
    )


def test_new_session_starts_only_when_inactivity_exceeds_30_minutes(spark):
    rows = [
        make_event(at=0),
        make_event(at=0),
        make_event(name="purchase", at=SESSION_GAP),
        make_event(at=2 * SESSION_GAP + 1),
        make_event(None),
    ]
    expected = [
        ("a", "u1", 1, 0, SESSION_GAP, 3, 2, True),
        ("a", "u1", 2, 2 * SESSION_GAP + 1, 2 * SESSION_GAP + 1, 1, 1, False),
    ]
    assert_rows_equal(sessions.sessionize_events(events_of(spark, rows)), expected)


def test_duplicate_view_counts_as_bounce_and_landing_page_ties_use_min_path(spark):
    rows = [
        view("u1", "/a"),
        view("u1", "/a"),
        view("u1", "/b", SESSION_GAP + 1),
        make_event("u3", "purchase"),
    ]
    rows += [
        view("u2", "/b"),
        view("u2", "/a"),
        make_event("u2", "purchase", at=SESSION_GAP),
    ]
    expected = [("a", "/a", 2, 1, 1, 0.5, 0.5), ("a", "/b", 1, 1, 0, 1.0, 0.0)]
    assert_rows_equal(
        sessions.compute_landing_page_conversion(events_of(spark, rows)), expected
    )


def test_frequent_page_sets_require_min_support_of_10_users(spark):
    rows = [view(f"u{i}", path) for path in ("/a", "/b", "/c") for i in range(10)]
    rows += [view(f"u{i}", "/d") for i in range(1, 11)] + [make_event("u0", "purchase")]
    expected = [
        ("a", page_set, page_set.count("/"), 10, 1, 0.1)
        for page_set in ("/a#/b", "/a#/c", "/b#/c", "/a#/b#/c")
    ]
    assert_rows_equal(pages.find_frequent_page_sets(events_of(spark, rows)), expected)


def test_cohort_retention_counts_distinct_purchasers_across_year_boundary(spark):
    rows = [make_event(user, day="20241130") for user in "wxyz"] + [
        make_event("w", "purchase", "20241101")
    ]
    rows += [make_event(user, "purchase", "20250101") for user in "wxn"]
    assert_rows_equal(
        users.compute_cohort_retention(user_activity(events_of(spark, rows))),
        [
            ("a", "2024-11", 0, 4, 4, 1, 1.0, 0.25),
            ("a", "2024-11", 2, 4, 2, 2, 0.5, 0.5),
            ("a", "2025-01", 0, 1, 1, 1, 1.0, 1.0),
        ],
    )


def test_rolling_windows_include_user_for_7_and_28_days(spark):
    rows = [
        make_event("u1", "purchase"),
        make_event("u2"),
        make_event("u2", day="20240302"),
    ]
    result_df = users.compute_rolling_conversion_rate(
        events_of(spark, rows), DateRange(date(2024, 3, 1), date(2024, 4, 30))
    )
    expected_by_day = {1: (2, 2, 2, 1, 0.5), 7: (0, 2, 2, 1, 0.5), 8: (0, 1, 2, 1, 0.5)}
    expected_by_day |= {28: (0, 0, 2, 1, 0.5), 29: (0, 0, 1, 0, 0.0)}
    boundary_days_df = result_df.filter("day(report_date) IN (1, 7, 8, 28, 29, 30)")
    assert_rows_equal(
        boundary_days_df,
        [
            ("a", date(2024, 3, day), *metrics)
            for day, metrics in expected_by_day.items()
        ],
    )


def test_traffic_anomaly_is_flagged_only_beyond_5_standard_deviations(spark):
    counts = [*[7] * 28, 12, 13, 2, 1]
    days = [date(2024, 3, 1) + timedelta(days=offset) for offset in range(len(counts))]
    rows = [
        make_event(f"u{i}", day=f"{day:%Y%m%d}")
        for day, count in zip(days, counts)
        for i in range(count)
    ]
    result_df = users.detect_traffic_anomalies(
        events_of(spark, rows), DateRange(days[0], days[-1])
    )
    labeled_days = zip(days[28:], counts[28:], ("normal", "spike", "normal", "drop"))
    assert_rows_equal(
        result_df,
        [("a", day, count, 7.0, 0.0, label) for day, count, label in labeled_days],
    )


def test_portfolio_cube_counts_user_once_per_cell_and_dataset(spark):
    rows = [
        make_event(device={"category": "mobile"}),
        make_event(name="purchase", day="20240401"),
    ]
    rows += [make_event(dataset="b"), make_event(None)]
    result_df = conversion.build_portfolio_cube(events_of(spark, rows)).filter(
        "rollup_level IN (3, 5, 6, 7)"
    )
    assert_rows_equal(
        result_df,
        [
            (3, "a", "(all)", "(all)", 1, 1, 1.0),
            (3, "b", "(all)", "(all)", 1, 0, 0.0),
            (5, "(all)", "2024-03", "(all)", 2, 0, 0.0),
            (5, "(all)", "2024-04", "(all)", 1, 1, 1.0),
            (6, "(all)", "(all)", "mobile", 1, 0, 0.0),
            (6, "(all)", "(all)", "(not set)", 2, 1, 0.5),
            (7, "(all)", "(all)", "(all)", 2, 1, 0.5),
        ],
    )


def test_period_is_partial_if_one_day_is_missing_and_previous_value_is_null_after_gap(
    spark,
):
    rows = [
        make_event(day="20240115"),
        make_event(day="20240201"),
        make_event("u2", day="20240229"),
        make_event(day="20240401"),
    ]
    assert_rows_equal(
        users.build_period_calendar(
            events_of(spark, rows), DateRange(date(2024, 1, 1), date(2024, 4, 29))
        ),
        [
            (
                "a",
                "2024-01",
                date(2024, 1, 1),
                date(2024, 1, 31),
                "2023-12",
                False,
                1,
                1,
                None,
            ),
            (
                "a",
                "2024-02",
                date(2024, 2, 1),
                date(2024, 2, 29),
                "2024-01",
                False,
                2,
                2,
                1,
            ),
            (
                "a",
                "2024-04",
                date(2024, 4, 1),
                date(2024, 4, 30),
                "2024-03",
                True,
                1,
                1,
                None,
            ),
            (
                "a",
                "2024-Q1",
                date(2024, 1, 1),
                date(2024, 3, 31),
                "2023-Q4",
                False,
                3,
                2,
                None,
            ),
            (
                "a",
                "2024-Q2",
                date(2024, 4, 1),
                date(2024, 6, 30),
                "2024-Q1",
                True,
                1,
                1,
                2,
            ),
        ],
    )


def test_cvr_trend_preserves_gap_for_missing_month(spark):
    purchasers_by_day = {"20240101": 1, "20240201": 2, "20240401": 4}
    rows = [
        make_event(f"u{i}", FUNNEL_STEPS[-(i < count)], day)
        for day, count in purchasers_by_day.items()
        for i in range(10)
    ]
    result_df = fit_cvr_trend(
        conversion.conversion_rate(build_user_summary(events_of(spark, rows))),
        date(2024, 6, 1),
    )
    assert_rows_equal(result_df, [("a", 3, 0.1, 7 / 30, 0.6)])


def test_ad_users_are_identified_by_lowercase_cpm_in_first_touch_medium(spark):
    rows = make_funnel_events("ad", 0, 1, medium="x-cpm") + make_funnel_events(
        "capitals", 0, 1, 2, 3, 4, medium="CPM"
    )
    rows += (
        make_funnel_events("ad later", 0)
        + make_funnel_events("ad later", 1, medium="cpm")
        + [make_event(None, "view_item")]
    )
    user_summary_df = build_user_summary(events_of(spark, rows))
    z_score = -0.5 / math.sqrt(1 / 3 * 2 / 3 * (1 + 1 / 2))
    assert_rows_equal(
        conversion.compute_ad_conversion_gap(user_summary_df),
        [("a", "2024-03", 1, 0, 2, 1, 0.0, 0.5, z_score)],
    )
    non_ad_funnel_df = funnel.booking_funnel(without_ad_users(user_summary_df))
    assert_rows_equal(
        non_ad_funnel_df, [("a", "2024-03", 2, 2, 1, 1, 1, 1.0, 0.5, 1.0, 1.0, 0.5)]
    )
    assert_rows_equal(
        funnel.compute_funnel_by_channel(user_summary_df),
        [
            ("a", "2024-03", "(direct) / x-cpm", 1, 1, 0, 0, 0, 0.0),
            ("a", "2024-03", "(direct) / CPM", 1, 1, 1, 1, 1, 1.0),
            ("a", "2024-03", DIRECT, 1, 0, 0, 0, 0, 0.0),
        ],
    )


def test_user_with_over_100_events_in_one_day_is_flagged_as_bot_across_months(spark):
    rows = (
        [make_event("human", "purchase")] * 100
        + [make_event("human", day="20240302")] * 49
        + [make_event(None)] * 150
    )
    rows += [make_event("bot")] * 101 + [make_event("bot", "purchase", "20240401")]
    expected = [
        ("a", "2024-03", 1, 101, 101 / 400, 1, 1, 1.0),
        ("a", "2024-04", 1, 1, 1.0, 0, 0, None),
    ]
    assert_rows_equal(
        conversion.compute_bot_filtered_conversion(events_of(spark, rows)), expected
    )


def test_member_overlap_counts_purchasers_only_if_they_purchased_in_both_datasets(
    spark,
):
    visits = [
        ("a", "m1", -1),
        ("b", "m1", -1),
        ("a", "m2", -1),
        ("b", "m2", 0),
        ("a", "m3", 0),
        ("c", "m4", 0),
    ]
    rows = [
        make_event(name=FUNNEL_STEPS[step], dataset=dataset, user_id=member_id)
        for dataset, member_id, step in visits
    ]
    assert_rows_equal(
        compute_member_overlap(events_of(spark, rows * 2)),
        [("a", "b", 3, 2, 2, 1, 2 / 3)],
    )


def test_event_exported_exactly_at_midnight_cutoff_is_not_late(spark):
    cutoff = datetime(2024, 4, 1, tzinfo=UTC)
    after_cutoff = cutoff + timedelta(microseconds=1)
    rows = [
        make_event(exported_at=cutoff),
        make_event(name="purchase", exported_at=after_cutoff),
        make_event("u2", exported_at=after_cutoff),
    ]
    assert_rows_equal(
        audits.compute_late_data_impact(events_of(spark, rows)),
        [("a", "2024-03", 1, 0, 0.0, 2, 1, 0.5, 2)],
    )


def test_event_param_catalog_counts_entries_and_events_separately(spark):
    entries = [
        make_event_param("k", "x"),
        make_event_param("k", "x"),
        make_event_param("k", 1),
        make_event_param(None, "y"),
    ]
    rows = [
        make_event(event_params=entries),
        make_event(k=0.5),
        make_event(event_params=None),
        make_event(K=""),
    ]
    expected = [
        ("a", "page_view", "k", 4, 2, 0.5, 2, 1, 1, 1),
        ("a", "page_view", "K", 1, 1, 0.25, 1, 0, 0, 1),
    ]
    assert_rows_equal(
        parameters.build_event_param_catalog(events_of(spark, rows)), expected
    )
