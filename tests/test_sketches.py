"""Tests comparing estimates with exact results, using exports and generated data large enough to fill the sketches."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from staylens.operators import sketches
from staylens.queries import estimates
from staylens.queries.shared_sql import CONVERSION_COLUMNS, SCOPED, param_sql
from tests.building import make_event, events_of, view
from tests.comparing import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, query):
    return connect_duckdb(folder).sql(f"WITH {SCOPED} {query}").fetchall()


def near(count, scale=None):
    return pytest.approx(count, abs=max(2, 0.05 * (count if scale is None else scale)))


def generate_events(
    spark, num_events, user_expr, name_expr="'page_view'", key="medium", value="NULL"
):
    """Generate events indexed by `id` from SQL expressions for the user ID, event name and one parameter value."""
    param_expr = f"named_struct('key', '{key}', 'value', named_struct('string_value', string({value}), 'int_value', id))"
    return spark.range(num_events).selectExpr(
        "'a' AS dataset",
        "string(20240301 + id % 7) AS event_date",
        f"string({user_expr}) AS user_pseudo_id",
        f"{name_expr} AS event_name",
        f"array({param_expr}) AS event_params",
        "named_struct('category', string(NULL)) AS device",
    )


def test_conversion_estimates_are_within_tolerance(spark, folder):
    actual = {
        row[:2]: row[2:5]
        for row in estimates.approx_conversion_rate(spark, folder).collect()
    }
    exact_counts = run_exact_query(
        folder,
        f"SELECT dataset, period, count(*), {CONVERSION_COLUMNS} FROM scoped GROUP BY ALL",
    )
    assert actual == {
        row[:2]: (row[2], near(row[3]), near(row[4]) if row[4] else 0)
        for row in exact_counts
    }


def test_sketch_rollups_are_within_tolerance(spark, folder):
    actual = {
        row[:3]: row[3:]
        for row in estimates.user_sketch_rollup(spark, folder).collect()
    }
    exact_counts = run_exact_query(
        folder,
        """SELECT grouping(dataset) = 1, coalesce(dataset, '(all)'), label, count(DISTINCT day), count(DISTINCT who),
            count(DISTINCT who) FILTER (event_name = 'purchase')
        FROM (SELECT *, (dataset, user_pseudo_id) AS who, unnest([month, quarter, 'all']) AS label FROM known)
        GROUP BY label, ROLLUP (dataset)""",
    )
    assert actual == {
        row[:3]: (row[3], near(row[4]), near(row[5])) for row in exact_counts
    }


def test_sketch_rollup_rerun_is_idempotent(spark, odd_folder, tmp_path):
    expected = estimates.user_sketch_rollup(
        spark, odd_folder, output=str(tmp_path)
    ).collect()
    assert_rows_equal(
        estimates.user_sketch_rollup(spark, odd_folder, output=str(tmp_path)), expected
    )


def test_user_counts_include_empty_id_and_exclude_null_id(spark):
    events_df = events_of(
        spark, [make_event("", "purchase"), make_event(None, "purchase", "20240401")]
    )
    expected = [("a", "2024-03", 1, 1, 1, 1.0), ("a", "2024-04", 1, 0, 0, None)]
    assert_rows_equal(sketches.approx_conversion_rate(events_df), expected)


def test_high_cardinality_user_sketches_stay_small_and_accurate(spark):
    events_df = generate_events(
        spark, 600_000, "id % 300000", "if(id < 40000, 'purchase', 'page_view')"
    )
    daily_sketches_df = sketches.build_daily_user_sketches(events_df)
    assert daily_sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000
    rollup_df = sketches.roll_up_user_sketches(
        daily_sketches_df.union(daily_sketches_df)
    )
    for row in (
        rollup_df.collect() + sketches.approx_conversion_rate(events_df).collect()
    ):
        assert (row.active_users, row.purchase_users) == (near(300_000), near(40_000))


def test_top_pages_are_exact_below_sketch_capacity(spark, folder):
    query = "SELECT dataset, page_path, count(page_path) FROM scoped GROUP BY ALL"
    exact_views = {row[:2]: row[2] for row in run_exact_query(folder, query)}
    actual = estimates.approx_top_pages(spark, folder).orderBy("page_rank").collect()
    for dataset in {dataset for dataset, _ in exact_views}:
        counts = sorted(
            (
                count
                for (site, _), count in exact_views.items()
                if site == dataset and count
            ),
            reverse=True,
        )
        rows = [row for row in actual if row.dataset == dataset]
        assert [(row.page_rank, row.page_views) for row in rows] == list(
            enumerate(counts[:20], 1)
        )
        assert all(
            (row.page_views, row.total_views)
            == (exact_views[dataset, row.page_path], sum(counts))
            for row in rows
        )


@pytest.mark.parametrize("popular_pages", [30, 3])
def test_top_pages_are_complete_despite_long_tail(spark, popular_pages):
    url_expr = f"concat('https://inn.example/', if(id % 2 = 0, id div 2 % {popular_pages}, -id))"
    actual = sketches.approx_top_pages(
        generate_events(spark, 300_000, "id", key="page_location", value=url_expr)
    ).collect()
    assert sorted(row.page_rank for row in actual) == list(range(1, 21))
    assert sum("-" not in row.page_path for row in actual) == min(popular_pages, 20)
    for row in actual:
        assert row.page_views == pytest.approx(
            1 if "-" in row.page_path else 150_000 / popular_pages, abs=600
        )


def test_top_pages_count_duplicate_views_and_empty_paths(spark):
    events_df = events_of(
        spark, [view(None, ""), view(None, ""), view("u1", "/a"), make_event("u1")]
    )
    assert_rows_equal(
        sketches.approx_top_pages(events_df), [("a", 1, "", 2, 3), ("a", 2, "/a", 1, 3)]
    )


def test_engagement_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    engagement_expr = param_sql("engagement_time_msec", "int_value")
    device_expr = "coalesce(device.category, '(not set)')"
    query = f"SELECT dataset, {device_expr}, list({engagement_expr}) FROM scoped WHERE {engagement_expr} NOTNULL"
    values_by_group = {
        row[:2]: sorted(row[2])
        for row in run_exact_query(folder, f"{query} GROUP BY ALL")
    }
    actual = estimates.approx_engagement_quantiles(spark, folder).collect()
    assert {row[:2]: row.reading_count for row in actual} == {
        key: len(values) for key, values in values_by_group.items()
    }
    for row in actual:
        values, rank_tolerance = values_by_group[row[:2]], 0.005 * row.reading_count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in values
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_engagement_quantiles_are_accurate_on_large_input(spark):
    (row,) = sketches.approx_engagement_quantiles(
        generate_events(spark, 400_000, "id", key="engagement_time_msec")
    ).collect()
    assert row[3:] == pytest.approx((200_000, 360_000, 396_000), abs=2000)


def test_channel_overlap_covers_every_pair(spark, folder):
    query = "SELECT dataset, medium, list(user_pseudo_id) FROM known WHERE medium NOTNULL GROUP BY ALL"
    channel_users = sorted(run_exact_query(folder, query))
    expected = {}
    for (site, medium, users), (other_site, other_medium, other_users) in combinations(
        channel_users, 2
    ):
        if site == other_site:
            union_size = len({*users, *other_users})
            expected[site, medium, other_medium] = near(union_size), near(
                len(set(users) & set(other_users)), union_size
            )
    assert {
        row[:3]: row[3:]
        for row in estimates.approx_channel_overlap(spark, folder).collect()
    } == expected


def test_channel_overlap_handles_large_audiences_and_many_channels(spark):
    medium_expr = "CASE WHEN id < 200000 THEN 'a' WHEN id < 400000 THEN 'b' ELSE concat('tail', id) END"
    events_df = generate_events(
        spark, 400_070, "if(id < 200000, id, id - 50000)", value=medium_expr
    )
    rows = sketches.approx_channel_overlap(events_df).collect()
    actual = {row[1:3]: row[3:] for row in rows}
    assert len(rows) == len(actual) == 72 * 71 // 2
    assert actual["a", "b"] == (near(350_000), near(50_000, 350_000))
    assert actual["tail400000", "tail400069"] == (2, 0)
