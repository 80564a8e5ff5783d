"""Test model accuracy on holdout data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest

from staylens import DateRange
from staylens.models.age import estimate_missing_age
from staylens.models.forecast import forecast_daily_users
from staylens.models.propensity import purchase_propensity
from staylens.models.segments import COUNT_COLUMNS, visitor_segments
from staylens.queries import estimates
from staylens.queries.inputs import LAST_YEAR, read_reporting_events
from staylens.queries.shared_sql import SCOPED, USERS
from tests.building import DAY, MINUTE, make_event, events_of
from tests.comparing import assert_rows_equal, connect_duckdb

OCTOBER = date(2024, 10, 1)
USERS_SQL = f"""
WITH {SCOPED}
SELECT dataset, user_pseudo_id, min(event_date) < '20241001' AS is_early,
    (min(event_timestamp) FILTER (event_name = 'purchase') - min(event_timestamp) <= {30 * DAY}) IS TRUE AS purchased,
    max(list_max([entry.value.string_value FOR entry IN event_params IF entry.key = 'age'])) AS age,
    count(*) FILTER (event_name = 'page_view') AS page_views, count(*) FILTER (stage = 2) AS plan_views,
    count(DISTINCT day) AS active_days
FROM known GROUP BY ALL
"""


@pytest.fixture(scope="module")
def users(sample_folder):
    return connect_duckdb(sample_folder).sql(USERS_SQL)


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_folder, users
):
    result_df = estimates.purchase_propensity(spark, sample_folder)
    holdout_users = users.filter("NOT is_early").select(
        "dataset, user_pseudo_id, purchased"
    )
    assert_rows_equal(result_df.drop("score"), holdout_users.fetchall())
    scored_pdf = result_df.toPandas()
    num_buyers = scored_pdf["purchased"].sum()
    mann_whitney_u = (
        scored_pdf["score"].rank()[scored_pdf["purchased"]].sum()
        - num_buyers * (num_buyers + 1) / 2
    )
    assert mann_whitney_u / (num_buyers * (len(scored_pdf) - num_buyers)) >= 0.75
    assert 1 / 1.3 <= scored_pdf["score"].mean() / scored_pdf["purchased"].mean() <= 1.3
    assert scored_pdf["score"].between(0, 1).all()


def test_propensity_uses_only_browsing_events_in_feature_window(spark):
    history = [make_event(f"idle{n}") for n in range(20)]
    history += [
        make_event(f"buyer{n}", name)
        for n in range(10)
        for name in ("page_view", "view_item", "purchase")
    ]
    holdout_events = [
        *(
            make_event(user, day="20241101")
            for user in ("plain", "keen", "slow", "books")
        ),
        make_event("keen", "view_item", "20241101", 10 * MINUTE),
        make_event("slow", "view_item", "20241101", 10 * MINUTE + 1),
        make_event("books", "purchase", "20241101", 1, user_id="m1", medium="email"),
        make_event("no browsing", "scroll", "20241101"),
    ]
    scored_df = purchase_propensity(events_of(spark, history + holdout_events), OCTOBER)
    scores = {row.user_pseudo_id: row.score for row in scored_df.collect()}
    assert scores["keen"] > scores["plain"] == scores["slow"] == scores["books"]
    assert 0 < scores["no browsing"] < 1


@pytest.mark.parametrize(
    "history", [[], [make_event("idle")], [make_event("buyer", "purchase")]]
)
def test_propensity_falls_back_to_base_rate_without_both_classes(spark, history):
    (row,) = purchase_propensity(
        events_of(spark, [*history, make_event("new", day="20241101")]), OCTOBER
    ).collect()
    assert 0 < row.score < 1


def test_age_estimates_beat_majority_class_baseline_on_holdout(
    spark, sample_folder, users
):
    result_df = estimates.estimate_missing_age(spark, sample_folder)
    inference_users = users.filter("NOT is_early OR age IS NULL").select(
        "dataset, user_pseudo_id, age"
    )
    assert_rows_equal(result_df.drop("predicted_age"), inference_users.fetchall())
    training_users = users.filter("is_early AND age IS NOT NULL")
    [(majority_class, training_labels)] = training_users.aggregate(
        "mode(age), list(DISTINCT age)"
    ).fetchall()
    predictions_pdf = result_df.toPandas()
    labeled_pdf = predictions_pdf.dropna(subset="stated_age")
    assert predictions_pdf["predicted_age"].isin(training_labels).all()
    accuracy = (labeled_pdf["predicted_age"] == labeled_pdf["stated_age"]).mean()
    assert accuracy >= (labeled_pdf["stated_age"] == majority_class).mean() + 0.06


def test_age_estimates_ignore_the_stated_age(spark):
    plan_by_age = {"18-24": "hostel", "65+": "spa"}
    history = [
        make_event(f"{age}{n}", age=age, item_id=plan)
        for age, plan in plan_by_age.items()
        for n in range(10)
    ]
    holdout_event = make_event("new", day="20241101", age="65+", item_id="hostel")
    result_df = estimate_missing_age(
        events_of(spark, [*history, holdout_event]), OCTOBER
    )
    assert_rows_equal(result_df, [("a", "new", "65+", "18-24")])


def test_every_stated_age_can_be_predicted(spark):
    ages = [str(age) for age in range(20, 60)]
    history = [
        make_event(f"{age}-{n}", age=age, item_id=f"plan {age}")
        for age in ages
        for n in range(70 - int(age))
    ]
    holdout_events = [
        make_event(age, day="20241101", item_id=f"plan {age}") for age in ages
    ]
    result_df = estimate_missing_age(
        events_of(spark, history + holdout_events), OCTOBER
    )
    assert_rows_equal(result_df, [("a", age, None, age) for age in ages])


@pytest.mark.parametrize(
    ("history", "predicted"), [([], None), ([make_event("old", age="")], "")]
)
def test_age_estimates_with_fewer_than_two_classes(spark, history, predicted):
    result_df = estimate_missing_age(
        events_of(spark, [*history, make_event("new")]), OCTOBER
    )
    assert_rows_equal(result_df, [("a", "new", None, predicted)])


def test_segments_are_compact_and_stable(spark, sample_folder, users):
    result_df = estimates.visitor_segments(spark, sample_folder)
    assert_rows_equal(
        result_df.drop("segment"),
        users.select("dataset, user_pseudo_id, " + ", ".join(COUNT_COLUMNS)).fetchall(),
    )
    result_pdf = result_df.toPandas()
    points = np.log1p(result_pdf[list(COUNT_COLUMNS)].to_numpy())
    segments = result_pdf["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert squared_distances[
        np.arange(len(points)), segments
    ].sum() <= 0.3 * points.var(axis=0).sum() * len(points)
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_segments_with_fewer_points_than_clusters(spark):
    result_df = visitor_segments(
        events_of(
            spark,
            [
                make_event("a"),
                make_event("b"),
                make_event("c"),
                make_event("c"),
                make_event(None),
            ],
        )
    )
    assert_rows_equal(
        result_df.select("user_pseudo_id", "segment"), [("a", 0), ("b", 0), ("c", 1)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    daily_users = connect_duckdb(sample_folder).sql(
        f"WITH {SCOPED} SELECT dataset, day, {USERS} FROM scoped GROUP BY ALL"
    )
    actuals = {(dataset, day): count for dataset, day, count in daily_users.fetchall()}
    rows = estimates.forecast_daily_users(spark, sample_folder).collect()
    last_week_start = date(2024, 12, 21)
    datasets = {dataset for dataset, day in actuals if day <= date(2024, 12, 27)}
    horizon = [
        (dataset, last_week_start + timedelta(days=offset))
        for dataset in datasets
        for offset in range(7, 35)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, actuals.get(key, 0)) for key in horizon
    )
    baseline_keys = [
        (
            row.dataset,
            last_week_start
            + (row.forecast_date - last_week_start) % timedelta(weeks=1),
        )
        for row in rows
    ]
    naive_forecasts = [actuals.get(key, 0) for key in baseline_keys]
    naive_error = sum(
        abs(row.actual_users - forecast)
        for row, forecast in zip(rows, naive_forecasts, strict=True)
    )
    assert (
        sum(abs(row.actual_users - row.forecast_users) for row in rows) <= naive_error
    )


def test_forecast_ignores_events_after_training_cutoff(spark, sample_folder):
    events_df = read_reporting_events(spark, sample_folder, LAST_YEAR)
    expected_df = forecast_daily_users(
        events_df.where("event_date <= '20241227'"), LAST_YEAR
    ).drop("actual_users")
    assert_rows_equal(
        forecast_daily_users(events_df, LAST_YEAR).drop("actual_users"),
        expected_df.collect(),
    )


def test_forecast_handles_sparse_history(spark):
    rows = [
        make_event(day="20240303", dataset="one day"),
        make_event(None, dataset="no users"),
        make_event(day="20230101", dataset="before the range"),
        make_event(day="20240310", dataset="too new"),
    ]
    forecasts = forecast_daily_users(
        events_of(spark, rows), DateRange(date(2024, 1, 1), date(2024, 3, 31))
    ).collect()
    assert len(forecasts) == 3 * 28
    assert all(
        row.forecast_users
        == pytest.approx(1 if row.dataset == "one day" else 0, abs=0.1)
        for row in forecasts
    )
