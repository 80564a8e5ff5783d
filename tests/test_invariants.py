"""Test invariants across the core analyses that must hold for any input events."""

import pytest
from pyspark.sql import functions as F

from staylens.operators.census import build_user_summary
from staylens.operators.channels import decompose_cvr_change_by_channel
from staylens.plans.runs import Analyses
from staylens.queries.inputs import LAST_YEAR, read_reporting_events
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def events(spark, odd_folder):
    return read_reporting_events(spark, odd_folder, LAST_YEAR)


@pytest.fixture(scope="module")
def analyses(events):
    return Analyses.of(build_user_summary(events))


def test_channel_counts_sum_to_total_users_and_purchasers(analyses):
    totals_df = analyses.traffic.groupBy("dataset", "period").sum(
        "total_users", "purchase_users"
    )
    assert_rows_equal(
        totals_df,
        analyses.conversion.select(
            "dataset", "period", "active_users", "purchase_users"
        ).collect(),
    )


def test_excluding_ad_users_never_increases_counts(analyses):
    assert analyses.conversion.filter("active_users_no_ads > active_users").isEmpty()
    assert analyses.conversion.filter(
        "purchase_users_no_ads > purchase_users"
    ).isEmpty()
    assert not analyses.conversion.filter(
        "active_users_no_ads < active_users"
    ).isEmpty()


def test_audience_shares_sum_to_one_for_nonempty_groups(analyses):
    groups = analyses.audience.filter("total_users > 0").groupBy(
        "dataset", "period", "demographic_type"
    )
    totals = [
        row.total for row in groups.agg(F.sum("percentage").alias("total")).collect()
    ]
    assert totals and totals == pytest.approx([1] * len(totals))


def test_channel_effects_sum_to_cvr_change(analyses):
    cvr = {(row.dataset, row.period): row.cvr for row in analyses.conversion.collect()}
    period_groups = decompose_cvr_change_by_channel(analyses.traffic).groupBy(
        "dataset", "period", "previous_period"
    )
    for dataset, period, previous_period, effect in period_groups.agg(
        F.expr("sum(mix_effect + rate_effect)")
    ).collect():
        assert effect == pytest.approx(
            cvr[dataset, period] - cvr[dataset, previous_period]
        )


def test_results_are_invariant_to_duplicate_and_reordered_events(events, analyses):
    duplicated_df = events.union(events).repartition(5, "event_name")
    assert_rows_equal(
        Analyses.of(build_user_summary(duplicated_df)).census, analyses.census.collect()
    )


def test_property_metrics_are_independent_of_other_properties(events, analyses):
    single_property = Analyses.of(
        build_user_summary(events.filter("dataset = 'site_101'"))
    )
    for name in ("conversion", "funnel", "traffic", "audience"):
        assert_rows_equal(
            getattr(single_property, name),
            getattr(analyses, name).filter("dataset = 'site_101'").collect(),
        )
