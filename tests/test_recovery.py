"""Test that jobs return the same rows when shuffle output is repeatedly lost during execution."""

import pytest

from staylens.queries import attribution, audience, runs
from tests.faults import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [runs.monthly_refresh, audience.stitch_identities, attribution.markov_attribution],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_folder, query):
    assert_recovers_from_shuffle_loss(spark, lambda: query(spark, odd_folder), every=2)
