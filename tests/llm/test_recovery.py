"""Tests that corpus jobs return the same rows when shuffle output is repeatedly lost during execution."""

import pytest

import corpus_pipeline
from staylens.llm import queries
from tests.faults import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.near_duplicate_embeddings]
)
def test_shuffle_output_loss_does_not_change_results(spark, sample_folder, job):
    assert_recovers_from_shuffle_loss(spark, lambda: job(spark, sample_folder))
