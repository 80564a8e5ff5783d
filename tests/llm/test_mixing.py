"""Tests for source mixing against a pure-Python reference for budget allocation and sampling order."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from staylens.llm import queries
from staylens.llm.frames import uniform_hash, text_or_empty
from staylens.llm.mixing import MixConfig, mix_sources
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def allocate_budget(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, repeatedly redistributing any excess over a source's epoch cap."""
    targets, remaining, uncapped_sources = (
        dict.fromkeys(sizes, 0.0),
        budget * sum(sizes.values()),
        set(sizes),
    )
    while remaining > 1e-9 and sum(weights[source] for source in uncapped_sources):
        budget_per_weight = remaining / sum(
            weights[source] for source in uncapped_sources
        )
        proposed = {
            source: targets[source] + budget_per_weight * weights[source]
            for source in uncapped_sources
        }
        targets |= {
            source: min(amount, float(max_epochs * sizes[source]))
            for source, amount in proposed.items()
        }
        remaining = sum(proposed[source] - targets[source] for source in proposed)
        uncapped_sources = {
            source
            for source in proposed
            if targets[source] < max_epochs * sizes[source]
        }
    return targets


def assign_cyclic_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)}


def test_samples_documents_in_key_order_after_full_epochs(unusual_spark):
    rng = Random(1)
    sources = ["hot", "hot", "hot", "", "Z", "a", "ｚ", "😀", None]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(40)), None, rng.choice(sources))
        for doc_id in range(500)
    ]
    documents_df = make_documents_df(
        unusual_spark, [*rows, (500, None, None, "nothing")]
    )
    draws = dict(
        documents_df.select(
            "doc_id", uniform_hash(F.lit(0), "doc_id", text_or_empty())
        ).collect()
    )
    sizes = Counter({"nothing": 0})
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    expected = [(500, 0, 0, 0.0, 0)]
    for source, target in allocate_budget(
        sizes, assign_cyclic_weights(sizes), 1.5, 2
    ).items():
        epochs, remaining = divmod(target, sizes[source] or 1)
        ranked_docs = sorted(
            (-math.log(draws[doc_id]) / (1 + doc_id % 4), doc_id, text)
            for doc_id, text, _, doc_source in rows
            if doc_source == source
        )
        for _, doc_id, text in ranked_docs:
            copies = int(epochs) + (count_words(text) / 2 < remaining)
            remaining = remaining - count_words(text)
            expected.append(
                (
                    doc_id,
                    count_words(text),
                    sizes[source],
                    target,
                    count_words(text) * copies,
                )
            )
    mix = mix_sources(documents_df, queries.MIX_CONFIG, quality=1 + F.col("doc_id") % 4)
    assert_rows_equal(mix.ledger().drop("source", "copies"), expected)
    copies = mix.ledger().filter("copies > 0").select("doc_id", "copies")
    assert_rows_equal(mix.documents().groupBy("doc_id").count(), copies.collect())


def test_samples_documents_in_proportion_to_quality(spark):
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'one word' AS text", "'web' AS source"
    )
    quality = F.lit([4.0, 1.0, 0.0, -1.0, math.nan, None])[
        (F.col("doc_id") % 6).cast("int")
    ]
    sampled_df = mix_sources(
        documents_df, MixConfig({"web": 1}, budget=0.02), quality=quality
    ).documents()
    counts = dict(sampled_df.groupBy(F.col("doc_id") % 6).count().collect())
    assert sum(counts.values()) == 1200 and counts.keys() == {0, 1}
    assert counts[0] / counts[1] == pytest.approx(4, rel=0.2)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, text, None, "odd") for text in (*EDGE_CASE_TEXTS, generate_long_text())
    ] * 2 + [(1, "left out", None, "other")]
    mix = mix_sources(
        with_conflicting_columns(make_documents_df(spark, rows)),
        MixConfig({"odd": 1}, budget=9, max_epochs=3),
    )
    assert_columns_preserved(mix.documents())
    assert_rows_equal(
        mix.documents().select("text"), [row[1:2] for row in rows[:-1]] * 3
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(make_documents_df(spark, []), queries.MIX_CONFIG)
    assert mix.ledger().collect() == mix.documents().collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": [-1]}, {"weights": [1], "max_epochs": 1.5}],
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)


def test_sample_data_sources_are_within_half_a_document_of_target(
    spark, sample_folder, sample_documents
):
    result_df = queries.source_mix(spark, sample_folder)
    assert "Python" not in get_query_plan(result_df)
    rows = result_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: count_words(doc["text"]) for doc in sample_documents
    }
    sizes = {row.source: row.source_size for row in rows}
    for source, target in allocate_budget(
        sizes, assign_cyclic_weights(sizes), 1.5, 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
