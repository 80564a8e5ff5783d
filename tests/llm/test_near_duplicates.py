"""Tests for near-duplicate detection against brute-force pairwise weighted Jaccard similarity."""

import math
from collections import Counter
from random import Random
from statistics import median_low

import numpy as np
import pytest

from staylens.llm import near_duplicates, queries
from staylens.llm.frames import digest, text_or_empty
from staylens.llm.near_duplicates import (
    SimilarityConfig,
    consistent_weighted_samples,
    drop_near_duplicates,
    near_duplicate_groups,
)
from staylens.llm.shingles import weighted_shingles
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    find_connected_components,
    make_documents_df,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)


def count_shingles(text):
    words = tuple(text.lower().encode().split())
    return Counter(words[start : start + 5] for start in range(max(len(words) - 4, 1)))


def compute_tf_idf(texts):
    """Return the TF-IDF shingle weights of each distinct text and the document frequency of each shingle."""
    counts = {text: count_shingles(text) for text in texts}
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + count))
        for shingle, count in doc_freqs.items()
    }
    return {
        text: {shingle: tf * idf[shingle] for shingle, tf in term_freqs.items()}
        for text, term_freqs in counts.items()
    }, doc_freqs


def cap_idf_at_median(tf_idf, doc_freqs):
    """Yield each text and its shingle weights, with IDF capped at the median for that text."""
    for text, weights in tf_idf.items():
        median_idf = 1 + math.log(
            (1 + len(tf_idf))
            / (1 + median_low(doc_freqs[shingle] for shingle in weights))
        )
        yield text, {
            shingle: min(weights[shingle], tf * median_idf)
            for shingle, tf in count_shingles(text).items()
        }


def make_similarity_predicate(rows, weights_by_text, threshold):
    weights = [
        {
            hash(shingle): weight
            for shingle, weight in weights_by_text[text or ""].items()
        }
        for _, text in rows
    ]
    hashes = [frozenset(shingles) for shingles in weights]
    totals = [sum(shingles.values()) for shingles in weights]

    def is_similar(left, right):
        overlap = sum(
            min(weights[left][shingle], weights[right][shingle])
            for shingle in hashes[left] & hashes[right]
        )
        return overlap >= threshold * (totals[left] + totals[right] - overlap) - 1e-9

    return is_similar


def cluster_brute_force(rows, threshold=0.8):
    tf_idf, doc_freqs = compute_tf_idf(text or "" for _, text in rows)
    is_similar, is_similar_capped = (
        make_similarity_predicate(rows, weights, threshold)
        for weights in (tf_idf, dict(cap_idf_at_median(tf_idf, doc_freqs)))
    )
    for (doc_id, _), group in zip(
        rows,
        find_connected_components(
            len(rows), lambda *pair: is_similar(*pair) or is_similar_capped(*pair)
        ),
    ):
        min_id = min(rows[member][0] for member in group)
        yield doc_id, min_id, len(group), doc_id == min_id


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    seeds, elements = (
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (6000, 700)
    )
    weights = rng.lognormal(1, 1, len(elements))
    for other_weights in (
        weights,
        weights * 2,
        weights * rng.lognormal(0, 0.3, len(weights)),
        weights[::-1],
    ):
        samples = [
            np.array(consistent_weighted_samples(elements, element_weights, seeds))
            for element_weights in (weights, other_weights)
        ]
        expected = (
            np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum()
        )
        assert (samples[0] == samples[1]).all(axis=0).mean() == pytest.approx(
            expected, abs=0.02
        )


def test_document_frequencies_are_exact_across_blocks(spark):
    rng = Random(2)
    passages = [generate_text(rng, 12) for _ in range(30)]
    texts = [" ".join(rng.choices(passages, k=rng.randint(1, 4))) for _ in range(300)]
    tf_idf, doc_freqs = compute_tf_idf(texts)
    texts_df = make_documents_df(spark, enumerate(texts)).select(
        digest(text_or_empty()).alias("digest"), "text"
    )
    result_df = weighted_shingles(
        texts_df, len(tf_idf), sum(map(len, tf_idf)), 5, 0.0, block_bytes=1000
    )
    expected = [
        (
            text,
            sum(weights.values()),
            math.fsum(
                weight for shingle, weight in weights.items() if doc_freqs[shingle] > 1
            ),
        )
        for text, weights in tf_idf.items()
    ]
    assert_rows_equal(
        result_df.join(texts_df.distinct(), "digest").select("text", "total", "shared"),
        expected,
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=8, samples_per_band=1)],
    ids=["usual", "lax"],
)
def test_groups_match_brute_force(unusual_spark, similarity):
    rng = Random(3)
    original = generate_text(rng, 300)
    chain = [generate_text(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    passages = [generate_text(rng, 30) for _ in range(8)]
    texts = (
        [original] * 40
        + [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(60)]
        + chain
    )
    texts += [" ".join(rng.sample(passages, rng.randint(5, 7))) for _ in range(60)]
    texts += [f"{passages[0]} {generate_text(rng, 60)}" for _ in range(30)]
    rng.shuffle(texts)
    expected = list(cluster_brute_force(list(enumerate(texts))))
    assert 40 < sum(is_kept for *_, is_kept in expected) < 160
    assert_rows_equal(
        near_duplicate_groups(
            make_documents_df(unusual_spark, enumerate(texts)), similarity
        ),
        expected,
    )


@pytest.mark.parametrize("copies", [3, 500])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, copies):
    rng = Random(4)
    original = generate_text(rng, 200)
    footer = generate_text(rng, 100)
    # Synthetic data: after four edits, a copy shares at least 176 of 216 shingles with the original (Jaccard 0.81).
    cluster = [original, *(apply_random_edits(rng, original, 4) for _ in range(copies))]
    non_duplicates = [apply_random_edits(rng, original, 20) for _ in range(20)] + [
        f"{generate_text(rng, 50)} {footer}" for _ in range(80)
    ]
    result_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(cluster + non_duplicates))
    )
    expected = [
        (doc_id, 0 if doc_id < len(cluster) else doc_id)
        for doc_id in range(len(cluster + non_duplicates))
    ]
    assert_rows_equal(result_df.select("doc_id", "group_id"), expected)


def test_groups_recurring_edits_without_quadratic_candidate_pairs(spark, monkeypatch):
    rng = Random(6)
    words = generate_text(rng, 150).split()
    texts = [" ".join(words)]
    # Synthetic data: each position has only three possible edits, so every edit appears in several copies.
    for _ in range(400):
        edits = {
            position: f"new{rng.randrange(3)}"
            for position in rng.sample(range(150), rng.randint(2, 5))
        }
        texts.append(
            " ".join(edits.get(position, word) for position, word in enumerate(words))
        )
    pair_counts = []
    original_stored = near_duplicates.stored

    def store_and_count_pairs(df, purpose):
        df = original_stored(df, purpose)
        pair_counts.append(df.count() if purpose == "pairs" else 0)
        return df

    monkeypatch.setattr(near_duplicates, "stored", store_and_count_pairs)
    rows = list(enumerate(texts))
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows)), cluster_brute_force(rows)
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_groups_documents_differing_only_in_boilerplate(spark):
    rng = Random(5)
    article = generate_text(rng, 100)
    footer = generate_text(rng, 60)
    texts = [
        article,
        f"{article} {footer}",
        *(f"{generate_text(rng, 100)} {footer}" for _ in range(100)),
    ]
    result_df = near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        result_df.filter("group_size > 1").select("doc_id", "group_id"),
        [(0, 0), (1, 0)],
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    long_text = generate_long_text()
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "two words more"),
    ]
    rows += [
        (7, "repeated row"),
        (7, "repeated row"),
        (None, "repeated row"),
        (None, "no id"),
        (6, "same id"),
    ]
    rows += [
        (8, long_text),
        (9, f"{long_text} and an end"),
        (10, long_text[: len(long_text) * 2 // 3]),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]
    expected += [
        *[(6, 6, 1, True), (7, 7, 3, True)] * 2,
        (None, 7, 3, False),
        (None, None, 1, True),
    ]
    expected += [(8, 8, 2, True), (9, 8, 2, False), (10, 10, 1, True)]
    assert_rows_equal(near_duplicate_groups(documents_df), expected)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert_columns_preserved(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 4, 6, 6, 7, None, 8, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_data_groups_match_brute_force(spark, sample_folder, sample_documents):
    assert SimilarityConfig().recall > 0.99
    expected = cluster_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    )
    assert_rows_equal(queries.near_duplicate_documents(spark, sample_folder), expected)
