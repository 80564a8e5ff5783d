"""Tests for quality metrics against pure Python, binomial bounds against exact sums, and risk on unlabelled documents."""

import math
import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staylens.llm import queries
from staylens.llm.quality import (
    apply_rules,
    binomial_cdf,
    binomial_upper_bound,
    calibrate,
    evaluate_quality,
    compute_document_metrics,
)
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def exact_binomial_cdf(successes, trials, probability):
    return sum(
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(successes + 1)
    )


def test_computes_edge_case_metrics_and_applies_only_base_checks_without_labels(spark):
    rng = Random(1)
    repeated_phrase = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        generate_long_text(5000) * 2,
        "w " * 8,
        "w " * 9,
        "a\n a\na\n \n \n#*$%&|<>",
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(5, 60)]
    texts += [
        f"{repeated_phrase} {' '.join(map(str, range(gap)))} {repeated_phrase}"
        for gap in (41, 42)
    ]
    texts += [" ".join(map(str, range(size))) for size in (19, 20, 20)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    expected = [compute_base_metrics(text) for text in texts]
    assert [row[-1] for row in expected[-5:]] == [True, False, True, False, False]
    result_df = evaluate_quality(documents_df, make_labels_df(spark, [(None, 1)]))
    assert_rows_equal(
        result_df.select(*BASE_METRIC_COLUMNS, "kept", "risk_bound"),
        [(*row, not row[-1], None) for row in expected],
    )


def test_binomial_cdf_and_upper_bound_are_exact(spark):
    cases = [(0, 59, 0.05), (3, 200, 0.05), (20, 900, 0.01), (7, 7, 0.3)]
    successes = F.col("hits")
    trials = F.col("trials")
    probability = F.col("chance")
    cases_df = spark.createDataFrame(cases, "hits long, trials long, chance double")
    result_df = cases_df.select(
        "*",
        binomial_cdf(successes, trials, probability),
        binomial_upper_bound(successes, trials, F.lit(0.01)),
    )
    for *case, cdf, upper_bound in result_df.collect():
        assert cdf == pytest.approx(exact_binomial_cdf(*case))
        assert exact_binomial_cdf(*case[:2], upper_bound) == pytest.approx(
            0.01 if case[0] < case[1] else 1, rel=1e-5
        )
    median_cdf_df = spark.range(1).select(
        binomial_cdf(F.lit(50_000), F.lit(1_000_000), F.lit(0.05))
    )
    assert median_cdf_df.first()[0] == pytest.approx(0.5, abs=0.005)


def test_cutoffs_bound_false_rejection_rate_in_every_stratum(unusual_spark):
    rng = Random(2)

    def generate_noisy_text(symbol_rate):
        return " ".join(
            word + "#" * (rng.random() < symbol_rate)
            for word in generate_text(rng, 60).split()
        )

    # Synthetic bad documents have more symbols than good ones. In "code" the classes overlap and most documents are bad.
    rates = {"prose": (0.0, 0.3, 0.3), "code": (0.3, 0.45, 0.8), None: (0.0, 0.3, 0.3)}
    rows, is_good = [], {}
    for stratum, (good_symbol_rate, bad_symbol_rate, bad_fraction) in rates.items():
        for doc_id in range(
            len(rows), len(rows) + (6000 if stratum == "code" else 800)
        ):
            is_good[doc_id] = rng.random() > bad_fraction
            rows.append(
                (
                    doc_id,
                    generate_noisy_text(
                        good_symbol_rate if is_good[doc_id] else bad_symbol_rate
                    ),
                    stratum,
                )
            )
    labels = [(doc_id, int(label)) for doc_id, label in is_good.items() if doc_id % 2]
    metrics_df = compute_document_metrics(
        make_documents_df(
            unusual_spark, [*rows, (-1, generate_noisy_text(1), "unlabelled")]
        )
    )
    calibration_df = calibrate(
        metrics_df,
        make_labels_df(
            unusual_spark, [*labels, *labels[:50], (0, 0), (0, 1), (2, None)]
        ),
    )
    is_kept = dict(
        apply_rules(metrics_df, calibration_df).select("doc_id", "kept").collect()
    )
    calibration_by_stratum = {row.stratum: row for row in calibration_df.collect()}

    for stratum in rates:
        holdout_ids = [
            doc_id
            for doc_id, _, doc_stratum in rows
            if doc_stratum == stratum and doc_id % 2 == 0
        ]
        good_kept, bad_kept = (
            [is_kept[doc_id] for doc_id in holdout_ids if is_good[doc_id] == label]
            for label in (True, False)
        )
        calibration = calibration_by_stratum[stratum]
        assert sum(good_kept) >= 0.95 * len(good_kept) and sum(bad_kept) <= (
            0.6 if stratum == "code" else 0.01
        ) * len(bad_kept)
        assert calibration.n_good == sum(
            is_good[doc_id]
            for doc_id, _, doc_stratum in rows
            if doc_stratum == stratum and doc_id % 2
        )
        assert (
            exact_binomial_cdf(calibration.n_rejected, calibration.n_good, 0.05)
            <= 0.05 / 3
            and calibration.risk_bound <= 0.05
        )
    assert (
        calibration_by_stratum["code"].cutoffs["symbols"]
        > 2 * calibration_by_stratum["prose"].cutoffs["symbols"]
    )
    assert calibration_by_stratum["unlabelled"].cutoffs is None and is_kept[-1]


@pytest.mark.parametrize(
    ("each", "pooled", "certified"),
    [(72, False, True), (71, True, True), (35, True, False)],
)
def test_pools_strata_with_too_few_labels_after_multiple_testing_correction(
    spark, each, pooled, certified
):
    rows = [
        (doc_id, generate_text(Random(doc_id), 40), "ab"[doc_id % 2])
        for doc_id in range(2 * each)
    ]
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id, *_ in rows])
    calibration_df = calibrate(
        compute_document_metrics(make_documents_df(spark, rows)), labels_df
    )
    assert_rows_equal(
        calibration_df.selectExpr("pooled", "cutoffs IS NOT NULL"),
        [(pooled, certified)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )


def test_sample_data_filter_rejects_bad_documents_and_keeps_good_ones(
    spark, sample_folder, sample_documents
):
    result_df = queries.document_quality(spark, sample_folder)
    assert "Python" not in get_query_plan(result_df)
    assert_rows_equal(
        result_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [
            (doc["doc_id"], *compute_base_metrics(doc["text"]))
            for doc in sample_documents
        ],
    )
    is_kept = dict(
        result_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
        if row["doc_id"] in is_kept
    ]
    bad_kept, good_kept = (
        [is_kept[label["doc_id"]] for label in labels if label["quality"] == quality]
        for quality in (0, 1)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.2 * len(
        bad_kept
    )
