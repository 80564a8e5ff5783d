"""Tests for language identification on held-out texts and for its error-correcting output codes."""

from random import Random

import numpy as np
import pytest

from staylens.llm import queries
from staylens.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
    least_distance,
)
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Eight synthetic languages: seven share an alphabet and one uses a different script.
SYLLABLES = {
    f"l{lang_index}": [
        "".join(Random(100 * lang_index + i).choices(alphabet, k=2)) for i in range(25)
    ]
    for lang_index, alphabet in enumerate([*["aeioubdklmnrst"] * 7, "абвгдежзик"])
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (None, generate_text(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    rows += [rows[0]] * 500 + [
        (1, None, "never"),
        (2, "123", "never"),
        (3, "unlabelled", None),
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows)), max_documents=160
    )


def make_language_model(codewords, reliability):
    languages = tuple(map(str, range(len(codewords))))
    return LanguageModel(
        languages,
        codewords,
        np.empty(0),
        reliability / reliability.sum(axis=1, keepdims=True),
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (8, 12), (100, 18)]
)
def test_decoding_corrects_bit_errors_below_half_min_distance(languages, distance):
    codewords = build_codewords(languages)
    rng = np.random.default_rng(1)
    assert (
        least_distance(codewords) >= distance
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )
    margins = 3.0 * codewords
    for row in margins:
        row[rng.choice(len(row), (distance - 1) // 2, replace=False)] *= -1
    decoded = make_language_model(codewords, np.ones(codewords.shape)).decode(margins)
    assert decoded.field("language").to_pylist() == list(map(str, range(languages)))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2.0, -2.0]])
    assert (
        make_language_model(codewords, np.ones((2, 3)))
        .decode(margins)[0]["language"]
        .as_py()
        == "1"
    )
    assert (
        make_language_model(codewords, np.array([[1, 0.3, 0.3]] * 2))
        .decode(margins)[0]["language"]
        .as_py()
        == "0"
    )


def test_identifies_unseen_short_texts(spark, model):
    rng = Random(2)
    rows = [
        (None, generate_text(rng, 6, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(50)
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert model.languages == tuple(SYLLABLES)
    assert sum(
        row.lang_pred == row.lang and not row.ambiguous for row in predictions
    ) >= 0.98 * len(rows)


def test_uses_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    rng = Random(3)
    l1_text, l2_text = (
        generate_text(rng, 2000, SYLLABLES[lang]) for lang in ("l1", "l2")
    )
    mixed_rows = [
        (
            n,
            f"{l1_text[: len(l1_text) * n // 100]} {l2_text[len(l2_text) * n // 100 :]}",
        )
        for n in range(101)
    ]
    rows = [*mixed_rows, (200, l1_text + f" {l2_text}" * 100)]
    predictions = {
        row.doc_id: row
        for row in identify_languages(make_documents_df(spark, rows), model).collect()
    }
    assert [predictions[doc_id].lang_pred for doc_id in (0, 25, 75, 100, 200)] == [
        "l2",
        "l2",
        "l1",
        "l1",
        "l2",
    ]
    ambiguous_ids = [doc_id for doc_id, row in predictions.items() if row.ambiguous]
    assert ambiguous_ids and all(35 <= doc_id <= 65 for doc_id in ambiguous_ids)


def test_edge_cases_get_valid_predictions(spark, model):
    rows = [(None, text) for text in (*EDGE_CASE_TEXTS, "12 34 ?!", "😀")] * 2
    result_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert_columns_preserved(result_df, "score")
    assert (
        get_query_plan(result_df.filter("NOT ambiguous"), "simple").count(
            "ArrowEvalPython"
        )
        == 1
    )
    predictions = {
        tuple(row)
        for row in result_df.select("text", "lang_pred", "score", "ambiguous").collect()
    }
    assert len(predictions) == len(rows) // 2
    for text, language, score, ambiguous in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score, ambiguous) == ("und", 0, True)


@pytest.mark.parametrize(
    ("rows", "answer"),
    [([], ("und", 0.0, True)), ([(1, "a", "xx")], ("xx", 1.0, False))],
)
def test_model_with_zero_or_one_language(spark, rows, answer):
    model = fit_language_model(make_documents_df(spark, rows))
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    result_df = identify_languages(make_documents_df(spark, [(1, "some words")]), model)
    assert_rows_equal(result_df.select("lang_pred", "score", "ambiguous"), [answer])


def test_identifies_held_out_sample_documents(spark, sample_folder, sample_documents):
    labels = {document["doc_id"]: document["lang"] for document in sample_documents}
    predictions = queries.document_languages(spark, sample_folder).collect()
    held_out_matches = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(held_out_matches) == pytest.approx(
        len(predictions) / 3, rel=0.2
    )
    assert sum(held_out_matches) >= 0.97 * len(held_out_matches)
