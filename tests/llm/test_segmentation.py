"""Tests for N-best segmentation against an exact reference search, and decoding against the sentencepiece library."""

from functools import cache
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staylens.llm import queries
from staylens.llm.pieces import MERGE_PENALTY
from staylens.llm.segmentation import (
    Segmenter,
    decode_pieces,
    encode_pieces,
    explode_segmentations,
)
from staylens.llm.words import get_vocabulary_path
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return get_vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(Path(model).read_bytes())


@pytest.fixture(scope="module")
def step_score(library, segmenter):
    """Return a function that scores a piece given the previous piece, which is None at the start of a text."""

    @cache
    def score_transition(previous_id, piece_id):
        pair = [previous_id, piece_id]
        is_exempt = previous_id is None or any(library.is_byte(pair))
        # A newline never merges, so it isolates the pair from the dummy prefix space that SentencePiece adds.
        is_canonical = (
            is_exempt
            or library.encode("\n" + "".join(library.id_to_piece(pair)))[2:] == pair
        )
        return segmenter.pieces.scores[piece_id] - (
            0 if is_canonical else MERGE_PENALTY
        )

    return score_transition


def compute_n_best_scores(library, step_score, text, n_best):
    """Return the top `n_best` scores from a full-text Viterbi search that keeps `n_best` per position and last piece."""
    normalized = library.normalize(text)
    lattice = [{None: [0.0]}] + [{} for _ in normalized]
    for end in range(1, len(normalized) + 1):
        for start in range(max(end - 16, 0), end):
            ids = [library.piece_to_id(normalized[start:end])]
            if (
                library.is_unknown(ids[0])
                or library.is_control(ids[0])
                or library.is_byte(ids[0])
            ):
                if end - start > 1:
                    continue
                ids = [
                    library.piece_to_id(f"<0x{byte:02X}>")
                    for byte in normalized[start].encode()
                ]
            transition_scores = {
                last_id: sum(step_score(*pair) for pair in pairwise([last_id, *ids]))
                for last_id in lattice[start]
            }
            scores = (
                score + transition_scores[last_id]
                for last_id, prefix_scores in lattice[start].items()
                for score in prefix_scores
            )
            lattice[end][ids[-1]] = sorted(scores, reverse=True)[:n_best]
    return sorted(
        (score for scores in lattice[-1].values() for score in scores), reverse=True
    )[:n_best]


def enumerate_segmentations(encoding):
    """Yield (score, ids) for an encoding's best segmentation and each of its alternatives."""
    yield encoding["score"], encoding["ids"]
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["position"] : edit["position"] + edit["length"]] = edit["ids"]
        yield alternative["score"], ids


@pytest.fixture(scope="module")
def assert_best(segmenter, library, step_score):
    def assert_n_best(texts, n_best):
        for text, encoding in zip(
            texts, segmenter.encode(pa.array(texts, pa.string()), n_best), strict=True
        ):
            segmentations = list(enumerate_segmentations(encoding.as_py()))
            assert segmentations[0][1] == library.encode(text)
            assert [score for score, _ in segmentations] == compute_n_best_scores(
                library, step_score, text, n_best
            )
            assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
            for score, ids in segmentations:
                assert score == sum(
                    step_score(*pair) for pair in pairwise([None, *ids])
                )
                assert library.decode(ids) == text

    return assert_n_best


@pytest.mark.parametrize("count", [1, 2, 7, 60])
def test_n_best_matches_reference_for_full_texts(assert_best, count):
    texts = [generate_text(Random(seed), 10 * seed) for seed in range(8)]
    texts += [
        "the the the the the",
        "=" * 70,
        " " * 40,
        "Hello, world.\nNext line;\r\n",
        "x",
        "😀𝔘 日本語",
    ]
    assert_best(texts, count)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from("ath e.\n\r;é日")
            | st.characters(codec="utf-8", exclude_characters="▁")
        )
    )
)
def test_n_best_matches_reference_for_arbitrary_text(assert_best, texts):
    assert_best(texts, 5)


def test_very_long_word_ids_match_sentencepiece(segmenter, library):
    texts = [
        " " * 10**6,
        "a" * 10**6,
        "ab" * 10**5,
        "xé" * 10**5,
        "日本語" * 10**5,
        "\u0800" * 10**4,
    ]
    assert segmenter.encode(pa.array(texts), 3).field(
        "ids"
    ).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip_through_every_segmentation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        "a▁" * 10**4,
        "twice the same",
        "twice the same",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    encoded_df = encode_pieces(
        documents_df.withColumn("original", documents_df["text"]), model, n_best=3
    )
    assert_columns_preserved(encoded_df, "ids", "score")
    decoded_rows = decode_pieces(explode_segmentations(encoded_df), model).collect()
    assert all(
        row.text == (row.original or "") and row.lossless for row in decoded_rows
    )
    assert sorted(
        row.rank for row in decoded_rows if row.original == "twice the same"
    ) == [1, 1, 2, 2, 3, 3]
    assert (
        len(
            {tuple(row.ids) for row in decoded_rows if row.original == "twice the same"}
        )
        == 3
    )
    assert [
        (row.ids, row.score, row.rank) for row in decoded_rows if not row.original
    ] == [([], 0, 1)] * 2


def test_decodes_null_control_and_invalid_ids_without_error(spark, model, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, 2],),
        ([*hello_ids, None, -5, 10**6],),
        ([*hello_ids, lead_byte_id],),
    ]
    decoded_df = decode_pieces(spark.createDataFrame(rows, "ids array<int>"), model)
    assert_rows_equal(
        decoded_df.select("text"),
        [("",), ("",), ("hello",), ("hello" + " ⁇ " * 3,), ("hello�",)],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_sample_data_ids_match_sentencepiece_without_shuffle(
    spark, sample_folder, sample_documents, library
):
    result_df = queries.piece_segmentations(spark, sample_folder)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df, "simple").count("encode(") == 1
    )
    expected = [
        (doc["doc_id"], library.encode(doc["text"]), True) for doc in sample_documents
    ]
    assert_rows_equal(result_df.select("doc_id", "ids", "lossless"), expected)
