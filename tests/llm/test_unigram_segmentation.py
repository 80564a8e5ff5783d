"""Tests for N-best segmentation with unigram models against the sentencepiece library's N-best search.

The vocabularies and scores are synthetic, and are serialized manually in the model protobuf format.
"""

import struct
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from staylens.llm.segmentation import Segmenter
from tests.llm.test_segmentation import enumerate_segmentations

# Piece type enum values in the model protobuf.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Serialized fields of the model's trainer_spec.
UNIGRAM = b"\x18\x01"
BYTE_FALLBACK = b"\x98\x02\x01"
LETTERS = "abé日."


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(byte_fallback, score_step):
    rng = Random(7)
    ngrams = [
        "".join(chars) for size in (1, 2, 3) for chars in product(LETTERS, repeat=size)
    ]
    multi_char_pieces = rng.sample(
        ngrams[len(LETTERS) :] + ["▁" + ngram for ngram in ngrams], 150
    )
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    for text in ["▁", *LETTERS, *multi_char_pieces]:
        pieces.append(
            (text, -round(rng.uniform(2, 9) / score_step) * score_step, NORMAL)
        )
    entries = (
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    return b"".join(field(1, entry) for entry in entries) + field(
        2, UNIGRAM + BYTE_FALLBACK * byte_fallback
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("score_step", [2**-10, 1])
def test_n_best_scores_match_sentencepiece(byte_fallback, score_step):
    model = make_unigram_model(byte_fallback, score_step)
    rng = Random(1)
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices(LETTERS * 4 + "   x語😀", k=rng.randint(1, 40)))
        for _ in range(200)
    ]
    for text, encoding in zip(
        texts, Segmenter(model).encode(pa.array(texts), 8).to_pylist()
    ):
        actual, expected = [
            ids for _, ids in enumerate_segmentations(encoding)
        ], processor.nbest_encode_as_ids(text, 8)
        scores = [sum(map(processor.get_score, ids)) for ids in expected]
        assert [sum(map(processor.get_score, ids)) for ids in actual] == scores
        assert len(set(map(tuple, actual))) == len(actual)
        assert all(
            ids in actual
            for ids, score in zip(expected, scores)
            if score > scores[-1] or len(scores) < 8
        )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_very_long_word_with_unknown_characters_is_segmented_optimally(byte_fallback):
    model = make_unigram_model(byte_fallback, 2**-4)
    processor = SentencePieceProcessor(model_proto=model)
    text = "".join(Random(2).choices(LETTERS * 4 + "x語", k=20_000))
    actual = Segmenter(model).encode(pa.array([text]), 2)[0]["ids"].as_py()
    expected = processor.encode(text)
    assert sum(map(processor.get_score, actual)) == sum(
        map(processor.get_score, expected)
    )
    assert processor.decode(actual) == processor.decode(expected)
