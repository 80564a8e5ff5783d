"""Batch text encoding with a vocabulary from the `tokenizers` library."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staylens.llm.arrays import build_byte_mask, to_list_array, lengths_to_offsets
from staylens.llm.words import WordCache, DictionaryEncodedWords

TEXT_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 128

_ENDS_WORD = build_byte_mask(b" \t\r\n.,;:!?")
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_PLAIN_WORD = r"^[ \n][A-Za-zÀ-ÖØ-öø-ÿΑ-Ρα-ωА-я]+$"
# The last two bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(128, 0x3001))
    if char.isspace()
]
# Covers every kind of boundary that `_find_word_boundaries` finds, and sequences that tokenizers often merge across them.
_PROBE_TEXT = "It's of the day.\n\nIn 2024, e.g.  U.S.A:\tdon't;\r\n café?! a.b,c\u00a0 d  \n日本 語 (x) ...\n"


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a run of whitespace begins or punctuation follows an ASCII letter."""
    offsets = np.flatnonzero(_ENDS_WORD[data[2:]]) + 2
    prev_bytes = data[offsets - 1]
    after_space = (prev_bytes <= 32) | np.isin(
        data[offsets - 2].astype(np.uint16) << 8 | prev_bytes, _UNICODE_SPACE_SUFFIXES
    )
    return offsets[np.where(data[offsets] <= 32, ~after_space, _IS_LETTER[prev_bytes])]


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.empty(0, np.int64)


def _batch_words(words: pa.BinaryArray) -> list[np.ndarray]:
    word_array = words.to_numpy(zero_copy_only=False)
    return [
        word_array[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    ]


def _encode_separately(tokenizer: Tokenizer, words: pa.BinaryArray) -> pa.ListArray:
    batches = [
        [word.decode(errors="replace") for word in batch]
        for batch in _batch_words(words)
    ]
    encodings = tokenizer.encode_batch(
        batches, is_pretokenized=True, add_special_tokens=False
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    word_ids = np.fromiter(
        chain.from_iterable(encoding.word_ids for encoding in encodings), np.int64
    )
    word_ids += np.repeat(
        np.arange(len(batches)) * WORDS_PER_CALL,
        [len(encoding) for encoding in encodings],
    )
    return to_list_array(
        ids, lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
    )


def _encode_concatenated(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.BinaryArray
) -> pa.ListArray:
    """Encode plain words as concatenated text, which takes half as long. Requires end-of-word markers on tokens."""
    is_plain = pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    texts = [b"".join(batch).decode() for batch in _batch_words(words.filter(is_plain))]
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    plain_ids = to_list_array(ids, np.append(0, np.flatnonzero(ends_word[ids]) + 1))
    if len(plain_ids) != is_plain.sum():
        return _encode_separately(tokenizer, words)
    all_ids = pa.concat_arrays(
        [plain_ids, _encode_separately(tokenizer, words.filter(~is_plain))]
    )
    return all_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))


def _make_word_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.BinaryArray], pa.ListArray]:
    if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
        return partial(_encode_separately, tokenizer)
    token_to_id = tokenizer.get_vocab()
    ends_word = (
        np.bincount(
            list(token_to_id.values()),
            [token.endswith(suffix) for token in token_to_id],
        )
        > 0
    )
    return partial(_encode_concatenated, tokenizer, ends_word)


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Words are encoded individually only if the tokenizer itself splits on word boundaries, which is checked
    on a probe text containing all its added tokens. Otherwise it falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ids_of = WordCache(_make_word_encoder(tokenizer), MAX_CACHE_BYTES)
        self._find_cuts = _find_word_boundaries
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(
            f"a {token.content} b{token.content}. " for token in added_tokens
        )
        expected = tokenizer.encode(probe, add_special_tokens=False).ids
        if tokenizer.pre_tokenizer is None or self.encode(
            pa.array([probe])
        ).to_pylist() != [expected]:
            self._find_cuts = _no_boundaries

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        words = DictionaryEncodedWords.cut(texts, self._find_cuts)
        return words.joined(self._ids_of(words.distinct))[0]
