"""Word-level caching, so that each distinct word is tokenized once.

Tokens never span certain boundaries in a text, such as the end of a word. Texts are split there, and since
a few words make up most of a corpus, only those missing from a worker's cache are sent to the tokenizer.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from staylens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    map_in_slices,
    to_list_array,
)

VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 << 20
WORD_SLICE_BYTES = 16 << 10
LONG_WORD_BYTES = 4 << 10

Built = TypeVar("Built")
# Returns the offsets at which to split a byte array.
BoundaryFinder = Callable[[np.ndarray], np.ndarray]


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if VOCABULARY_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"pass the path of a vocabulary file, or set {VOCABULARY_DIR_ENV_VAR}"
        )
    return os.path.join(os.environ[VOCABULARY_DIR_ENV_VAR], filename)


def broadcast_vocabulary(
    spark: SparkSession, path: str, factory: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a getter for tasks that evaluates `factory(content)` once per worker."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_create


class DictionaryEncodedWords(NamedTuple):
    """Texts split into words: text `i` is the concatenation of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls,
        texts: pa.Array,
        find_boundaries: BoundaryFinder,
        split_long_word: BoundaryFinder | None = None,
    ) -> Self:
        """Split at the offsets from `find_boundaries`, then optionally re-split words longer than `LONG_WORD_BYTES`."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_boundaries(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if split_long_word and len(
            long_words := np.flatnonzero(np.diff(boundaries) > LONG_WORD_BYTES)
        ):
            for start, stop in zip(boundaries[long_words], boundaries[long_words + 1]):
                is_boundary[start + split_long_word(data[start:stop])] = True
            boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def joined(self, ids: pa.ListArray) -> tuple[pa.ListArray, np.ndarray]:
        """Given each distinct word's token ids, return each text's ids and each word's offset in the flattened ids."""
        ids_by_word = ids.take(self.codes)
        word_starts = ids_by_word.offsets.to_numpy()
        return to_list_array(ids_by_word.values, word_starts[self.offsets]), word_starts


class WordCache:
    """Caches a function's result for each word. When full, it evicts all words except those in the current batch.

    The function should not reference the cache's owner, so that both are freed as soon as a worker drops them.
    """

    def __init__(
        self, compute: Callable[[pa.BinaryArray], pa.Array], max_bytes: int
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.BinaryArray) -> pa.Array:
        input_indices = pc.fill_null(
            pc.index_in(self._words, value_set=distinct_words), -1
        ).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._values = pa.concat_arrays(
            [self._values, map_in_slices(self._compute, new_words, WORD_SLICE_BYTES)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = distinct_words, values
        return values
