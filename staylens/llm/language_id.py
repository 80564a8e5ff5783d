"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed byte n-grams. The predicted
language is the one whose codeword minimizes the loss, with each bit weighted by its classifier's validation
accuracy for that language (loss-weighted decoding; Escalera et al., 2010). Codewords differ in many bits, so
a few classifier errors do not change the prediction, and a close runner-up indicates an ambiguous text.

Classifiers are trained on short passages so that they perform well on short texts. Longer texts are scored
by the mean margin over the full text.
"""

import math
import string
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.arrays import (
    build_byte_mask,
    flatten_bytes,
    map_in_slices,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from staylens.llm.frames import uniform_hash, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
FEATURE_BITS = 18
PASSAGE_BYTES = 32
PASSAGES_PER_DOCUMENT = 32
# Hold out every Nth passage from training to measure classifier reliability.
VALIDATION_STRIDE = 8
TRAINING_STEPS = 300
PASSAGES_PER_STEP = 1024
LEARNING_RATE = 0.15
SLICE_BYTES = 512 << 10

_SPACE = ord(" ")
_LETTER_BYTES = build_byte_mask(
    string.ascii_lowercase.encode() + bytes(range(128, 256))
)
_LETTER_OR_SPACE = np.where(_LETTER_BYTES, np.arange(256), _SPACE).astype(np.uint8)
# (window bit mask, odd hash multiplier) for n-grams of 2, 3 and 4 bytes.
_NGRAM_HASH_PARAMS = (
    (0xFFFF, 0x9E3779B1),
    (0xFFFFFF, 0x85EBCA77),
    (0xFFFFFFFF, 0xC2B2AE3D),
)


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to five, else a well-separated random code."""
    if n_classes <= 5:
        splits = [
            (1, *rest)
            for rest in product((1, -1), repeat=max(n_classes - 1, 0))
            if -1 in rest
        ]
        return np.array(splits, np.int8).reshape(len(splits), n_classes).T
    rng = np.random.default_rng(0)
    balanced = np.resize(np.array([1, -1], np.int8), n_classes)[:, None].repeat(
        math.ceil(10 * math.log2(n_classes)), 1
    )
    return max((rng.permuted(balanced, axis=0) for _ in range(50)), key=least_distance)


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    dot_products = code.astype(np.float32) @ code.T.astype(np.float32)
    np.fill_diagonal(dot_products, -code.shape[1])
    return int(code.shape[1] - dot_products.max()) // 2


def _lag_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1][np.diff(offsets) > 0]] = _SPACE
    return shifted


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-byte window ending at each position, after lowercasing and ending each word with one space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = np.insert(_LETTER_OR_SPACE[data], offsets[1:], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    keep_mask = (letters != _SPACE) | (_lag_within_segments(letters, offsets) != _SPACE)
    letters = letters[keep_mask]
    offsets = lengths_to_offsets(segment_sums(keep_mask, offsets))
    windows = letters.astype(np.uint32)
    for shift in (8, 16, 24):
        letters = _lag_within_segments(letters, offsets)
        windows |= letters.astype(np.uint32) << shift
    return windows, offsets


def _hash_ngrams(windows: np.ndarray) -> np.ndarray:
    """Hash each window's n-grams to feature indices, stacked on a new first axis. Empty windows map to feature 0."""
    hashes = [
        (windows & np.uint32(mask)) * np.uint32(multiplier)
        >> np.uint32(32 - FEATURE_BITS)
        for mask, multiplier in _NGRAM_HASH_PARAMS
    ]
    return np.array(hashes, np.intp)


def _sample_passages(texts: pa.Array) -> pa.ListArray:
    """Return the byte windows of evenly spaced passages from each text, zero-padding short texts."""
    windows, offsets = _byte_windows(texts)
    lengths = np.diff(offsets)[:, None, None]
    starts = np.linspace(0, 1, PASSAGES_PER_DOCUMENT)[:, None] * np.maximum(
        lengths - PASSAGE_BYTES, 0
    )
    indices = starts.astype(np.int64) + np.arange(PASSAGE_BYTES)
    passages = np.append(windows, np.uint32(0))[
        np.where(indices < lengths, offsets[:-1, None, None] + indices, -1)
    ]
    return to_list_array(
        passages.ravel().view(np.int32),
        np.arange(len(texts) + 1) * PASSAGES_PER_DOCUMENT * PASSAGE_BYTES,
    )


def _train(passages: np.ndarray, label_ids: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit logistic regressions for all bits at once, using AdaGrad on mini-batches that sample languages uniformly."""
    weights = np.zeros((1 << FEATURE_BITS, code.shape[1]), np.float32)
    squared_grad_sums = np.ones_like(weights)
    by_language = np.argsort(label_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(label_ids))
    rng = np.random.default_rng(0)
    for _ in range(TRAINING_STEPS if code.size else 0):
        batch_labels = rng.integers(len(code), size=PASSAGES_PER_STEP)
        features = _hash_ngrams(
            passages[
                by_language[
                    rng.integers(offsets[batch_labels], offsets[batch_labels + 1])
                ]
            ].T
        )
        margins = weights.take(features.reshape(-1, PASSAGES_PER_STEP), axis=0).sum(
            axis=0
        )
        errors = code[batch_labels] * np.exp(
            -np.logaddexp(0, code[batch_labels] * margins)
        )
        encoded = pa.array(features.ravel()).dictionary_encode()
        active_features, indices = (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
        )
        gradient = np.stack(
            [
                np.bincount(indices, np.resize(error, features.size))
                for error in errors.T
            ],
            axis=1,
        )
        squared_grad_sums[active_features] += gradient**2
        weights[active_features] += (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_features])
        )
        weights[0] = 0
    return np.ascontiguousarray(weights.T)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `code` and `reliability` have shape (languages, bits); `weights` has a row per bit.

    Weights take 1 MiB per bit and `MAX_LANGUAGES` requires 100 bits, which bounds the broadcast size.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def from_passages(cls, passages: np.ndarray, labels: np.ndarray) -> Self:
        languages, label_ids = np.unique(labels, return_inverse=True)
        label_ids = label_ids.repeat(PASSAGES_PER_DOCUMENT)
        code = build_codewords(len(languages))
        val_mask = (
            np.arange(len(passages)) % VALIDATION_STRIDE == VALIDATION_STRIDE // 2
        )
        weights = _train(passages[~val_mask], label_ids[~val_mask], code)
        features = _hash_ngrams(passages[val_mask])
        val_labels = label_ids[val_mask]
        correct = np.ones(code.shape)
        for bit, classifier in enumerate(weights):
            correct[:, bit] += np.bincount(
                val_labels,
                classifier[features].sum(axis=(0, 2)) * code[val_labels, bit] > 0,
            )
        return cls(
            tuple(languages),
            code,
            weights,
            correct / correct.sum(axis=1, keepdims=True),
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's log-odds for each text, averaged per passage for texts longer than one passage."""
        windows, offsets = _byte_windows(texts)
        features = _hash_ngrams(windows)
        sums = [
            segment_sums(classifier.take(features).sum(axis=0), offsets)
            for classifier in self.weights
        ]
        n_passages = np.maximum(np.diff(offsets) / PASSAGE_BYTES, 1)
        return (np.reshape(sums, (len(self.weights), len(texts))) / n_passages).T

    def decode(self, margins: np.ndarray) -> pa.StructArray:
        """Return the nearest codeword's `language`, its probability (`score`) and its `lead` over the runner-up."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half of their bits, so their log-odds is twice the difference in loss.
        probs = np.exp(
            -2 * (losses - losses.min(axis=1, keepdims=True, initial=np.inf))
        )
        probs = np.pad(probs / probs.sum(axis=1, keepdims=True), ((0, 0), (0, 2)))
        second_best, best = np.sort(probs, axis=1)[:, -2:].T.round(9)
        predicted = pa.array([*self.languages, UNDETERMINED], pa.string()).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted, best, best - second_best], ["language", "score", "lead"]
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def fit_language_model(
    documents: DataFrame, max_documents: int = 8000
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Rows with a null `lang` or no letters are ignored.

    Args:
        max_documents: Maximum sample size, split equally across languages. Sampling is hash-based, so it is
            reproducible. Each document is reduced to 4 KiB of passages before it is collected to the driver.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string").alias("lang"),
        "text",
        uniform_hash("doc_id", "text").alias("draw"),
    )
    counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > min(MAX_LANGUAGES, max_documents):
        raise ValueError(
            f"there are more than {min(MAX_LANGUAGES, max_documents)} languages"
        )
    max_per_lang = max_documents // max(len(counts), 1)

    @F.arrow_udf("array<int>")
    def extract_passages(texts: pa.Array) -> pa.Array:
        return map_in_slices(_sample_passages, texts, SLICE_BYTES // 16)

    # Pre-filter to about twice the target sample size so that ranking stays cheap for any corpus size.
    rates = F.map_from_arrays(
        F.lit([*counts]),
        F.lit([(2 * max_per_lang + 30) / count for count in counts.values()]),
    )
    candidates = labelled.filter(
        F.col("draw") <= rates.cast("map<string, double>")[F.col("lang")]
    )
    sample = (
        candidates.select(
            "lang",
            "draw",
            extract_passages(F.make_valid_utf8("text")).alias("passages"),
        )
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= max_per_lang)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    passages = (
        pc.list_flatten(sample["passages"])
        .to_numpy()
        .view(np.uint32)
        .reshape(-1, PASSAGE_BYTES)
    )
    return LanguageModel.from_passages(passages, sample["lang"].to_numpy())


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add `lang_pred`, its `score` in [0, 1], and an `ambiguous` flag set when the runner-up is within `min_lead`.

    Each row is scored on its full `text` alone, without a shuffle. If the text is null or has no letters, or the
    model has no languages, the result is "und" with score 0 and is ambiguous. Ties go to the language that sorts
    first. Duplicate rows get identical predictions, other columns are preserved, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("language string, score double, lead double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return map_in_slices(
            lambda batch: local_model.decode(local_model.margins(batch)),
            texts,
            SLICE_BYTES,
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    prediction = predict.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    predicted = documents.select(
        F.struct("*").alias("row"),
        F.when(_has_letter(), prediction).alias("prediction"),
    )
    output_row = (
        F.col("row")
        .withField("lang_pred", F.coalesce("prediction.language", F.lit(UNDETERMINED)))
        .withField("score", F.coalesce("prediction.score", F.lit(0.0)))
        .withField(
            "ambiguous", F.coalesce(F.col("prediction.lead") <= min_lead, F.lit(True))
        )
    )
    return predicted.select(output_row.alias("row")).select("row.*")
