"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many shingles as words, which is too many to shuffle as rows. Distinct texts are
instead hash-partitioned into blocks by digest. Each block sends its distinct shingles, sorted and packed, to
the shards that own their hash ranges, and receives their document frequencies in the same order. A shingle
that appears in every text therefore costs one entry per block. Blocks are sets of texts, so a retried task
produces exactly the same output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    splitmix64,
    iter_text_slices,
)

BLOCK_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
MAX_CACHED_TEXTS = 200_000
# A shared shingle is rare in a text if the text's median document frequency is at least this many times its own.
RARITY = 4
MAX_RARE_SHINGLES = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: pa.Array) -> pa.BinaryArray:
    """Lowercase each text, split it on ASCII whitespace and return the 32-bit hashes of its words."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        "<u4",
    )
    return to_binary_array(
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(pc.list_value_length(words).to_numpy()),
    )


def _hash_unseen_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (digest, words) for a partition's texts, skipping recently seen duplicates to avoid skewed blocks."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > MAX_CACHED_TEXTS:
            seen.clear()
        for chunk in iter_text_slices(batch["text"], SLICE_BYTES):
            unseen = {
                key: row
                for row, key in enumerate(batch["digest"][chunk].to_pylist())
                if key not in seen
            }
            seen.update(unseen)
            new_rows = batch[chunk].take(np.fromiter(unseen.values(), np.int64))
            yield pa.record_batch(
                {"digest": new_rows["digest"], "words": _word_hashes(new_rows["text"])}
            )


def _median_frequencies(text_ids: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Return the lower median of the document frequencies of each text's distinct shingles."""
    sizes = np.bincount(text_ids)
    sorted_keys = np.sort(text_ids.astype(np.int64) << 40 | doc_freqs.astype(np.int64))
    return (
        sorted_keys[lengths_to_offsets(sizes)[:-1] + (sizes - 1) // 2] & (1 << 40) - 1
    )


def _reduce_per_text(
    reducer: np.ufunc, text_ids: np.ndarray, values: np.ndarray, initial: float
) -> np.ndarray:
    """Reduce each text's values with `reducer`, such as `np.minimum` or `np.maximum`."""
    result = np.full(text_ids.max() + 1, initial)
    reducer.at(result, text_ids, values)
    return result


def _select_postings(
    text_ids: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the postings selected by `mask`, grouped by text, and each text's offset into them."""
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(text_ids[indices], kind="stable")]
    return indices, lengths_to_offsets(
        np.bincount(text_ids[indices], minlength=text_ids.max() + 1)
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """The three stages of the TF-IDF computation. There are as many shards as blocks, so their sizes are similar."""

    shingle_words: int
    shards: int
    n_texts: int
    min_shared: float

    def _postings(
        self, block: pa.Table
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's distinct digests and its (shingle, text id, term frequency) postings, sorted by shingle."""
        digests = block["digest"].combine_chunks().dictionary_encode()
        data, offsets = flatten_bytes(
            block["words"].take(
                np.unique(digests.indices.to_numpy(), return_index=True)[1]
            )
        )
        words = data.view("<u4")
        offsets = offsets // 4
        size = self.shingle_words
        padding = np.maximum(size - np.diff(offsets), 0)
        words = np.insert(words, offsets[1:].repeat(padding), 0)
        offsets = offsets + lengths_to_offsets(padding)
        words = splitmix64(words.astype(np.uint64))
        shingles = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            shingles *= _STEP
            shingles += words[i : i + len(shingles)]
        text_ids = offsets_to_segment_ids(offsets)
        within_text = text_ids[: len(shingles)] == text_ids[size - 1 :]
        shingles, text_ids = (
            splitmix64(shingles[within_text]),
            text_ids[: len(shingles)][within_text],
        )
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_ids = text_ids[order]
        runs = run_offsets(shingles, text_ids)
        return (
            digests.dictionary,
            shingles[runs[:-1]],
            text_ids[runs[:-1]],
            np.diff(runs),
        )

    def ask(self, block: pa.Table) -> pa.Table:
        """Build one request per shard. High bytes repeat in sorted hashes, so they compress well as their own column."""
        shingles = self._postings(block)[1]
        runs = run_offsets(shingles)
        distinct = shingles[runs[:-1]]
        shard_ids = (
            (distinct >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).astype(np.int32)
        offsets = run_offsets(shard_ids)
        hash_bytes = distinct.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        return pa.table(
            {
                "shard": shard_ids[offsets[:-1]],
                "sender": pa.repeat(block["block"][0], len(offsets) - 1),
                "low_bytes": to_binary_array(hash_bytes[:, :6], offsets),
                "high_bytes": to_binary_array(hash_bytes[:, 6:], offsets),
                "counts": to_binary_array(np.diff(runs).astype("<u4"), offsets),
            }
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Sum a shard's counts per shingle and return the document frequencies that each block requested."""
        low = flatten_bytes(requests["low_bytes"])[0]
        high = flatten_bytes(requests["high_bytes"])[0]
        counts, offsets = flatten_bytes(requests["counts"])
        shingles = (
            np.hstack([low.reshape(-1, 6), high.reshape(-1, 2)]).view("<u8").ravel()
        )
        shingle_ids = np.unique(shingles, return_inverse=True)[1]
        doc_freqs = np.bincount(shingle_ids, counts.view("<u4")).astype("<f4")[
            shingle_ids
        ]
        responses = to_binary_array(doc_freqs, offsets // 4)
        return pa.table(
            {
                "block": requests["sender"],
                "shard": requests["shard"],
                "frequencies": responses,
            }
        )

    def _idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + self.n_texts) / (1 + doc_freqs))

    def weigh(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        digests, shingles, text_ids, term_freqs = self._postings(block)
        doc_freqs = (
            flatten_bytes(responses.sort_by("shard")["frequencies"])[0]
            .view("<f4")
            .astype(np.float64)
        )
        doc_freqs = doc_freqs.repeat(np.diff(run_offsets(shingles)))
        medians = _median_frequencies(text_ids, doc_freqs)
        is_shared = doc_freqs > 1
        is_rare = is_shared & (doc_freqs * RARITY <= medians[text_ids])
        is_rare &= (np.bincount(text_ids, is_rare) <= MAX_RARE_SHINGLES)[text_ids]
        idf = self._idf(doc_freqs)
        weightings = {
            "": term_freqs * idf,
            "level_": term_freqs * np.minimum(idf, self._idf(medians)[text_ids]),
        }
        columns = {"digest": digests}
        qualifies = np.zeros(len(digests), bool)
        for prefix, weights in weightings.items():
            columns[f"{prefix}total"] = total = np.bincount(text_ids, weights)
            columns[f"{prefix}shared"] = shared = np.bincount(
                text_ids, weights * is_shared
            )
            columns[f"{prefix}common"] = np.bincount(
                text_ids, weights * (is_shared & ~is_rare)
            )
            columns[f"{prefix}heaviest_rare"] = _reduce_per_text(
                np.maximum, text_ids, weights * is_rare, 0.0
            )
            qualifies |= shared >= self.min_shared * total
        indices, offsets = _select_postings(text_ids, is_shared & qualifies[text_ids])
        columns["shingles"] = to_list_array(shingles[indices].view(np.int64), offsets)
        columns |= {
            f"{prefix}weights": to_list_array(weights[indices], offsets)
            for prefix, weights in weightings.items()
        }
        indices, offsets = _select_postings(text_ids, is_rare & qualifies[text_ids])
        columns["rare"] = to_list_array(shingles[indices].view(np.int64), offsets)
        columns["rare_until"] = _reduce_per_text(
            np.maximum, text_ids, doc_freqs * is_rare, 0.0
        )
        columns["common_from"] = _reduce_per_text(
            np.minimum,
            text_ids,
            np.where(is_shared ^ is_rare, doc_freqs, np.inf),
            np.inf,
        )
        return pa.table(columns).filter(qualifies)


def weighted_shingles(
    texts_df: DataFrame,
    n_texts: int,
    n_bytes: int,
    shingle_words: int,
    min_shared: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the weighted shingles of each distinct text whose fraction of shared weight is at least `min_shared`.

    A shingle's weight is its term frequency times 1 + ln((1 + n_texts) / (1 + document frequency)), where
    duplicate texts count once. A text that is empty or has fewer than `shingle_words` words is a single shingle.

    Near-duplicates raise the document frequency of the shingles they share, so the more there are, the more their
    edits dominate the weight. The `level_` weights correct for this by capping IDF at the text's median IDF.

    Args:
        texts_df: (digest, text) rows, which may contain duplicates.
        n_texts, n_bytes: The count and total size of the distinct texts.

    Returns:
        digest, the `total` weight, the `shared` weight of shingles that also appear in other texts, and those
        `shingles` in ascending unsigned order with their `weights`. Unshared shingles cannot match and are omitted.
        `level_total`, `level_shared` and `level_weights` follow. A text is returned if either weighting qualifies it.

        The other columns bound an overlap without the full arrays. They split the shared shingles into a few `rare`
        ones, with frequencies up to `rare_until` and weights up to `heaviest_rare`, and the rest, with frequencies of
        at least `common_from` and total weight `common`. If a text has too many rare shingles, all count as common.
    """
    n_blocks = max(
        math.ceil((n_bytes + 64 * n_texts) / block_bytes),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    counter = _ShingleCounter(shingle_words, n_blocks, n_texts, min_shared)
    words_df = texts_df.mapInArrow(_hash_unseen_texts, "digest binary, words binary")
    blocks = words_df.withColumn(
        "block", F.pmod(F.xxhash64("digest"), n_blocks).cast("int")
    ).groupBy("block")
    requests_df = blocks.applyInArrow(
        lambda block: counter.ask(block),
        "shard int, sender int, low_bytes binary, high_bytes binary, counts binary",
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        lambda requests: counter.answer(requests),
        "block int, shard int, frequencies binary",
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        lambda block, responses: counter.weigh(block, responses),
        "digest binary, total double, shared double, shingles array<long>, weights array<double>, "
        "level_total double, level_shared double, level_weights array<double>, "
        "rare array<long>, rare_until double, common_from double, "
        "common double, heaviest_rare double, level_common double, level_heaviest_rare double",
    )
