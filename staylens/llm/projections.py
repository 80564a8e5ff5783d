"""Random-hyperplane LSH (SimHash) sketches and the per-pass sort keys sampled from them (Charikar, 2002).

A sketch holds the signs of a vector's random projections. Each sign bit differs between two vectors with
probability angle / pi, so their collision probability in each pass can be computed exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.arrays import to_binary_array, flatten_bytes

SKETCH_BITS = 256
KEY_BITS = 62
# Fraction of the false-negative budget allocated to the Hamming distance filter.
SCREEN_SHARE = 0.01


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for vector similarity search.

    Attributes:
        threshold: Minimum cosine similarity for linking two vectors.
        recall: Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
        window: Minimum number of following vectors that each vector is compared with.
        tile: Block size; a task compares two blocks of this many consecutive vectors at a time.
    """

    threshold: float = 0.95
    recall: float = 0.9999
    window: int = 256
    tile: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not (0 < self.threshold < 1 and 0 < self.recall < 1)
            or min(self.window, self.tile) < 1
        ):
            raise ValueError(
                "threshold and recall must be between 0 and 1, and window and tile positive"
            )


def iter_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalized float64 vectors, grouped by embedding dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        vectors = (
            pc.list_flatten(embeddings.take(rows))
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), dim)
        )
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_sketches(embeddings: pa.Array, seed: int) -> pa.BinaryArray:
    """Return the sign bits of each vector's random projections, packed into bytes."""
    signs = np.zeros((len(embeddings), SKETCH_BITS), bool)
    for rows, vectors in iter_unit_vectors(embeddings):
        signs[rows] = (
            vectors
            @ np.random.default_rng(seed).standard_normal(
                (vectors.shape[1], SKETCH_BITS)
            )
            > 0
        )
    return to_binary_array(np.packbits(signs, axis=1), np.arange(len(embeddings) + 1))


def unpack_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack sketches into a bit matrix with one row per sketch."""
    return np.unpackbits(flatten_bytes(sketches)[0]).reshape(-1, SKETCH_BITS)


@dataclass(frozen=True)
class SearchPlan:
    """Multi-pass LSH search plan for a known number of vectors.

    Attributes:
        prefix_bits: Key prefix length that gives buckets of about one window for uniformly distributed vectors.
        max_distance: Maximum Hamming distance between the sketches of a candidate pair.
        key_signs: Indices of the sketch bits that form each pass's sort key, most significant first.
    """

    search: SearchConfig
    vectors: int
    prefix_bits: int
    max_distance: int
    key_signs: np.ndarray

    @classmethod
    def of(cls, config: SearchConfig, n_vectors: int) -> Self:
        """Build a plan with the fewest passes that make a pair at the threshold a candidate with probability `recall`."""
        prefix_bits = math.ceil(math.log2(max(n_vectors / config.window, 2)))
        p_flip = math.acos(config.threshold) / math.pi
        max_miss_rate = 1 - config.recall
        bit_counts = [
            (n_diff, SKETCH_BITS - n_diff) for n_diff in range(SKETCH_BITS + 1)
        ]
        pmf = np.array(
            [
                math.comb(SKETCH_BITS, n_same) * p_flip**n_diff * (1 - p_flip) ** n_same
                for n_diff, n_same in bit_counts
            ]
        )
        p_collision = np.array(
            [
                math.comb(n_same, prefix_bits) / math.comb(SKETCH_BITS, prefix_bits)
                for _, n_same in bit_counts
            ]
        )
        max_distance = (
            int((pmf[::-1].cumsum() > SCREEN_SHARE * max_miss_rate).sum()) - 1
        )
        p_collision[max_distance + 1 :] = 0
        n_passes = next(
            n for n in count(1) if pmf @ (1 - p_collision) ** n <= max_miss_rate
        )
        rng = np.random.default_rng([config.seed, 1])
        key_signs = np.array(
            [rng.permutation(SKETCH_BITS)[:KEY_BITS] for _ in range(n_passes)]
        )
        return cls(config, n_vectors, prefix_bits, max_distance, key_signs)

    def keys(self, signs: np.ndarray, n_bits: int = KEY_BITS) -> Iterator[np.ndarray]:
        """Yield the leading `n_bits` of every row's sort key, one array per pass."""
        return (
            signs[:, bit_indices[:n_bits]] @ (1 << np.arange(n_bits)[::-1])
            for bit_indices in self.key_signs
        )

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the left and right sketches whose Hamming distance is at most `max_distance`."""
        similarity = (left - np.float32(0.5)) @ (right - np.float32(0.5)).T
        return similarity >= (SKETCH_BITS - 2 * self.max_distance) / 4
