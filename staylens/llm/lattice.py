"""Subword segmentation lattice with forward Viterbi and backward A* search."""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from staylens.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from staylens.llm.pieces import NO_PIECE, PieceVocabulary


class SegmentationLattice:
    """A lattice over concatenated words, with one node per piece occurrence and one per word boundary.

    Nodes are ordered by end position, and each has an incoming edge from every node that ends where it
    starts. The constructor runs the forward Viterbi pass, vectorized over all words: `forward[node]`
    is the best score from the start of the node's word.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.BinaryArray) -> None:
        data, offsets = flatten_bytes(words)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[offsets] = True
        start, end, piece = vocabulary.matches(data, boundary_mask)
        # Double the positions so that each boundary node gets its own non-empty span.
        start = np.append(2 * start + boundary_mask[start], 2 * offsets)
        end = np.append(2 * end, 2 * offsets + 1)
        order = np.argsort(end, kind="stable")
        start = start[order]
        end = end[order]
        self._piece = np.append(piece, np.full(len(offsets), NO_PIECE))[order]
        self._is_boundary = self._piece == NO_PIECE
        self._boundaries = np.flatnonzero(self._is_boundary)
        self._word = np.cumsum(self._is_boundary) - self._is_boundary - 1

        end_offsets = lengths_to_offsets(np.bincount(end))
        self._incoming = lengths_to_offsets(np.diff(end_offsets)[start])
        self._target = offsets_to_segment_ids(self._incoming).astype(np.intp)
        self._origin = (end_offsets[start] - self._incoming[:-1])[
            self._target
        ] + np.arange(len(self._target))
        self._score = vocabulary.scores_after(
            self._piece[self._origin], self._piece[self._target]
        )
        # Score each word's first edges from node 0 (score 0) rather than from the end of the previous word.
        self._source = np.where(self._is_boundary[self._origin], 0, self._origin)
        self.forward = self._viterbi((end - 2 * offsets[self._word])[self._target])

    def _viterbi(self, depth: np.ndarray) -> np.ndarray:
        forward = np.full(len(self._piece), -np.inf)
        forward[0] = 0
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        target = self._target[by_depth]
        source = self._source[by_depth]
        score = self._score[by_depth]
        for start, stop in pairwise(
            np.unique(lengths_to_offsets(np.bincount(depth))).tolist()
        ):
            np.maximum.at(
                forward,
                target[start:stop],
                forward[source[start:stop]] + score[start:stop],
            )
        return forward

    def best(self) -> pa.StructArray:
        """Return each word's best `ids` and `score`, and its `margin` over the second-best path (infinite if none)."""
        slack = self.forward[self._target] - self.forward[self._source] - self._score
        tight_edges = np.flatnonzero(slack == 0)
        best_edge = np.full(len(self.forward), -1)
        np.maximum.at(best_edge, self._target[tight_edges], tight_edges)
        slack[best_edge[1:]] = np.inf
        on_path = np.zeros(len(self.forward), bool)
        nodes = self._boundaries[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = self._origin[best_edge[nodes]]
            nodes = nodes[~self._is_boundary[nodes]]
        candidate_edges = np.flatnonzero(on_path[self._target])
        margin = np.full(len(self._boundaries) - 1, np.inf)
        np.minimum.at(
            margin, self._word[self._target[candidate_edges]], slack[candidate_edges]
        )
        path = np.flatnonzero(on_path & ~self._is_boundary)
        ids = to_list_array(
            self._piece[path].astype(np.int32), np.searchsorted(path, self._boundaries)
        )
        return pa.StructArray.from_arrays(
            [ids, self.forward[self._boundaries[1:]], margin],
            ["ids", "score", "margin"],
        )

    @cached_property
    def _search_tables(self) -> tuple[memoryview, ...]:
        """Memoryviews for scalar lookups in `paths`. `heuristic` is the best score from word 0 up to each edge."""
        word_scores = self.forward[self._boundaries[1:]]
        heuristic = (np.cumsum(word_scores) - word_scores)[
            self._word[self._target]
        ] + self.forward[self._source]
        return tuple(
            map(
                memoryview,
                (self._incoming, self._origin, self._score, heuristic, self._piece),
            )
        )

    def paths(
        self, start_word: int, stop_word: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield every segmentation of a range of words, best first, as (score, piece IDs per word).

        Runs backward A* from the last node (Soong and Huang, 1991). Forward scores are an exact heuristic
        for the rest of a path, so only nodes on the requested paths are expanded.
        """
        incoming, origin, score, heuristic, piece = self._search_tables
        goal = int(self._boundaries[start_word])
        counter = count()
        heap = [(0.0, int(self._boundaries[stop_word]), next(counter), 0.0, None)]
        while heap:
            _, node, _, path_score, tail = heapq.heappop(heap)
            if node != goal:
                tail = piece[node], tail
                for edge in range(incoming[node], incoming[node + 1]):
                    new_score = path_score + score[edge]
                    heapq.heappush(
                        heap,
                        (
                            -(heuristic[edge] + new_score),
                            origin[edge],
                            next(counter),
                            new_score,
                            tail,
                        ),
                    )
                continue
            ids = [[]]
            while tail:
                piece_id, tail = tail
                if piece_id == NO_PIECE:
                    ids.append([])
                else:
                    ids[-1].append(piece_id)
            yield path_score, ids[:-1]
