"""SentencePiece vocabulary with trie-based piece matching and segmentation scoring."""

import re
import string
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from staylens.llm.arrays import build_byte_mask, offsets_to_segment_ids

SPACE_MARK = "\u2581"
# Safe as a sentinel because no piece can contain this character.
UNKNOWN_MARK = "\0"
NO_PIECE = -1
UNKNOWN_PENALTY = 10.0
# Far larger than any log-probability gain from choosing different pieces.
MERGE_PENALTY = 1000.0
PAIR_CACHE_SLOTS = 2_000_003
PIECES_PER_PART = 128
# Scores are quantized to this step so that sums are exact and ties do not depend on summation order.
SCORE_STEP = 2.0**-20

# A model file is a protocol buffer, in which later fields override earlier ones. These bytes set its
# normalizer_spec's add_dummy_prefix and remove_extra_whitespaces to false.
_KEEP_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
# Bytes that often start a piece: non-letter ASCII and the lead bytes of three- or four-byte UTF-8 characters.
_NON_WORD_BYTES = build_byte_mask(
    (string.whitespace + string.punctuation + string.digits).encode()
    + bytes(range(0xE0, 0xF8))
)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by probing for N-best support, since the library does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class PieceVocabulary:
    """A model's pieces as UTF-8 bytes, with their log-probabilities and a lookup trie.

    A unigram model stores log-probabilities. A BPE model stores only its merge order, most frequent first,
    so piece probabilities are derived from rank using Zipf's law. In addition, an adjacent pair of BPE pieces
    incurs `MERGE_PENALTY` unless encoding their concatenated text yields the same pair. The only segmentation
    with no penalised pair is the BPE encoding of the whole text (Berglund and van der Merwe, 2023), so the
    best path matches the model's standard encoding.
    """

    def __init__(self, model_file: bytes) -> None:
        self._model = model = SentencePieceProcessor(
            model_proto=model_file + _KEEP_WHITESPACE_SPEC
        )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        byte_pieces = {
            int(model.id_to_piece(piece)[1:-1], 16): piece
            for piece in ids
            if model.is_byte(piece)
        }
        surfaces = {
            piece: model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        self._index(surfaces)
        self.unknown = model.unk_id()
        self.of_byte = (
            np.array([byte_pieces[byte] for byte in range(256)])
            if byte_pieces
            else None
        )
        known_chars = "".join(sorted(set(b"".join(surfaces.values()).decode())))
        self._unknown_runs = (
            None if byte_pieces else re.compile(f"[^{re.escape(known_chars)}]+")
        )
        surfaces |= {piece: bytes([byte]) for byte, piece in byte_pieces.items()}
        surfaces[self.unknown] = model.decode([self.unknown]).encode()
        self._texts = [surfaces.get(piece, b"") for piece in ids]
        self.surfaces = pa.array(self._texts, pa.large_binary())
        scores = np.array([model.get_score(piece) for piece in normal_ids])
        # This array and `self.scores` have an extra trailing entry for `NO_PIECE` (index -1).
        self._is_merged = np.zeros(len(ids) + 1, bool)
        if not _is_unigram(model):
            self._is_merged[normal_ids] = True
            inverse_ranks = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.scores = np.append(np.full(len(ids), scores.min() - UNKNOWN_PENALTY), 0.0)
        is_unreachable = self._is_merged[normal_ids] & self._merge_otherwise(
            [[piece] for piece in normal_ids]
        )
        self.scores[normal_ids] = scores - MERGE_PENALTY * is_unreachable
        self.scores = (self.scores / SCORE_STEP).round() * SCORE_STEP
        self._pair_cache = np.full(PAIR_CACHE_SLOTS, -1)

    def _merge_otherwise(self, sequences: list[list[int]]) -> np.ndarray:
        """Return a mask of the piece sequences whose text re-encodes to different pieces."""
        texts = [
            b"".join(self._texts[piece] for piece in seq).decode() for seq in sequences
        ]
        return np.array(
            [
                ids != seq
                for ids, seq in zip(self._model.encode(texts, num_threads=1), sequences)
            ],
            bool,
        )

    def scores_after(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's score given the preceding piece. Either may be `NO_PIECE`."""
        bpe_indices = np.flatnonzero(
            self._is_merged[prev_pieces] & self._is_merged[pieces]
        )
        pair_keys = prev_pieces[bpe_indices] * len(self.scores) + pieces[bpe_indices]
        # Direct-mapped cache: each slot stores 2 * key for its most recent pair, plus 1 if that pair is penalised.
        entries = self._pair_cache[pair_keys % PAIR_CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = 2 * new_keys + self._merge_otherwise(
                np.transpose(np.divmod(new_keys, len(self.scores))).tolist()
            )
            self._pair_cache[new_keys % PAIR_CACHE_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        scores = self.scores[pieces]
        scores[bpe_indices] -= MERGE_PENALTY * (entries & 1)
        return scores

    def _index(self, surfaces: dict[int, bytes]) -> None:
        """Build the trie, mapping each transition key (`state * 256 + byte`) to its next state. State 0 is the root."""
        transitions, piece_by_state = {-1: 0}, {}
        self._adjacent = np.zeros((256, 256), bool)
        for piece, surface in surfaces.items():
            state = 0
            for byte in surface:
                state = transitions.setdefault(state * 256 + byte, len(transitions))
            piece_by_state[state] = piece
            for pair in pairwise(surface):
                self._adjacent[pair] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_state.get(state, NO_PIECE) for state in range(len(transitions))]
        )

    def fold_unknown(self, text: str) -> str:
        """Collapse each run of out-of-vocabulary characters to one `UNKNOWN_MARK`, unless the model has byte fallback."""
        return (
            self._unknown_runs.sub(UNKNOWN_MARK, text) if self._unknown_runs else text
        )

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return split offsets that no piece spans, before whitespace, punctuation, digits and 3- or 4-byte characters."""
        offsets = np.flatnonzero(_NON_WORD_BYTES[data[1:]]) + 1
        return offsets[~self._adjacent[data[offsets - 1], data[offsets]]]

    def cut_long_word(self, word: np.ndarray) -> np.ndarray:
        """Return split offsets on the encoder's piece boundaries, to bound lattice size for e.g. a million spaces."""
        ids = self._model.encode(word.tobytes().decode())
        lengths = [
            len(UNKNOWN_MARK if piece == self.unknown else self._texts[piece])
            for piece in ids
        ]
        offsets = np.cumsum(lengths, dtype=np.int64)[::PIECES_PER_PART]
        offsets = offsets[offsets < len(word)]
        return offsets[word[offsets] & 0xC0 != 0x80]

    def matches(
        self, data: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (start, end, piece) arrays for all matches within words, plus fallbacks for characters with no piece."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_offsets = np.append(char_starts, len(data))
        is_piece = np.zeros(len(char_starts), bool)
        match_batches = []
        active = np.arange(len(char_starts))
        end = char_starts
        state = np.zeros(len(char_starts), np.int64)
        while len(active):
            state = self._steps.get_indexer(state * 256 + data[end])
            end = end + 1
            hits = np.flatnonzero((state > 0) & (self._piece_at[state] != NO_PIECE))
            char_indices = active[hits]
            match_batches.append(
                (char_starts[char_indices], end[hits], self._piece_at[state[hits]])
            )
            is_piece[char_indices[end[hits] == char_offsets[char_indices + 1]]] = True
            remaining = np.flatnonzero((state > 0) & ~is_word_end[end])
            active = active[remaining]
            end = end[remaining]
            state = state[remaining]
        if self.of_byte is None:
            unmatched = np.flatnonzero(~is_piece)
            fallback = (
                char_starts[unmatched],
                char_offsets[unmatched + 1],
                np.full(len(unmatched), self.unknown),
            )
        else:
            unmatched = np.flatnonzero(~is_piece[offsets_to_segment_ids(char_offsets)])
            fallback = unmatched, unmatched + 1, self.of_byte[data[unmatched]]
        return tuple(np.concatenate(column) for column in zip(fallback, *match_batches))
