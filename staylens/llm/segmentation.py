"""N-best SentencePiece encoding and decoding.

A text's lattice decomposes at word boundaries that no piece spans, so the forward Viterbi pass runs once
per distinct word. It also computes each word's margin, the score gap between its two best segmentations.
A text's N best segmentations can differ only in the N - 1 words with the smallest margins: changing any
other word ranks below the best segmentation and N - 1 single-word changes. Backward A* therefore searches
only those words, and its result is exact for the whole text.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from staylens.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    segment_sums,
    iter_slices,
    iter_text_slices,
)
from staylens.llm.frames import text_or_empty
from staylens.llm.lattice import SegmentationLattice
from staylens.llm.pieces import SPACE_MARK, PieceVocabulary
from staylens.llm.words import (
    WORD_SLICE_BYTES,
    WordCache,
    DictionaryEncodedWords,
    broadcast_vocabulary,
)

TEXT_SLICE_BYTES = 2 << 20
MAX_CACHE_BYTES = 32 << 20

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"position": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "lossless": pa.bool_(),
    }
)


def _smallest_margin_indices(margins: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` smallest finite margins. Ties go to the earlier word."""
    threshold = np.partition(margins, k)[k] if len(margins) > k else np.inf
    indices = np.flatnonzero((margins <= threshold) & (margins < np.inf))
    return np.sort(indices[np.argsort(margins[indices], kind="stable")[:k]])


class Segmenter:
    """Encodes and decodes Arrow batches with one SentencePiece model."""

    def __init__(self, model_file: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_file)
        self._prefix = " " if self._model.normalize("a").startswith(SPACE_MARK) else ""
        self.pieces = pieces = PieceVocabulary(model_file)
        self._best_of = WordCache(
            lambda words: SegmentationLattice(pieces, words).best(), MAX_CACHE_BYTES
        )

    def _normalized(self, text: str) -> str:
        normalized = self._model.normalize(text).replace(SPACE_MARK, " ")
        # If normalization changed nothing else, preserve literal space markers (U+2581), which use byte fallback.
        if SPACE_MARK in text and normalized == self._prefix + text.replace(
            SPACE_MARK, " "
        ):
            normalized = self._prefix + text
        return self.pieces.fold_unknown(normalized)

    def encode(self, texts: pa.Array, n_best: int) -> pa.StructArray:
        """Encode non-null texts into a struct array of the columns that `encode_pieces` adds."""
        normalized = pa.array(
            map(self._normalized, texts.to_pylist()), pa.large_string()
        )
        words = DictionaryEncodedWords.cut(
            normalized, self.pieces.find_cuts, self.pieces.cut_long_word
        )
        best = self._best_of(words.distinct)
        ids, word_starts = words.joined(best.field("ids"))
        scores = segment_sums(
            best.field("score").to_numpy()[words.codes], words.offsets
        )
        alternatives = pa.array(
            self._alternatives(words, best, word_starts, scores, n_best - 1),
            _ALTERNATIVES_TYPE,
        )
        lossless = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, scores, alternatives, lossless], fields=list(_ENCODING_TYPE)
        )

    def _alternatives(
        self,
        words: DictionaryEncodedWords,
        best: pa.StructArray,
        word_starts: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> Iterator[list[dict]]:
        """Yield the `k` next-best segmentations of each text as edits to its best segmentation."""
        margins = best.field("margin").to_numpy()[words.codes]
        candidates = [
            start + _smallest_margin_indices(margins[start:stop], k)
            for start, stop in pairwise(words.offsets)
        ]
        sizes = pc.binary_length(words.distinct).to_numpy()
        for chunk in iter_slices(
            lengths_to_offsets(
                [sizes[words.codes[indices]].sum() for indices in candidates]
            ),
            WORD_SLICE_BYTES,
        ):
            codes = words.codes[
                np.concatenate([np.empty(0, np.int64), *candidates[chunk]])
            ]
            lattice = SegmentationLattice(self.pieces, words.distinct.take(codes))
            best_per_word = best.take(codes).to_pylist()
            bounds = pairwise(
                lengths_to_offsets(
                    [len(indices) for indices in candidates[chunk]]
                ).tolist()
            )
            for text_index, (start, stop) in enumerate(bounds, chunk.start):
                positions = (
                    word_starts[candidates[text_index]]
                    - word_starts[words.offsets[text_index]]
                ).tolist()
                alternatives = _paths_to_edits(
                    lattice.paths(start, stop),
                    best_per_word[start:stop],
                    positions,
                    scores[text_index],
                )
                yield list(islice(alternatives, k))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.pieces.surfaces)), ids, self.pieces.unknown
        )
        data, byte_offsets = flatten_bytes(
            self.pieces.surfaces.take(valid_ids.astype(np.int32, copy=False))
        )
        texts = (
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in pairwise(byte_offsets[offsets])
        )
        return pa.array(
            (text.removeprefix(self._prefix) for text in texts), pa.string()
        )


def _paths_to_edits(
    paths: Iterator[tuple[float, list[list[int]]]],
    best_per_word: list[dict],
    positions: list[int],
    best_score: float,
) -> Iterator[dict]:
    """Convert lattice paths over a text's candidate words into full-text scores and edits to its best ids."""
    base_score = best_score - sum(word["score"] for word in best_per_word)
    for score, ids_per_word in paths:
        edits = [
            {"position": position, "length": len(word["ids"]), "ids": ids}
            for position, word, ids in zip(positions, best_per_word, ids_per_word)
            if ids != word["ids"]
        ]
        if edits:
            yield {"score": base_score + score, "edits": edits}


def encode_pieces(documents: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Replace each full `text` with its `n_best` highest-scoring segmentations under a SentencePiece model.

    Rows are encoded independently, without a shuffle, and results are deterministic even when scores tie.
    A null or empty text has no ids, a score of 0 and no alternatives. The best ids match the sentencepiece
    library's, except that a literal U+2581 is distinguished from a space. In words over 4 KiB, every 128th
    piece boundary of the best segmentation is also fixed in the alternatives.

    Returns:
        One row per input row, with its other columns plus:
        `ids` and `score`, the best segmentation and its log-probability;
        `alternatives`, up to `n_best - 1` next-best segmentations, best first. Each has a `score` and
        `edits`, which replace `length` of the best ids, starting at the zero-based `position`, with `ids`;
        `lossless`, whether decoding `ids` reproduces the text exactly.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    get_segmenter = broadcast_vocabulary(documents.sparkSession, model_path, Segmenter)

    # Token ids use more memory than their text, so yield slices rather than a whole batch at a time.
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], TEXT_SLICE_BYTES):
                encoding = get_segmenter().encode(batch["text"][chunk], n_best)
                yield pa.record_batch(
                    {"row": batch["row"][chunk], "encoding": encoding}
                )

    row = F.struct("*").withField("text", F.lit("")).alias("row")
    packed = documents.select(row, F.make_valid_utf8(text_or_empty()).alias("text"))
    encoded = packed.mapInArrow(
        encode,
        StructType([packed.schema["row"]]).add(
            "encoding", from_arrow_type(_ENCODING_TYPE)
        ),
    )
    row = reduce(
        lambda acc, name: acc.withField(name, F.col("encoding")[name]),
        _ENCODING_TYPE.names,
        F.col("row"),
    )
    return encoded.select(row.dropFields("text").alias("row")).select("row.*")


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode `encode_pieces` output into one row per segmentation, with full `ids`, `score` and a one-based `rank`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        end = edit["position"] + edit["length"]
        return F.concat(
            F.slice(ids, 1, edit["position"]),
            edit["ids"],
            F.slice(ids, end + 1, F.size(ids) - end),
        )

    alternative = F.get("alternatives", F.col("rank") - 2)
    ids = F.aggregate(F.reverse(alternative["edits"]), "ids", apply_edit)
    return (
        encoded.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.size("alternatives") + 1))
        )
        .withColumns(
            {
                "ids": F.coalesce(ids, "ids"),
                "score": F.coalesce(alternative["score"], "score"),
            }
        )
        .drop("alternatives")
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add a `text` column decoded from the `ids` column.

    Null or empty lists and control ids decode to an empty string. Null and unknown ids decode to the
    model's unknown-token marker, and invalid UTF-8 bytes to U+FFFD.
    """
    get_segmenter = broadcast_vocabulary(encoded.sparkSession, model_path, Segmenter)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = iter_slices(flatten_lists(id_lists)[1], TEXT_SLICE_BYTES // 4)
        return pa.concat_arrays(
            [get_segmenter().decode(id_lists[chunk]) for chunk in chunks]
        )

    return encoded.withColumn("text", decode("ids"))
