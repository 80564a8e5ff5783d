"""Token ids as Parquet list columns, laid out for selective reads.

`<folder>/tokens` holds one row per document, sorted by ascending `doc_id` both across and within files.
Row-group statistics and page indexes therefore let a reader skip to a range of ids, and lengths can be read
without scanning tokens. `<folder>/shards` records each file's offset in the global token stream. It is
written last, so a partially written store cannot be read.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.arrays import flatten_lists, to_list_array, iter_text_slices
from staylens.llm.frames import text_or_empty
from staylens.llm.tokenizing import TEXT_SLICE_BYTES, TextEncoder
from staylens.llm.words import broadcast_vocabulary

TOKEN_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, shard_tokens long, shard_start long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings for the token files.

    Attributes:
        encoding: "dictionary" packs each id in as few bits as the distinct ids of its row group need.
            "delta" packs the differences between consecutive ids, and suits vocabularies too large for a dictionary.
        row_group_bytes: The size of a row group, the unit that one task reads.
        page_bytes, page_rows: A page ends at either limit. It is the smallest unit that a selective read decodes.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": "zstd",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.writer.version": "v1" if self.encoding == "dictionary" else "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows differ in size a thousandfold, so sizes are checked far more often than by default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory of token ids on storage shared by all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents_df: DataFrame,
        vocabulary_path: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Encode each full text with a `tokenizers` file, append `eos_id` and write it. The store must not exist yet.

        A null or empty text produces only `eos_id`. Every row is written, including duplicates. Null `doc_id`s
        sort first, and ties are broken by a hash of the text. Other columns are ignored, and empty input
        produces an empty store.
        """
        get_encoder = broadcast_vocabulary(self.spark, vocabulary_path, TextEncoder)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                for chunk in iter_text_slices(batch["text"], TEXT_SLICE_BYTES):
                    ids, offsets = flatten_lists(
                        get_encoder().encode(batch["text"][chunk])
                    )
                    ids = np.insert(ids, offsets[1:], eos_id)
                    offsets = offsets + np.arange(len(offsets))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "shard": batch["shard"][chunk],
                            "start_in_shard": tokens_written + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_list_array(ids, offsets),
                        }
                    )
                    tokens_written += len(ids)

        sort_keys = ["doc_id", F.xxhash64("text")]
        (
            documents_df.select(
                F.col("doc_id").cast("long").alias("doc_id"),
                text_or_empty().alias("text"),
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", F.spark_partition_id())
            .mapInArrow(encode_shard, TOKEN_SCHEMA)
            .write.options(**layout.options())
            .parquet(f"{self.folder}/tokens")
        )
        shards_df = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_documents"),
                F.sum("n_tokens").alias("shard_tokens"),
            )
        )
        # An unpartitioned window is safe here, as there is only one row per file.
        preceding_window = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shard_start = F.zeroifnull(F.sum("shard_tokens").over(preceding_window))
        shards_df.withColumn("shard_start", shard_start).write.parquet(
            f"{self.folder}/shards"
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKEN_SCHEMA).parquet(f"{self.folder}/tokens")

    def shards(self) -> DataFrame:
        """Return one row per file, with its `doc_id` range and its offset in the global token stream."""
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        joined_df = tokens_df.join(self.shards(), "shard")
        return joined_df.selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
        )

    def read(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids), where `start` is the document's offset in the global token stream.

        Filters on `doc_id` or `n_tokens` are pushed down to the page indexes, and `ids` is read only if selected.
        """
        return self._placed(self._tokens())

    def read_tokens(self, start: int, stop: int) -> DataFrame:
        """Read the range [start, stop) of the global token stream, as (doc_id, start, ids) per document."""
        shard_end = F.col("shard_start") + F.col("shard_tokens")
        shard_position = F.struct("shard", "shard_start")
        matching_shards_df = self.shards().filter(
            (shard_end > start) & (F.col("shard_start") < stop)
        )
        first_shard, last_shard = matching_shards_df.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        predicate = F.lit(False)
        if first_shard and start < stop:
            stop_in_shard = stop - last_shard.shard_start
            before_stop = (F.col("shard") < last_shard.shard) | (
                F.col("start_in_shard") < stop_in_shard
            )
            predicate = (
                F.col("shard").between(first_shard.shard, last_shard.shard)
                & before_stop
            )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        overlapping_df = self._placed(self._tokens().filter(predicate)).filter(
            slice_length > 0
        )
        return overlapping_df.select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )


def ids_checksum(ids: Column | str) -> Column:
    """Return the CRC-32 of a list of ids serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        values = values.astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return checksums(ids)
