"""Incremental, reversible line-level deduplication: remove lines that appear in many documents.

The index stores the exact document count of every line. Lines at or above the threshold are also stored
in sharded cuckoo filters, at a few bytes per line. Tasks probe the filters, so rare lines (the majority)
are never shuffled, and the few hits are verified against the exact counts.

Inserting or deleting documents appends a segment of count deltas. A line is added to its filter when its
count reaches the threshold and removed when it falls below; the exact counts make that removal safe.
Source texts are never modified in place, so rerunning `strip` after a deletion restores lines.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    map_in_slices,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from staylens.llm.cuckoo import CuckooFilter, ShardedFilter
from staylens.llm.frames import (
    digest,
    document_key,
    let,
    deduplicate_by_key,
    text_or_empty,
)
from staylens.operators.skew import HotKeys
from staylens.runtime import stored
from staylens.sources.files import Folder

MAX_BROADCAST_BYTES = 128 << 20
SLICE_BYTES = 8 << 20

# Schemas of a segment's tables. `frequent` records +1 when a line reaches the threshold and -1 when it falls below.
_SCHEMAS = {
    "documents": "document binary, doc_id long, keys array<binary>, sign int",
    "counts": "key binary, change long",
    "frequent": "key binary, change long",
    "filters": "shard int, filter binary",
}


def _line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position and 128-bit hash (two uint64s) of each normalized line of at least `min_chars`."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    hashes = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(eligible).cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    row_ids = offsets_to_segment_ids(offsets)[eligible]
    return (
        row_ids,
        (eligible - offsets[row_ids]).astype(np.int32),
        np.frombuffer(hashes, ">u8").reshape(-1, 2),
    )


def _key_array(hashes: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(hashes, np.arange(len(hashes) + 1))


def _filter_hashes(keys: pa.ChunkedArray) -> np.ndarray:
    """Return the last eight bytes of each key as sorted filter hashes. The first four bytes determine the shard."""
    return np.sort(flatten_bytes(keys)[0].view(">u8")[1::2].astype(np.uint64))


def _build_filter(shard: tuple[pa.Scalar], lines: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter.of(_filter_hashes(lines["key"]))
    return pa.table(
        {
            "shard": pa.array([shard[0]]),
            "filter": pa.array([bytes(cuckoo_filter)], pa.binary()),
        }
    )


def _update_filter(
    shard: tuple[pa.Scalar], crossings: pa.Table, current: pa.Table
) -> pa.Table:
    """Apply threshold crossings to a shard's filter. A null result means it is missing or full and must be rebuilt."""
    serialized = None
    if len(current):
        cuckoo_filter = CuckooFilter(current["filter"][0].as_py())
        is_insert = pc.greater(crossings["change"], 0)
        cuckoo_filter.delete(
            _filter_hashes(crossings["key"].filter(pc.invert(is_insert)))
        )
        if cuckoo_filter.insert(_filter_hashes(crossings["key"].filter(is_insert))):
            serialized = bytes(cuckoo_filter)
    return pa.table(
        {"shard": pa.array([shard[0]]), "filter": pa.array([serialized], pa.binary())}
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.concat_ws(
            "\n", F.transform(remaining_positions, lambda position: lines[position])
        )

    return F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), concat_remaining_lines)
    )


@dataclass(frozen=True)
class _IndexVersion:
    """Manifest for one index version: its settings and its segments, oldest first."""

    min_documents: int
    min_chars: int
    shards: int
    number: int = 0
    segments: tuple[str, ...] = ()


class LineIndex:
    """Line reference counts and cuckoo filters, stored in a folder accessible to all executors.

    Texts are split on line feeds; a null or empty text has one empty line. Lines are normalized into keys by
    trimming ASCII whitespace and lowercasing A-Z. A document is identified by its nullable `doc_id` and its
    text. Duplicate rows, reinserted documents and lines repeated within a document are counted once.

    Updates are atomic and commit when the version manifest is written, as the last file. An interrupted update
    has no effect and can be retried. Concurrent updates are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        versions = [
            name for name in self._folder.list("versions") if name.endswith(".json")
        ]
        if not versions:
            raise FileNotFoundError(f"no line index in {folder}")
        self._version = _IndexVersion(
            **json.loads(self._folder.read_text(f"versions/{versions[-1]}"))
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        min_chars: int = 1,
        shards: int | None = None,
    ) -> Self:
        """Create an empty index to strip keys of at least `min_chars` code points in `min_documents` or more documents.

        Each of the `shards` filters is updated by a single task. The default is one shard per shuffle partition.
        """
        shards = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            if shards is None
            else shards
        )
        if min_documents < 1 or min_chars < 0 or shards < 1:
            raise ValueError(
                "min_documents and shards must be positive, and min_chars not negative"
            )
        _write_version(
            Folder(spark, folder), _IndexVersion(min_documents, min_chars, shards)
        )
        return cls(spark, folder)

    def insert(self, documents: DataFrame) -> Self:
        """Add line counts for documents that are not already indexed."""
        hash_lines = partial(_line_keys, min_chars=self._version.min_chars)

        def extract_keys(texts: pa.Array) -> pa.Array:
            row_ids, _, hashes = hash_lines(texts)
            return to_list_array(
                _key_array(hashes), np.searchsorted(row_ids, np.arange(len(texts) + 1))
            )

        @F.arrow_udf("array<binary>")
        def extract_keys_udf(texts: pa.Array) -> pa.Array:
            return map_in_slices(extract_keys, texts, SLICE_BYTES)

        incoming = documents.select(
            document_key(digest(text_or_empty())).alias("document"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.array_distinct(extract_keys_udf(text_or_empty())).alias("keys"),
            F.lit(1).alias("sign"),
        )
        incoming = deduplicate_by_key(incoming, "document")
        if self._version.segments:
            # Materialize the batch so Spark knows its size. For a small batch, the index is scanned but not shuffled.
            incoming = stored(incoming, "offered-documents")
            net_signs = (
                self._read("documents")
                .join(incoming, "document", "left_semi")
                .groupBy("document")
                .sum("sign")
            )
            incoming = incoming.join(
                net_signs.filter(F.col("sum(sign)") > 0), "document", "left_anti"
            )
        return self._append(incoming)

    def delete(self, doc_ids: DataFrame) -> Self:
        """Delete all indexed documents with these `doc_id` values. No text is needed, and unknown IDs are ignored."""
        ids = doc_ids.select(F.col("doc_id").cast("long").alias("deleted")).distinct()
        matched = self._read("documents").join(
            ids, F.col("doc_id").eqNullSafe(F.col("deleted")), "left_semi"
        )
        return self._append(_active_documents(matched).withColumn("sign", F.lit(-1)))

    def compact(self) -> Self:
        """Merge all segments into one, so that later updates and reads open a single set of files."""
        tables = {
            "documents": _active_documents(self._read("documents")),
            "filters": self._filters(),
        }
        tables |= {
            name: _positive_net_counts(self._read(name))
            for name in ("counts", "frequent")
        }
        segment = uuid.uuid4().hex
        for name, df in tables.items():
            self._write(segment, name, df)
        return self._commit((segment,))

    def counts(self) -> DataFrame:
        """Return (key, n_documents): each normalized line's hash and the exact number of documents containing it."""
        return _positive_net_counts(self._read("counts")).withColumnRenamed(
            "change", "n_documents"
        )

    def strip(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove frequent lines from `text`, and add `n_lines` (the count before removal) and `n_dropped`.

        All rows, indexed or not, are preserved with their other columns, so empty input gives empty output. Null
        text becomes an empty string. The `min_documents` threshold is inclusive. Filters are broadcast up to
        `max_broadcast_bytes`; all lines in the remaining shards are checked against the exact counts.
        """
        keyed = documents.select(
            F.struct("*").alias("row"),
            document_key(digest(text_or_empty())).alias("document"),
        )
        hits = self._probe(text_or_empty("row.text"), max_broadcast_bytes)
        candidates = stored(keyed.select("document", F.inline(hits)), "suspect-lines")
        confirmed = HotKeys.of(candidates, ["key"]).join(
            candidates, _positive_net_counts(self._read("frequent")).select("key")
        )
        to_drop = confirmed.groupBy("document").agg(
            F.collect_set("position").alias("positions")
        )
        text = text_or_empty("row.text")
        output_row = (
            F.col("row")
            .withField("text", _remove_lines(text, F.col("positions")))
            .withField("n_lines", F.size(F.split(text, "\n")).cast("long"))
            .withField(
                "n_dropped", F.zeroifnull(F.array_size("positions")).cast("long")
            )
        )
        return keyed.join(stored(to_drop, "dropped-lines"), "document", "left").select(
            F.inline(F.array(output_row))
        )

    def _probe(self, text: Column, max_broadcast_bytes: int) -> Column:
        """Return the position and key of each candidate line, meaning any line its shard's filter does not rule out."""
        shards = self._version.shards
        hash_lines = partial(_line_keys, min_chars=self._version.min_chars)
        sizes = dict(self._filters().select("shard", F.length("filter")).collect())
        n_broadcast = int(
            (
                np.cumsum([sizes.get(shard, 0) for shard in range(shards)])
                <= max_broadcast_bytes
            ).sum()
        )
        blobs = dict.fromkeys(
            range(n_broadcast), bytes(CuckooFilter.of(np.empty(0, np.uint64)))
        )
        blobs |= {
            shard: bytes(blob)
            for shard, blob in self._filters()
            .filter(F.col("shard") < n_broadcast)
            .collect()
        }
        broadcast_filters = self._spark.sparkContext.broadcast(blobs)

        def find_candidates(filters: ShardedFilter, texts: pa.Array) -> pa.Array:
            row_ids, positions, hashes = hash_lines(texts)
            is_hit = filters.may_contain(
                (hashes[:, 0] >> np.uint64(32)) % shards, hashes[:, 1].astype(np.uint64)
            )
            lines = pa.StructArray.from_arrays(
                [positions[is_hit], _key_array(hashes[is_hit])], ["position", "key"]
            )
            return to_list_array(
                lines, np.searchsorted(row_ids[is_hit], np.arange(len(texts) + 1))
            )

        @F.arrow_udf("array<struct<position: int, key: binary>>")
        def find_candidates_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            probe = partial(
                find_candidates, ShardedFilter(broadcast_filters.value, shards)
            )
            return (map_in_slices(probe, texts, SLICE_BYTES) for texts in batches)

        # Mark the UDF nondeterministic so the optimizer does not evaluate it again to filter out texts without hits.
        return find_candidates_udf.asNondeterministic()(text)

    def _append(self, changed_documents: DataFrame) -> Self:
        segment = uuid.uuid4().hex
        references = self._write(segment, "documents", changed_documents).selectExpr(
            "explode(keys) AS key", "sign"
        )
        deltas = self._write(
            segment,
            "counts",
            references.groupBy("key").agg(F.sum("sign").alias("change")),
        )
        prev_counts = _positive_net_counts(
            self._read("counts").join(deltas, "key", "left_semi")
        ).withColumnRenamed("change", "before")
        prev_count = F.zeroifnull("before")
        threshold = self._version.min_documents
        crossing = (prev_count + F.col("change") >= threshold).cast("long") - (
            prev_count >= threshold
        ).cast("long")
        crossings = (
            deltas.join(prev_counts, "key", "left")
            .select("key", crossing.alias("change"))
            .filter("change != 0")
        )
        crossings = self._write(segment, "frequent", crossings)

        by_shard = (
            self._sharded(crossings)
            .groupBy("shard")
            .cogroup(self._filters().groupBy("shard"))
        )
        updated = stored(
            by_shard.applyInArrow(_update_filter, _SCHEMAS["filters"]), "line-filters"
        )
        frequent = self._sharded(self._read("frequent").union(crossings))
        rebuild_keys = _positive_net_counts(
            frequent.join(
                updated.filter("filter IS NULL").select("shard"), "shard", "left_semi"
            )
        )
        rebuilt = (
            self._sharded(rebuild_keys)
            .groupBy("shard")
            .applyInArrow(_build_filter, _SCHEMAS["filters"])
        )
        self._write(
            segment, "filters", updated.filter("filter IS NOT NULL").union(rebuilt)
        )
        return self._commit((*self._version.segments, segment))

    def _sharded(self, lines: DataFrame) -> DataFrame:
        key_prefix = F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long")
        return lines.withColumn(
            "shard", (key_prefix % self._version.shards).cast("int")
        )

    def _filters(self) -> DataFrame:
        return self._read("filters", self._version.segments[-1:])

    def _read(self, table: str, segments: tuple[str, ...] | None = None) -> DataFrame:
        schema = _SCHEMAS[table]
        segments = self._version.segments if segments is None else segments
        if not segments:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder.path}/{name}/{table}" for name in segments)
        )

    def _write(self, segment: str, table: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self._folder.path}/{segment}/{table}")
        return self._read(table, (segment,))

    def _commit(self, segments: tuple[str, ...]) -> Self:
        version = replace(
            self._version, number=self._version.number + 1, segments=segments
        )
        _write_version(self._folder, version)
        self._version = version
        return self


def _write_version(folder: Folder, version: _IndexVersion) -> None:
    folder.create_text(
        f"versions/{version.number:010d}.json", json.dumps(asdict(version))
    )


def _positive_net_counts(deltas: DataFrame) -> DataFrame:
    """Sum the deltas per key and keep keys with a positive net count."""
    return (
        deltas.groupBy("key").agg(F.sum("change").alias("change")).filter("change > 0")
    )


def _active_documents(documents: DataFrame) -> DataFrame:
    """Return documents with more inserts than deletes."""
    totals = documents.groupBy("document", "doc_id").agg(
        F.first("keys").alias("keys"), F.sum("sign").alias("sign")
    )
    return totals.filter("sign > 0").withColumn("sign", F.lit(1))
