"""Event table storage that supports appending exports and overwriting whole shards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.functions.events import SHARD_KEYS
from staylens.operators.skew import repartition_by_balanced_ranges
from staylens.runtime import configure_event_split_size
from staylens.sources.releases import Draft, Releases
from staylens.sources.schemas import EVENT_SCHEMA

EVENTS = "events"
ROW_COUNTS = "row_counts"

# `line_id` identifies the raw line an event was loaded from, and is null for events from other sources.
STORED_SCHEMA = f"{EVENT_SCHEMA}, line_id bigint"


def _select_stored_columns(events: DataFrame) -> DataFrame:
    if "line_id" not in events.columns:
        events = events.withColumn("line_id", F.lit(None).cast("bigint"))
    return events.select(*StructType.fromDDL(STORED_SCHEMA).names)


def _count_rows(events: DataFrame) -> DataFrame:
    is_loaded = F.col("line_id").isNotNull().alias("is_loaded")
    return (
        _select_stored_columns(events)
        .groupBy(*SHARD_KEYS, "event_date", is_loaded)
        .agg(F.count("*").alias("size"))
    )


class EventStore:
    """Event table stored as Parquet releases. Replacing a shard writes only that shard, regardless of table size.

    Args:
        partition_by: Partition columns for a new store; an existing store keeps its own. Partitioning by
            shard suits large sites, while partitioning by dataset avoids thousands of small files for small
            sites. Rows are sorted by shard in both layouts, so shard filters benefit from data skipping.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = SHARD_KEYS
    ) -> None:
        self.releases = Releases(spark, root)
        release_ids = self.releases.ids(EVENTS)
        self.partition_by = (
            self.releases.description(EVENTS, release_ids[0])["partition_by"]
            if release_ids
            else partition_by
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of events across all committed releases."""
        if not self.releases.ids(EVENTS):
            return self.releases.spark.createDataFrame([], STORED_SCHEMA)
        configure_event_split_size(self.releases.spark)
        return self._current(EVENTS)

    def row_counts(self) -> DataFrame:
        """Return partial row counts of `read` by shard, `event_date` and `is_loaded`. Sum `size` to get totals.

        Each release stores its own row counts. Events are scanned only if any of these counts are missing.
        """
        count_release_ids = self.releases.ids(ROW_COUNTS)
        if count_release_ids and count_release_ids == self.releases.ids(EVENTS):
            return self._current(ROW_COUNTS)
        return _count_rows(self.read())

    def _current(self, table: str) -> DataFrame:
        # Empty-string partition values are read back as null.
        history_df = self.releases.history(table).fillna("", list(self.partition_by))
        return self.releases.without_replaced(history_df, SHARD_KEYS)

    def line_ids(self) -> DataFrame:
        """Return the `line_id` of every line ever loaded, including those in shards that were later replaced."""
        return self.releases.history(EVENTS).select("line_id").dropna()

    def append(self, events: DataFrame) -> None:
        """Append events as a new release."""
        with self.releases.draft() as draft:
            self.write(draft, events)

    def seed(self, events: DataFrame) -> None:
        """Initialize a new store from unsorted events, repartitioning by shard to limit the files per shard."""
        if self.releases.ids():
            raise ValueError(f"{self.releases.folder.path} already holds events")
        with self.releases.draft() as draft:
            self.write(draft, events, arrange_by="event_timestamp")

    def write(
        self, draft: Draft, events: DataFrame, arrange_by: str | None = None
    ) -> None:
        """Write events and their row counts to a draft release.

        Args:
            arrange_by: If set, repartition events into balanced shard ranges, splitting large shards by this column.
                Export files contain one shard each and need no shuffle. Data from any other source must be
                repartitioned, or every task writes a file for every shard.
        """
        if arrange_by:
            draft.write(ROW_COUNTS, _count_rows(events))
            shard_sizes_df = (
                draft.written(ROW_COUNTS)
                .groupBy(*SHARD_KEYS)
                .agg(F.sum("size").alias("size"))
            )
            self._write_events(
                draft,
                repartition_by_balanced_ranges(
                    events, *SHARD_KEYS, arrange_by, sizes=shard_sizes_df
                ),
            )
        else:
            self._write_events(draft, events)
            draft.write(ROW_COUNTS, _count_rows(draft.written(EVENTS)))

    def _write_events(self, draft: Draft, events: DataFrame) -> None:
        draft.write(
            EVENTS,
            _select_stored_columns(events).sortWithinPartitions(*SHARD_KEYS),
            partition_by=self.partition_by,
        )
