"""Read incoming export files as a stream and process each micro-batch exactly once."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.dates import DateRange
from staylens.operators.scope import (
    collect_enabled_dataset_names,
    filter_reporting_events,
    filter_by_values,
)
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import new_scratch_path, configure_event_split_size
from staylens.sources.files import Folder
from staylens.sources.releases import Draft, Releases
from staylens.sources.schemas import EVENT_SCHEMA

# By default, Spark ignores files more than a week older than the newest file it has seen.
_ANY_AGE = "36500d"
# Split a large backlog into micro-batches of this size to limit the work lost on failure.
MAX_BYTES_PER_BATCH = 2**40

# Compact a table once it spans this many releases, so no read or micro-batch has to open more.
MAX_OPEN_RELEASES = 8

_SETTINGS_FILE = "_settings.json"


def read_event_stream(
    spark: SparkSession, inbox: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read Parquet files as an event stream. `inbox` can be a table directory, a glob pattern or a single file."""
    configure_event_split_size(spark)
    parent, _, name = inbox.rpartition("/")
    if Folder(spark, parent or ".").is_file(name):
        # The streaming file source only accepts a single file when it is given as a glob pattern.
        inbox = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(EVENT_SCHEMA).options(
        maxFileAge=_ANY_AGE, maxBytesPerTrigger=max_bytes_per_batch
    )
    return reader.parquet(inbox)


def replay(events: DataFrame, num_batches: int = 3) -> Iterator[str]:
    """Replay a stored event table into a new input directory in roughly equal batches, ordered by `exported_at`.

    Yields the input path after each batch is written. Use this to backfill a streaming table.
    """
    spark = events.sparkSession
    root = Folder(spark, new_scratch_path(spark, "replay"))
    export_ts = F.unix_micros("exported_at")
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries, max_ts = events.agg(
        F.percentile_approx(export_ts, quantiles, 100), F.max(export_ts)
    ).first()
    upper_bounds = [] if max_ts is None else sorted({*(boundaries or [])[1:], max_ts})
    pending = events
    for batch_index, upper_bound in enumerate(upper_bounds):
        # A filter is pushed down to the scan and streams rows through, whereas a partitioned write would sort them all.
        is_within_bound = F.col("exported_at") <= F.timestamp_micros(F.lit(upper_bound))
        pending.filter(is_within_bound).write.parquet(
            f"{root.path}/inbox/{batch_index}"
        )
        pending = events.filter(~is_within_bound)
        yield f"{root.path}/inbox/*"
    if not upper_bounds:
        events.write.parquet(f"{root.path}/inbox")
        yield f"{root.path}/inbox"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that each micro-batch appends rows to.

    Attributes:
        layout: The sort columns. Filters on these columns benefit from data skipping.
        fold: Merges the table's history, which includes a `release` column, into fewer equivalent rows.
    """

    table: str
    layout: tuple[str, ...]
    fold: Callable[[DataFrame], DataFrame] = lambda history: history.drop("release")

    def add(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Append a micro-batch's rows and return them as read back from storage."""
        draft.write(self.table, rows.sortWithinPartitions(*self.layout))
        return draft.written(self.table)

    def read(self, releases: Releases) -> DataFrame:
        return self.fold(releases.history(self.table))

    def near(self, releases: Releases, rows: DataFrame) -> DataFrame:
        """Read committed rows, filtering each sort column to the values found in the materialized `rows`."""
        existing_rows = releases.history(self.table).drop("release")
        for column in self.layout:
            existing_rows = filter_by_values(
                existing_rows, rows.select(column).distinct()
            )
        return existing_rows

    def compact_if_due(self, draft: Draft) -> None:
        if len(draft.releases.ids(self.table)) >= MAX_OPEN_RELEASES:
            df = self.read(draft.releases)
            partitioned = df.repartitionByRange(*self.layout, F.xxhash64(*df.columns))
            draft.write_snapshot(
                self.table, partitioned.sortWithinPartitions(*self.layout)
            )


class StreamingTable(ABC):
    """A persisted table that is updated incrementally from an event stream.

    Micro-batch n commits all of its tables atomically as release n. When Spark retries a batch after
    a restart, the batch is skipped if its release is already committed and rewritten otherwise.

    Attributes:
        name: The table name used on the command line and in the output directory.
        output_mode: The Structured Streaming output mode, which determines the rows passed from `prepare` to `apply`.
        ledgers: The append-only tables that grow with each micro-batch and are compacted periodically.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    ledgers: ClassVar[tuple[AppendOnlyTable, ...]]

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.releases = Releases(spark, folder)
        self.rules = rules

    def prepare(self, events: DataFrame) -> DataFrame:
        """Define the streaming transformations whose output is passed to `apply` in micro-batches."""
        return events

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        """Write one micro-batch's changes to the draft release."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current state of the table."""

    def follow(self, inbox: str, registry: DataFrame, dates: DateRange) -> None:
        """Process all new reporting events available at `inbox`."""
        events = filter_reporting_events(
            read_event_stream(self.releases.spark, inbox), registry, dates
        )
        self.catch_up(
            events,
            {
                "range": list(dates.suffixes),
                "enabled datasets": collect_enabled_dataset_names(registry),
            },
        )

    def catch_up(
        self, events: DataFrame, scope: Mapping[str, object] | None = None
    ) -> None:
        """Process all data that has arrived since the last call, then return.

        Args:
            scope: The filter settings applied to `events`.

        Raises:
            ValueError: If the table was created with a different scope or rules. Files are read
                only once, so rows excluded by the original settings would be permanently missing.
        """
        self._keep_to({"table": self.name, "rules": repr(self.rules), **(scope or {})})
        (
            self.prepare(events)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.releases.folder.path}/_stream")
            .trigger(availableNow=True)
            .foreachBatch(self.apply_once)
            .start()
            .awaitTermination()
        )

    def _keep_to(self, settings: Mapping[str, object]) -> None:
        folder = self.releases.folder
        if not folder.is_file(_SETTINGS_FILE):
            folder.create_text(_SETTINGS_FILE, json.dumps(settings))
        original = json.loads(folder.read_text(_SETTINGS_FILE))
        if changed := [
            name
            for name in {**original, **settings}
            if original.get(name) != settings.get(name)
        ]:
            raise ValueError(
                f"{folder.path} was started with other settings ({', '.join(changed)}); use a new folder"
            )

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        next_batch_id = self.releases.next_number()
        if batch_id == next_batch_id:
            with self.releases.draft() as draft:
                for table in self.ledgers:
                    table.compact_if_due(draft)
                self.apply(batch_df, draft)
        elif batch_id == next_batch_id - 1:
            # A stateful query only commits its state if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            folder = self.releases.folder.path
            raise RuntimeError(
                f"batch {batch_id} does not follow the {next_batch_id} releases in {folder}"
            )

    def extend(
        self, draft: Draft, table: AppendOnlyTable, rows: DataFrame
    ) -> DataFrame:
        """Append rows to a table and return their union with existing rows that match their sort column values."""
        new_rows = table.add(draft, rows)
        return (
            new_rows.unionByName(table.near(self.releases, new_rows))
            if self.releases.ids()
            else new_rows
        )
