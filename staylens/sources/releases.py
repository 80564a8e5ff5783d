"""Publish multiple tables atomically, so that readers see all of a run's output or none of it.

Overwriting a directory leaves partial output if the job fails. Each run therefore writes standard
Spark output to its own directories and then adds a commit marker:

    <root>/<table>/release=<id>/part-...
    <root>/_releases/<id>.json

Readers use the markers to find committed releases. Nothing is overwritten or deleted, and a rerun
writes a new release. Only one job at a time may write to a root.

An incrementally written table can be compacted into a snapshot that covers all of its releases so far.
Readers then load only the snapshot and subsequent releases.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.runtime import run_concurrently
from staylens.sources.files import Folder

# Tombstone table: a release that lists keys here supersedes earlier rows with those keys.
REPLACED = "replaced"
# A snapshot ID starts with the ID of the last release it covers, so it sorts between that release and the next.
_SNAPSHOT_MARKER = "-snapshot-"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them
# if `nullValue` is a sentinel that never occurs in the data.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    },
}
FILE_FORMATS = tuple(_WRITE_OPTIONS)


def check_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; use one of {', '.join(FILE_FORMATS)}"
        )


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    check_format(file_format)
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType,
    **options,
) -> DataFrame:
    """Read published files with columns in schema order, preserving string values exactly."""
    df = spark.read.options(**_READ_OPTIONS[file_format], **options).load(
        list(paths), file_format, schema
    )
    return df.selectExpr(*(f"`{name}`" for name in schema.names))


class Releases:
    """Manage the releases under a root directory, ordered oldest first."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    def ids(self, table: str | None = None) -> list[str]:
        """Return all committed release IDs, or those that make up `table`, starting from its snapshot if any."""
        committed_ids = [
            name.removesuffix(".json")
            for name in self.folder.list("_releases")
            if name.endswith(".json")
        ]
        if table is None:
            return committed_ids
        if snapshot_id := self._snapshots(committed_ids).get(table):
            committed_ids = [
                snapshot_id,
                *(
                    release_id
                    for release_id in committed_ids
                    if release_id > snapshot_id
                ),
            ]
        existing_dirs = set(self.folder.list(table))
        return [
            release_id
            for release_id in committed_ids
            if f"release={release_id}" in existing_dirs
        ]

    def _snapshots(self, committed_ids: Sequence[str]) -> dict[str, str]:
        return (
            self._marker(committed_ids[-1]).get("snapshots", {})
            if committed_ids
            else {}
        )

    def next_number(self) -> int:
        """Return the next release's sequence number, which keeps increasing even after old releases expire."""
        committed_ids = self.ids()
        return int(committed_ids[-1].partition("-")[0]) + 1 if committed_ids else 0

    def subfolder(self, table: str, release_id: str) -> str:
        return f"{table}/release={release_id}"

    def location(self, table: str, release_id: str) -> str:
        return f"{self.folder.path}/{self.subfolder(table, release_id)}"

    def description(self, table: str, release_id: str) -> dict:
        """Return a table's metadata for a release: its format, schema and partition columns."""
        return self._marker(release_id)["tables"][table]

    def latest_notes(self) -> dict:
        """Return the job state saved with the latest release for the next run, or an empty dict if there is none."""
        committed_ids = self.ids()
        return self._marker(committed_ids[-1])["notes"] if committed_ids else {}

    def _marker(self, release_id: str) -> dict:
        return json.loads(
            self.folder.read_text(
                f"_releases/{release_id.partition(_SNAPSHOT_MARKER)[0]}.json"
            )
        )

    @contextmanager
    def draft(self, notes: Mapping | None = None) -> Iterator["Draft"]:
        """Open a draft release and commit it if the block exits without an exception."""
        draft = Draft(self, f"{self.next_number():08d}-{uuid.uuid4().hex[:8]}")
        yield draft
        snapshots = self._snapshots(self.ids()) | draft.snapshots
        marker = {
            "tables": draft.descriptions,
            "snapshots": snapshots,
            "notes": notes or {},
        }
        self.folder.create_text(f"_releases/{draft.id}.json", json.dumps(marker))

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> str:
        """Write the tables as one release and return its ID."""
        with self.draft() as draft:
            draft.write_all(tables, file_format)
        return draft.id

    def at(self, table: str, release_id: str) -> DataFrame:
        """Read the rows written to a table by a single release."""
        return self._read_finished(table, [release_id]).drop("release")

    def latest(self, table: str) -> DataFrame:
        """Read the latest version of a table that is fully refreshed by each release."""
        return self._read_finished(table, self.ids(table)[-1:]).drop("release")

    def history(self, table: str) -> DataFrame:
        """Read a table's rows across all releases, with the release ID in the `release` column."""
        return self._read_finished(table, self.ids(table))

    def current(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Read a table's current state, where each release overwrites the keys it lists in `REPLACED`."""
        return self.without_replaced(self.history(table), keys)

    def without_replaced(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop rows from a `history` result whose keys were replaced by a later release."""
        if self.ids(REPLACED):
            latest_replacements = (
                self.history(REPLACED)
                .groupBy(*keys)
                .agg(F.max("release").alias("replaced_by"))
            )
            key_conditions = [
                F.col(f"old.{key}") == F.col(f"new.{key}") for key in keys
            ]
            join_conditions = [*key_conditions, F.col("release") < F.col("replaced_by")]
            df = df.alias("old").join(
                latest_replacements.alias("new"), join_conditions, "left_anti"
            )
        return df.drop("release")

    def _read_finished(self, table: str, release_ids: Sequence[str]) -> DataFrame:
        if not release_ids:
            raise FileNotFoundError(
                f"no release in {self.folder.path} holds the table {table}"
            )
        return self.read(table, release_ids, self.description(table, release_ids[-1]))

    def read(
        self, table: str, release_ids: Sequence[str], metadata: Mapping
    ) -> DataFrame:
        """Read the given releases of a table using the schema it was written with."""
        schema = StructType.fromJson(metadata["schema"]).add("release", "string")
        paths = [self.location(table, release_id) for release_id in release_ids]
        return read_files(
            self.spark,
            paths,
            metadata["format"],
            schema,
            basePath=f"{self.folder.path}/{table}",
        )


def newest_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest release that contains each key."""
    value_cols = [name for name in history.columns if name not in (*keys, "release")]
    latest_df = history.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "release").alias("newest")
    )
    return latest_df.select(*keys, "newest.*")


class Draft:
    """An uncommitted release that is still being written."""

    def __init__(self, releases: Releases, release_id: str) -> None:
        self.releases = releases
        self.id = release_id
        self.descriptions: dict[str, dict] = {}
        self.snapshots: dict[str, str] = {}

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write one table, partitioned by the `partition_by` columns."""
        _create_writer(df, file_format).partitionBy(*partition_by).save(
            self.releases.location(table, self.id)
        )
        schema = df.schema.jsonValue()
        self.descriptions[table] = {
            "format": file_format,
            "schema": schema,
            "partition_by": partition_by,
        }

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write multiple tables concurrently."""

        def write_table(name: str) -> None:
            self.write(name, tables[name], file_format, partition_by)

        run_concurrently(self.releases.spark, write_table, tables)

    def write_text(self, name: str, text: str) -> None:
        """Add a small text file, such as a legend, to the release."""
        self.releases.folder.create_text(self.releases.subfolder(name, self.id), text)

    def write_snapshot(self, table: str, df: DataFrame) -> None:
        """Write `df` as a snapshot that supersedes the table's committed releases from this release onward."""
        latest_id = self.releases.ids(table)[-1].partition(_SNAPSHOT_MARKER)[0]
        metadata = self.releases.description(table, latest_id)
        snapshot_id = f"{latest_id}{_SNAPSHOT_MARKER}{self.id}"
        writer = _create_writer(
            df.to(StructType.fromJson(metadata["schema"]).toNullable()),
            metadata["format"],
        )
        writer.partitionBy(*metadata["partition_by"]).save(
            self.releases.location(table, snapshot_id)
        )
        self.snapshots[table] = snapshot_id

    def fill_partitions(
        self, table: str, partition_col: str, values: Iterable[int]
    ) -> None:
        """Write an empty partition containing a schema-only file for each value that has no rows."""
        existing_dirs = set(
            self.releases.folder.list(self.releases.subfolder(table, self.id))
        )
        for partition_dir in {
            f"{partition_col}={value}" for value in values
        } - existing_dirs:
            writer = _create_writer(
                self.written(table).drop(partition_col).limit(0),
                self.descriptions[table]["format"],
            )
            writer.save(f"{self.releases.location(table, self.id)}/{partition_dir}")

    def written(self, table: str) -> DataFrame:
        """Read back the rows this draft wrote to a table."""
        return self.releases.read(table, [self.id], self.descriptions[table]).drop(
            "release"
        )
