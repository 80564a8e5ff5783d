"""Read a deployment's input tables, stored as Parquet in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylens.runtime import configure_event_split_size
from staylens.sources import schemas

EVENT_TABLE = "web_events"


@dataclass(frozen=True)
class Warehouse:
    """A directory containing one `<table>.parquet` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def events(self) -> DataFrame:
        """Read the exported events for all properties, one row per event."""
        configure_event_split_size(self.spark)
        return self._table(EVENT_TABLE, schemas.EVENT_SCHEMA)

    def restated_events(self) -> DataFrame:
        """Read events from later re-exports of complete daily shards."""
        configure_event_split_size(self.spark)
        return self._table("restated_events", schemas.EVENT_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read raw JSON lines that have not yet been ingested as events."""
        return self._table("export_lines", schemas.EXPORT_LINE_SCHEMA)

    def registry(self) -> DataFrame:
        """Read the manually maintained property registry. Only `ordinal` is guaranteed non-null and unique."""
        return self._table("property_registry", schemas.REGISTRY_SCHEMA)

    def registry_configs(self) -> DataFrame:
        """Read the raw registry settings, one row per deployment."""
        return self._table("registry_configs", schemas.REGISTRY_CONFIG_SCHEMA)

    def run_requests(self) -> DataFrame:
        """Read the scheduled and manual requests for report runs."""
        return self._table("run_requests", schemas.RUN_REQUEST_SCHEMA)

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))
