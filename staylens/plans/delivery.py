"""End-to-end pipeline from deliveries to reports: load, merge, publish and reconcile."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import SHARD_KEYS
from staylens.functions.periods import period_of
from staylens.operators.scope import filter_reporting_events
from staylens.plans.loading import ingest_lines, merge_restated_shards
from staylens.plans.refresh import refresh_reports
from staylens.plans.runs import RunResult, ReportRun
from staylens.sources.event_store import EventStore
from staylens.sources.releases import REPLACED


def load_and_refresh(
    run: ReportRun, store: EventStore, lines: DataFrame, restated_events: DataFrame
) -> RunResult:
    """Update the event store, then publish the standard reports using it as the only event source.

    A new store is seeded from `run.events`. Each step is an atomic release and skips work already done by an
    earlier run, so an interrupted job can simply be rerun. If a step fails, no reports are published.
    """
    if not store.releases.ids():
        store.seed(run.events)
    ingest_lines(store, lines, run.registry)
    merge_restated_shards(store, restated_events)
    return refresh_reports(replace(run, events=store.read()))


def count_rows_by_origin(run: ReportRun, store: EventStore) -> DataFrame:
    """Count reported rows per dataset and period by origin: seed data, ingested lines or re-exports."""
    counts = filter_reporting_events(store.row_counts(), run.registry, run.dates)
    if store.releases.ids(REPLACED):
        restated_shards = (
            store.releases.history(REPLACED)
            .select(*SHARD_KEYS, F.lit(True).alias("is_restated"))
            .distinct()
        )
        counts = counts.join(restated_shards, list(SHARD_KEYS), "left")
    else:
        counts = counts.withColumn("is_restated", F.lit(False))
    origin = (
        F.when(F.col("is_loaded"), "loaded")
        .when(F.col("is_restated"), "restated")
        .otherwise("kept")
    )
    counts_by_origin = {
        name: F.when(origin == name, F.col("size")).otherwise(0)
        for name in ("kept", "loaded", "restated")
    }
    return counts.groupBy("dataset", period_of(run.grain).alias("period")).agg(
        *(
            F.sum(row_count).alias(f"{name}_rows")
            for name, row_count in counts_by_origin.items()
        )
    )
