"""Event store ingestion: load raw export lines and merge re-exported shards."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import DateRange
from staylens.functions.events import SHARD_KEYS, is_purchase
from staylens.functions.periods import is_real_day
from staylens.operators.conversion import count_conversions
from staylens.operators.scope import get_enabled_entries, filter_by_values
from staylens.operators.shards import get_latest_export_times
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import run_concurrently, stored
from staylens.sources.event_store import EventStore
from staylens.sources.exports import (
    decode_lines,
    read_export_folders,
    with_table_suffix,
)
from staylens.sources.releases import REPLACED

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
SKIPPED = "skipped"


def compute_shard_totals(
    events: DataFrame, *keys: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each shard's event, user and purchaser counts and last timestamp, to reconcile a load with its source."""
    user_totals = events.groupBy(*keys, "user_pseudo_id").agg(
        F.count("*").alias("events"),
        F.max(is_purchase(rules)).alias("purchased"),
        F.max("event_timestamp").alias("last_seen"),
    )
    extra_aggs = (
        F.sum("events").alias("event_count"),
        F.max("last_seen").alias("last_timestamp"),
    )
    totals = count_conversions(user_totals, *keys, extra=extra_aggs)
    return totals.select(
        *keys, "event_count", "active_users", "purchase_users", "last_timestamp"
    )


def compute_export_folder_totals(
    root: str, registry: DataFrame, dates: DateRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute totals for each enabled entry's daily export folders. Entries without any are logged and skipped."""
    source_keys = ["dataset", "table_prefix"]
    events = read_export_folders(registry.sparkSession, root, registry, dates)
    totals = stored(
        compute_shard_totals(events, *source_keys, "table_suffix", rules=rules),
        "shard-totals",
    )
    entries = get_enabled_entries(registry)
    for entry in entries.join(totals, source_keys, "left_anti").toLocalIterator():
        log.warning(
            "property %d (%s) has no shards in the range and was skipped",
            entry.ordinal,
            entry.dataset_name,
        )
    return entries.join(totals, source_keys).select(
        "ordinal",
        "dataset_name",
        "table_suffix",
        "event_count",
        "active_users",
        "purchase_users",
    )


def validate_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode raw lines and add their `status`: the first failed check, or "loaded" if all pass."""
    status = (
        F.when(F.col("table_suffix").isNull(), "skipped")
        .when(~F.col("is_json"), "bad_json")
        .when(
            F.col("event_name").isNull() | F.col("event_timestamp").isNull(),
            "missing_field",
        )
        .when(is_real_day(), "loaded")
        .otherwise("bad_date")
    )
    return decode_lines(with_table_suffix(lines, registry)).withColumn("status", status)


def get_loadable_events(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the events that `ingest_lines` would load, without writing them."""
    return (
        validate_lines(lines, registry)
        .filter("status = 'loaded'")
        .drop("shard_name", "payload", "is_json", "status")
    )


def _get_processed_line_ids(store: EventStore) -> DataFrame:
    return store.line_ids().union(store.releases.history(QUARANTINE).select("line_id"))


def ingest_lines(store: EventStore, lines: DataFrame, registry: DataFrame) -> None:
    """Load unprocessed lines into the store, and quarantine invalid ones with their payload and reason.

    Events and quarantined lines are committed in one release and both carry `line_id`, so a line is stored
    exactly once even if it is resubmitted. Lines whose shard matches no enabled entry are only recorded as
    skipped, and are loaded on a later run if the registry then has a match.
    """
    releases = store.releases
    has_previous_load = bool(releases.ids(QUARANTINE))
    if has_previous_load:
        # Passing the input's id bounds as literals lets Parquet statistics prune the files of other loads.
        in_id_range = F.col("line_id").between(
            *lines.agg(F.min("line_id"), F.max("line_id")).first()
        )
        lines = lines.join(
            _get_processed_line_ids(store).filter(in_id_range), "line_id", "left_anti"
        )
    status = F.col("status")
    is_invalid = ~status.isin("loaded", "skipped")
    validated = validate_lines(lines, registry).withColumns(
        {
            "payload": F.when(is_invalid, F.col("payload")),
            "exported_at": F.current_timestamp(),
        }
    )
    if has_previous_load:
        validated = validated.join(
            releases.history(SKIPPED), ["line_id", "status"], "left_anti"
        )
    validated = stored(validated, "checked-lines")
    if has_previous_load and validated.isEmpty():
        return
    line_cols = ("line_id", "dataset", "shard_name", "status")
    with releases.draft() as draft:
        writes = (
            lambda: store.write(
                draft, validated.filter(status == "loaded"), arrange_by="line_id"
            ),
            lambda: draft.write(
                QUARANTINE,
                validated.filter(is_invalid)
                .select(*line_cols, "payload")
                .hint("rebalance"),
            ),
            lambda: draft.write(
                SKIPPED,
                validated.filter(status == "skipped")
                .select(*line_cols)
                .hint("rebalance"),
            ),
        )
        run_concurrently(releases.spark, lambda write: write(), writes)


def get_line_statuses(store: EventStore) -> DataFrame:
    """Return every line submitted to the store, with its `status` and, if loaded, its stored event."""
    loaded = (
        store.read().filter("line_id IS NOT NULL").withColumn("status", F.lit("loaded"))
    )
    quarantined = store.releases.history(QUARANTINE).select("line_id", "status")
    skipped = store.releases.history(SKIPPED).select("line_id", "status")
    if len(store.releases.ids(SKIPPED)) > 1:
        # A later load may have processed a line that an earlier one skipped.
        skipped = skipped.join(_get_processed_line_ids(store), "line_id", "left_anti")
    return loaded.unionByName(quarantined.union(skipped), allowMissingColumns=True)


def merge_restated_shards(store: EventStore, restated_events: DataFrame) -> None:
    """Upsert the latest re-export of each shard, replacing any existing shard in full.

    A re-export that is no newer than one already merged is ignored, which makes the merge
    idempotent.
    """
    releases = store.releases
    shard_keys = list(SHARD_KEYS)
    latest_exports = get_latest_export_times(restated_events)
    if releases.ids(REPLACED):
        merged_exports = (
            releases.history(REPLACED)
            .groupBy(*shard_keys)
            .agg(F.max("exported_at").alias("merged_at"))
        )
        is_newer = "merged_at IS NULL OR merged_at < exported_at"
        latest_exports = (
            latest_exports.join(merged_exports, shard_keys, "left")
            .filter(is_newer)
            .drop("merged_at")
        )
    affected_day_counts = filter_by_values(
        store.row_counts(), restated_events.select("table_suffix").distinct()
    )
    existing_shards = (
        affected_day_counts.select(*shard_keys)
        .distinct()
        .withColumn("outcome", F.lit("replaced"))
    )
    changes = stored(
        latest_exports.join(existing_shards, shard_keys, "left").fillna(
            {"outcome": "added"}
        ),
        "restated-shards",
    )
    if changes.isEmpty():
        return
    with releases.draft() as draft:
        store.write(
            draft,
            restated_events.join(changes, [*shard_keys, "exported_at"], "left_semi"),
        )
        draft.write(REPLACED, changes)


def summarize_shards(store: EventStore, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each stored shard's totals and merge outcome: "replaced" or "added" by a re-export, otherwise "kept"."""
    totals = compute_shard_totals(store.read(), *SHARD_KEYS, rules=rules)
    output_cols = [*SHARD_KEYS, "outcome", *totals.columns[len(SHARD_KEYS) :]]
    if not store.releases.ids(REPLACED):
        return totals.withColumn("outcome", F.lit("kept")).select(*output_cols)
    outcomes = (
        store.releases.history(REPLACED)
        .groupBy(*SHARD_KEYS)
        .agg(F.min_by("outcome", "release").alias("outcome"))
    )
    return (
        totals.join(outcomes, list(SHARD_KEYS), "left")
        .fillna({"outcome": "kept"})
        .select(*output_cols)
    )
