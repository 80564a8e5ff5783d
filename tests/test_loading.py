"""Test configuration loading and export ingestion. The malformed lines are synthetic test data."""

import json
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

import pytest

from staylens import DateRange
from staylens.plans import loading
from staylens.sources.event_store import EventStore
from staylens.sources.exports import decode_lines, write_export_folders
from staylens.sources.files import Folder
from staylens.sources.registry import find_invalid_configs, load_registry
from tests.building import (
    make_registry_entry,
    make_event,
    events_of,
    make_df,
    make_registry_df,
)
from tests.comparing import assert_rows_equal

FULL_EVENT = {
    "event_date": "20250201",
    "event_timestamp": 2**63 - 1,
    "event_name": "予約完了",
    "user_pseudo_id": "u1",
    "user_id": "m1",
    "event_params": [
        {
            "key": "value",
            "value": {
                "string_value": 'a\n"',
                "int_value": 2**53 + 1,
                "double_value": 0.1,
            },
        },
        {"key": None, "value": None},
    ],
    "traffic_source": {"source": "search", "medium": None},
    "geo": {"city": "Nara"},
    "device": None,
}


def make_export_line(
    line_id, payload=None, dataset="a", shard="events_20250201", **overrides
):
    return (
        line_id,
        dataset,
        shard,
        json.dumps(FULL_EVENT | overrides) if payload is None else payload,
    )


def make_delivery_time(hour):
    return datetime(2025, 1, 1, hour, tzinfo=UTC)


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, str(tmp_path))


@pytest.fixture
def ingest(spark, store):
    def run_ingestion(*lines, entries=(make_registry_entry(0, "a"),)):
        loading.ingest_lines(
            store,
            make_df(spark, "export_lines", lines),
            make_registry_df(spark, *entries),
        )
        return sorted(
            map(
                tuple,
                loading.get_line_statuses(store).select("line_id", "status").collect(),
            )
        )

    return run_ingestion


def interrupt_before_commit(monkeypatch, job):
    def failing_write(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", failing_write)
        job()


def test_ingestion_preserves_all_fields_and_partitions_by_shard(
    ingest, store, tmp_path
):
    ingest(make_export_line(1))
    stored_df = (
        store.read()
        .filter("dataset = 'a' AND table_suffix = '20250201'")
        .select(*FULL_EVENT)
    )
    assert [row.asDict(recursive=True) for row in stored_df.collect()] == [FULL_EVENT]
    assert list(tmp_path.glob("events/*/dataset=a/table_suffix=20250201/*.parquet"))


def test_malformed_event_param_does_not_drop_valid_params(ingest, store):
    params = [
        {"key": "a", "value": 5},
        7,
        None,
        {"key": "b", "value": {"int_value": "12", "double_value": "x"}},
    ]
    ingest(make_export_line(1, event_params=params))
    assert store.read().first().event_params == [
        ("a", None),
        (None, None),
        (None, None),
        ("b", (None, 12, None)),
    ]


def test_invalid_lines_are_quarantined_with_payload_and_reason(ingest, store):
    invalid_lines = {
        "bad_json": make_export_line(1, '{"event_name": "page_vi'),
        "missing_field": make_export_line(
            2, event_timestamp=str(2**63), event_date=None
        ),
        "bad_date": make_export_line(3, event_date="20250229"),
    }
    ingest(
        *invalid_lines.values(),
        make_export_line(4, "not even claimed", shard="hits_20250201"),
    )
    columns = ("line_id", "dataset", "shard_name", "payload", "status")
    quarantine_df = store.releases.history(loading.QUARANTINE).select(*columns)
    assert_rows_equal(
        quarantine_df, [(*row, reason) for reason, row in invalid_lines.items()]
    )
    assert store.read().isEmpty()


def test_ingestion_is_idempotent(ingest, store, monkeypatch):
    first_batch = (
        make_export_line(1),
        make_export_line(2),
        make_export_line(3, ""),
        make_export_line(4, dataset="b"),
    )
    second_batch = (make_export_line(5), make_export_line(6, "{"))
    statuses = ingest(*first_batch)
    assert statuses == [(1, "loaded"), (2, "loaded"), (3, "bad_json"), (4, "skipped")]
    assert ingest(*first_batch) == statuses
    assert len(store.releases.ids()) == 1
    interrupt_before_commit(monkeypatch, lambda: ingest(*first_batch, *second_batch))
    assert store.read().count() == 2
    assert ingest(*first_batch, *second_batch) == [
        *statuses,
        (5, "loaded"),
        (6, "bad_json"),
    ]


def test_skipped_lines_load_once_their_property_is_enabled(ingest, store):
    assert ingest(
        make_export_line(1), entries=[make_registry_entry(0, "a", False)]
    ) == [(1, "skipped")]
    assert ingest(
        make_export_line(1),
        entries=[
            make_registry_entry(2, "a"),
            make_registry_entry(1, "a", table_prefix="event"),
        ],
    ) == [(1, "loaded")]
    assert store.read().first().table_suffix == "s_20250201"


def test_latest_export_overwrites_entire_shard(spark, store, monkeypatch):
    store.append(
        events_of(
            spark,
            [
                make_event("dropped"),
                make_event("kept", day="20240302"),
                make_event("kept", day="20240302"),
            ],
        )
    )
    restated_df = events_of(
        spark,
        [
            make_event("outdated", exported_at=make_delivery_time(1)),
            *[make_event("corrected", exported_at=make_delivery_time(3))] * 2,
            make_event("new", day="20240303", exported_at=make_delivery_time(1)),
        ],
    )
    interrupt_before_commit(
        monkeypatch, lambda: loading.merge_restated_shards(store, restated_df)
    )
    assert_rows_equal(
        store.read().select("user_pseudo_id"), [("dropped",), ("kept",), ("kept",)]
    )
    for batch_df in (
        restated_df,
        restated_df,
        events_of(spark, [make_event("overtaken", exported_at=make_delivery_time(2))]),
    ):
        loading.merge_restated_shards(store, batch_df)
        assert_rows_equal(
            store.read().select("user_pseudo_id"),
            [("corrected",)] * 2 + [("kept",)] * 2 + [("new",)],
        )
    assert len(store.releases.ids()) == 2
    assert_rows_equal(
        loading.summarize_shards(store).select("table_suffix", "outcome"),
        [("20240301", "replaced"), ("20240302", "kept"), ("20240303", "added")],
    )


def test_non_matching_export_partitions_are_pruned(spark, tmp_path, caplog):
    excluded_lines = [
        make_export_line(2, shard="events_20250301"),
        make_export_line(3, shard="events_intraday_20250201"),
        make_export_line(4, dataset="off"),
    ]
    root = str(tmp_path / "exports")
    write_export_folders(
        make_df(spark, "export_lines", [make_export_line(1), *excluded_lines]), root
    )
    for _, dataset, shard, _ in excluded_lines:
        Path(
            root, f"dataset={dataset}", f"shard_name={shard}", "unreadable.gz"
        ).write_text("opening this fails")
    registry_df = make_registry_df(
        spark,
        make_registry_entry(0, "a"),
        make_registry_entry(1, "off", False),
        make_registry_entry(2, "silent"),
    )
    totals_df = loading.compute_export_folder_totals(
        root, registry_df, DateRange(date(2025, 2, 1), date(2025, 2, 28))
    )
    assert_rows_equal(totals_df, [(0, "A", "20250201", 1, 1, 0)])
    assert caplog.messages == [
        "property 2 (SILENT) has no shards in the range and was skipped"
    ]


def test_registry_precedence_is_inline_json_then_file_then_single_dataset(
    spark, tmp_path
):
    config_file = tmp_path / "properties.json"
    config_file.write_text(
        '[\n{"dataset": "second"},\n{"dataset": "first", "enabled": true}\n]'
    )
    inline_registry_df = load_registry(
        spark, '[{"dataset": "inline"}]', str(config_file), "a"
    )
    assert_rows_equal(inline_registry_df, [(0, None, "inline", None, None, False)])
    assert_rows_equal(
        load_registry(spark, None, str(config_file), "a").select("ordinal", "dataset"),
        [(0, "second"), (1, "first")],
    )
    assert_rows_equal(
        load_registry(spark, dataset="a"),
        [(0, "Default", "a", "events_", "Default dataset", True)],
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"dataset": ""}, {"json_text": "[{", "dataset": "a"}, {"json_text": "[]"}],
)
def test_invalid_registry_settings_raise(spark, settings):
    with pytest.raises(ValueError, match="unusable registry settings"):
        load_registry(spark, **settings)


def test_invalid_configs_are_reported_with_reason(spark):
    configs = [
        (1, "name=A", "a", None),
        (2, "[]", "a", None),
        (3, None, None, None),
        (4, "[{}]", None, None),
        (5, "", "a", None),
    ]
    assert_rows_equal(
        find_invalid_configs(make_df(spark, "registry_configs", configs)),
        [
            (1, "datasets_json is not a JSON array of objects"),
            (2, "datasets_json is an empty list"),
            (3, "neither a list nor a single dataset is set"),
            (4, "no entry of datasets_json names a dataset"),
        ],
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_json_validation_matches_strict_parser(spark):
    rng = Random(1)
    valid_json = json.dumps(FULL_EVENT)
    fragments = [
        *'[]{},:" 1',
        valid_json,
        valid_json,
        "{}",
        '"x":',
        '"items":',
        '],"x":[',
        "null",
        '"event_date":',
        "junk",
    ]
    payloads = [
        valid_json + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', ",{}", ",", "]}", " \n")
    ]
    payloads += [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(20_000)
    ]
    lines_df = make_df(
        spark,
        "export_lines",
        [
            make_export_line(line_id, payload)
            for line_id, payload in enumerate(payloads)
        ],
    )
    assert_rows_equal(
        decode_lines(lines_df).select("payload", "is_json"),
        [(text, is_json_object(text)) for text in payloads],
    )


def test_registry_rejects_trailing_content_after_json_array(spark):
    with pytest.raises(ValueError, match="not a JSON array"):
        load_registry(spark, '[{"name":"n","dataset":"d","enabled":true}]],"x":[1')


def test_seed_limits_file_count_when_shards_span_input_partitions(spark, store):
    rows = [make_event(day=f"202403{i % 31 + 1:02d}", at=i) for i in range(2000)]
    store.seed(events_of(spark, rows).repartition(8))
    assert store.read().count() == 2000
    assert len(store.read().inputFiles()) < 31 + max(
        8, spark.sparkContext.defaultParallelism
    )
