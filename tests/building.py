"""Builders for small test tables. All sites, users and addresses in the tests are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staylens import DateRange

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
YEAR_2024 = DateRange(date(2024, 1, 1), date(2024, 12, 31))

_TEXT, _NUMBER = pa.string(), pa.int64()
_PARAM_VALUE_TYPE = pa.struct(
    {"string_value": _TEXT, "int_value": _NUMBER, "double_value": pa.float64()}
)
_EVENT_COLUMNS = {
    "dataset": _TEXT,
    "table_suffix": _TEXT,
    "event_date": _TEXT,
    "event_timestamp": _NUMBER,
    "event_name": _TEXT,
    "user_pseudo_id": _TEXT,
    "user_id": _TEXT,
    "event_params": pa.list_(pa.struct({"key": _TEXT, "value": _PARAM_VALUE_TYPE})),
    "traffic_source": pa.struct({"source": _TEXT, "medium": _TEXT}),
    "geo": pa.struct({"city": _TEXT}),
    "device": pa.struct({"category": _TEXT}),
    "exported_at": pa.timestamp("us", "UTC"),
}
_TABLE_COLUMNS = {
    "web_events": _EVENT_COLUMNS,
    "restated_events": _EVENT_COLUMNS,
    "export_lines": {
        "line_id": _NUMBER,
        "dataset": _TEXT,
        "shard_name": _TEXT,
        "payload": _TEXT,
    },
    "property_registry": {
        "ordinal": _NUMBER,
        "dataset_name": _TEXT,
        "dataset": _TEXT,
        "table_prefix": _TEXT,
        "dataset_description": _TEXT,
        "enabled": pa.bool_(),
    },
    "registry_configs": {
        "config_id": _NUMBER,
        "datasets_json": _TEXT,
        "single_dataset": _TEXT,
        "single_prefix": _TEXT,
    },
    "run_requests": {
        "request_id": _NUMBER,
        "run_command": _TEXT,
        "as_of": pa.date32(),
        "months_back": pa.int32(),
    },
}


def make_event_param(key: str | None, value: str | float | None) -> dict:
    value_field = {int: "int_value", float: "double_value"}.get(
        type(value), "string_value"
    )
    return {"key": key, "value": {value_field: value}}


def make_event(
    user: str | None = "u1",
    name: str = "page_view",
    day: str | None = "20240301",
    at: int = 0,
    **fields,
) -> dict:
    """Build an event row for dataset "a". Keyword arguments that are not columns go into `event_params`."""
    row = {
        "dataset": "a",
        "table_suffix": day,
        "event_date": day,
        "event_timestamp": at,
        "event_name": name,
        "user_pseudo_id": user,
        "event_params": [
            make_event_param(key, value)
            for key, value in fields.items()
            if key not in _EVENT_COLUMNS
        ],
        "exported_at": datetime(2025, 1, 1, tzinfo=UTC),
    }
    return row | {
        column: value for column, value in fields.items() if column in _EVENT_COLUMNS
    }


def view(user: str | None, path: str, at: int = 0, **fields) -> dict:
    return make_event(user, at=at, page_location=f"https://inn.example{path}", **fields)


def make_registry_entry(
    ordinal: int, dataset: str | None, enabled: bool | None = True, **fields
) -> dict:
    dataset_name = dataset and dataset.upper()
    row = {
        "ordinal": ordinal,
        "dataset_name": dataset_name,
        "dataset": dataset,
        "table_prefix": "events_",
    }
    return row | {"dataset_description": "", "enabled": enabled} | fields


def _to_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    columns = _TABLE_COLUMNS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def events_of(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "web_events", rows)


def make_registry_df(spark: SparkSession, *entries: dict) -> DataFrame:
    return make_df(spark, "property_registry", entries)


def write_export_file(input_dir: Path, rows: Iterable[dict]) -> Path:
    """Write events to a new Parquet export file in the input directory."""
    input_dir.mkdir(exist_ok=True)
    path = input_dir / f"delivery-{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table("web_events", rows), path)
    return path


def write_warehouse(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all warehouse tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in _TABLE_COLUMNS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
